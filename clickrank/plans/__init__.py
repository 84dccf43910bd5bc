"""Runnable queries: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.  Queries that write
(published store tables, quarantine, de-duplicated tables, stream sinks) do so
below the shared work folder (``spark.checkpoint.dir``), in a folder of their
own per run.
"""

"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BEHAVIOR_LOG = "behavior_log"
EVENT_LINES = "event_lines"
CELL_PUTS = "cell_puts"
STORE_CELLS = "store_cells"
PUBLISH_RUNS = "publish_runs"
PUBLISH_CELLS = "publish_cells"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))

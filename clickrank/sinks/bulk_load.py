"""Bulk loading of the view count of every area and product into the store.

A wide-column store takes in whole files faster than single puts, if their cells are in key order and no two files
overlap.  All cells are numbered in that order across the cluster, and each file holds an equal stretch of row keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators.ranking import global_rank
from clickrank.operators.reports import area_view_counts
from clickrank.session import checkpoint_dir
from clickrank.sinks import store

KEYS_PER_FILE = 250_000
FILES_SCHEMA = f"position long, {store.CELLS_SCHEMA}, file_no long"
LOST_SCHEMA = "area string, product_id string, view_count long, row_key string"


def ordered_cells(pairs: DataFrame, keys_per_file: int = KEYS_PER_FILE) -> DataFrame:
    """Cells of ``row_key, area, product_id, view_count`` rows with their ``position`` and ``file_no``, both from 1.

    Cells are ordered by row key, then qualifier, as UTF-8 bytes.  Row keys must be unique.
    """
    numbered = global_rank(pairs, [F.col("row_key")], "place")
    qualifiers = sorted(store.TOP3_QUALIFIERS)
    cells = F.array(*[F.struct(((F.col("place") - 1) * len(qualifiers) + i + 1).alias("position"), "row_key", F.lit(store.TOP3_FAMILY).alias("family"),
                               F.lit(name).alias("qualifier"), F.col(store.TOP3_QUALIFIERS[name]).cast("string").alias("value"))
                      for i, name in enumerate(qualifiers)])
    return numbered.select(F.floor((F.col("place") - 1) / keys_per_file + 1).alias("file_no"), F.inline(cells))


def bulk_load_area_views(events: DataFrame, store_dir: str, keys_per_file: int = KEYS_PER_FILE) -> str:
    """Replace store table ``top3`` with the views of every area and product; returns the new version.

    Where pairs share a row key, the one with the longest area is stored and the others are reported beside it
    (:func:`read_lost_pairs`).  The old contents stay until all files are complete.
    """
    checkpoint_dir(events.sparkSession)
    named = events.where(F.col("address_name").isNotNull() & F.col("product_id").isNotNull())
    stored, lost = store.one_row_per_key(area_view_counts(named).checkpoint())
    files = ordered_cells(stored, keys_per_file).repartition("file_no").sortWithinPartitions("file_no", "position")
    return store.commit_version({"lost": lost, "cells": files}, f"{store_dir.rstrip('/')}/{store.TOP3_TABLE}", partition_by={"cells": ["file_no"]})


def _read(spark: SparkSession, store_dir: str, name: str, schema: str) -> DataFrame:
    version = store.current_version(spark, store_dir, store.TOP3_TABLE)
    return spark.read.schema(schema).parquet(f"{store_dir.rstrip('/')}/{store.TOP3_TABLE}/{version}/{name}")


def read_loaded_cells(spark: SparkSession, store_dir: str) -> DataFrame:
    """The loaded cells with the file and position of each."""
    return _read(spark, store_dir, "cells", FILES_SCHEMA).select("file_no", "position", *store.CELL_COLUMNS)


def read_lost_pairs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Pairs that were not stored because one with a longer area has their row key."""
    return _read(spark, store_dir, "lost", LOST_SCHEMA)

"""Queries over the report store: its mutation log and its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.cells import utf8_hex
from clickrank.operators.cells import (
    CELL_KEY, cell_history, cells_to_rows, diff_cells, merge_store, upsert_latest, versions_from_puts, versions_from_store,
)
from clickrank.operators.ranking import global_rank
from clickrank.plans.raw_reports import event_lines, run_category_report
from clickrank.session import work_path
from clickrank.sinks import store
from clickrank.sinks.external import FileCellClient, put_partitions
from clickrank.tables import CELL_PUTS, PUBLISH_CELLS, PUBLISH_RUNS, STORE_CELLS, read_table

RANK_KEY_PATTERN = r"^row_key_top([0-9]+)\z"


def cell_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every cell of the mutation log; deletes remove cells."""
    return upsert_latest(read_table(spark, folder, CELL_PUTS))


def merged_store(spark: SparkSession, folder: str) -> DataFrame:
    return merge_store(read_table(spark, folder, STORE_CELLS), read_table(spark, folder, CELL_PUTS))


def store_merge_puts(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the whole mutation log, written as a table replaced only on success."""
    target = work_path(spark, "merged_store")
    store.publish_table(merged_store(spark, folder), target, "cells", columns=(*CELL_KEY, "value"))
    return store.read_table(spark, target, "cells")


def store_cell_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each store cell has held, and when."""
    return cell_history(versions_from_store(read_table(spark, folder, STORE_CELLS)).union(versions_from_puts(read_table(spark, folder, CELL_PUTS))))


def store_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every publishing run with the table version it made, if any, and how many cells it wrote."""
    return store.table_versions(read_table(spark, folder, PUBLISH_RUNS), read_table(spark, folder, PUBLISH_CELLS))


def published_ranking_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Categories that entered, left or moved within the published category ranking from one version to the next."""
    runs = read_table(spark, folder, PUBLISH_RUNS).where((F.col("table_name") == store.TOP10_TABLE) & F.col("committed_at").isNotNull())
    versions = global_rank(runs.select("run_id", "committed_at"), [F.col("committed_at"), F.col("run_id")], "version").checkpoint()
    cells = read_table(spark, folder, PUBLISH_CELLS).where(
        (F.col("family") == store.TOP10_FAMILY) & (F.col("qualifier") == "category_id") & F.col("row_key").rlike(RANK_KEY_PATTERN))
    ranks = (cells.join(versions, "run_id").groupBy("version", F.col("value").alias("category_id"))
             .agg(F.min(F.regexp_extract("row_key", RANK_KEY_PATTERN, 1).cast("bigint")).alias("rank")))
    # Each rank is new in its own version and old in the next one.
    steps = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    compared = (ranks.select("*", steps).groupBy((F.col("version") + F.col("later")).alias("version"), "category_id")
                .agg(F.max(F.when(F.col("later") == 1, F.col("rank"))).alias("old_rank"), F.max(F.when(F.col("later") == 0, F.col("rank"))).alias("new_rank")))
    change = (F.when(F.col("old_rank").isNull(), "entered").when(F.col("new_rank").isNull(), "left")
              .when(F.col("new_rank") < F.col("old_rank"), "up").otherwise("down"))
    return (compared.where((F.col("version") > 1) & ~F.col("old_rank").eqNullSafe(F.col("new_rank"))).join(versions, "version")
            .select("run_id", "committed_at", "category_id", "old_rank", "new_rank", change.alias("change")))


def read_back_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Published top10 cells (after all mutations) turned back into typed ranking rows."""
    cells = merged_store(spark, folder).where(
        (F.col("table_name") == store.TOP10_TABLE) & (F.col("family") == store.TOP10_FAMILY))
    rows = cells_to_rows(cells, RANK_KEY_PATTERN,
                         {"category_id": "category_id", "viewCount": "view_count",
                          "cartCount": "cart_count", "purchaseCount": "purchase_count"},
                         integer_qualifiers=("viewCount", "cartCount", "purchaseCount"))
    return rows.select("row_key", F.col("key_number").alias("rank"), "category_id",
                       "view_count", "cart_count", "purchase_count")


def cell_bytes_hex(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 bytes of each put's row key and value, as upper-case hex."""
    puts = read_table(spark, folder, CELL_PUTS).where(F.col("op") == F.lit("put"))
    return puts.select("put_id", utf8_hex("row_key").alias("row_key_hex"), utf8_hex("value").alias("value_hex"))


def category_cells_publish_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of store table top10 that a new category ranking would add, change or remove."""

    ranking = run_category_report(event_lines(spark, folder), "", publish=False)
    new = store.category_cells(ranking)
    old = (read_table(spark, folder, STORE_CELLS).where(F.col("table_name") == store.TOP10_TABLE)
           .select("row_key", "family", "qualifier", "value"))
    return diff_cells(old, new)


def external_store_export(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells of the mutation log put into a file-backed store from the executors, read back."""

    target = work_path(spark, "external_store")
    cells = cell_upsert_latest(spark, folder)
    put_partitions(cells, lambda: FileCellClient(target))
    schema = "table_name string, row_key string, family string, qualifier string, value string"
    return spark.read.schema(schema).json(target)

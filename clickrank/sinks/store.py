"""A keyed wide-column cell store kept as versioned Parquet tables.

Rankings are published as cells ``row_key, family, qualifier, value`` (all
text, UTF-8).  A table lives in ``<store>/<table>/``:

* each publish writes a complete new version to ``<table>/<version>/``;
* only after that write has committed is the version recorded by writing a
  one-row file to ``<table>/_commits/number=<n>`` (committed atomically by Spark);
* readers take the newest recorded version, found from the file listing alone.

So a publish is a full refresh (cells of earlier runs are not visible), a
failed run leaves the previous contents readable, and nothing is dropped
before the new data exists.  Old versions stay on storage for the store's
retention policy to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.cells import count_text, glued_key, rank_key
from clickrank.operators.ranking import global_rank

CELL_COLUMNS = ("row_key", "family", "qualifier", "value")
CELLS_SCHEMA = "row_key string, family string, qualifier string, value string"

TOP10_TABLE, TOP10_FAMILY = "top10", "top10_category"
TOP3_TABLE, TOP3_FAMILY = "top3", "top3_area_count"

# Qualifiers of the category ranking cells and the ranking column each holds.
TOP10_QUALIFIERS = {"category_id": "category_id", "viewCount": "view_count",
                    "cartCount": "cart_count", "purchaseCount": "purchase_count"}
# Qualifiers of the area ranking cells and the ranking column each holds.
TOP3_QUALIFIERS = {"area": "area", "product_id": "product_id", "viewCount": "view_count"}


class RowKeyCollisionError(ValueError):
    """Two ranked rows would be written under the same row key."""


def to_cells(rows: DataFrame, row_key, family: str, qualifiers: Mapping[str, str]) -> DataFrame:
    """One cell per (row, qualifier): values as text under the given family."""
    wide = rows.select(row_key.alias("row_key"),
                       *[count_text(col).alias(q) for q, col in qualifiers.items()])
    return (wide.unpivot(["row_key"], list(qualifiers), "qualifier", "value")
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def category_cells(ranking: DataFrame) -> DataFrame:
    """Cells of the category ranking: key ``row_key_top<rank>``; rows with a null id are skipped."""
    rows = ranking.where(F.col("category_id").isNotNull())
    return to_cells(rows, rank_key("rank"), TOP10_FAMILY, TOP10_QUALIFIERS)


def area_cells(ranking: DataFrame, sep: str = "") -> DataFrame:
    """Cells of the area ranking: key area + product id; rows with a null product are skipped."""
    rows = ranking.where(F.col("product_id").isNotNull())
    return to_cells(rows, glued_key("area", "product_id", sep=sep), TOP3_FAMILY, TOP3_QUALIFIERS)


def one_row_per_key(ranking: DataFrame, sep: str = "") -> tuple[DataFrame, DataFrame]:
    """Ranked area rows that can be stored, and those lost because a row with a longer area has the same row key."""
    keyed = ranking.where(F.col("product_id").isNotNull()).withColumn("row_key", glued_key("area", "product_id", sep=sep))
    longest = Window.partitionBy("row_key").orderBy(F.desc(F.length("area")))
    numbered = keyed.withColumn("_place", F.row_number().over(longest))
    return numbered.where("_place = 1").drop("_place"), numbered.where("_place > 1").drop("_place")


def check_unique_keys(cells: DataFrame) -> None:
    """Raise if two cells share row key and qualifier (distinct rows would overwrite each other)."""
    dup = (cells.groupBy("row_key", "qualifier").agg(F.count(F.lit(1)).alias("rows"))
           .where(F.col("rows") > 1).limit(1).collect())
    if dup:
        raise RowKeyCollisionError(f"row key {dup[0]['row_key']!r} is produced by {dup[0]['rows']} rows")


def commit_version(frames: Mapping[str, DataFrame], base: str, note: str = "", partition_by: Mapping[str, Sequence[str]] | None = None) -> str:
    """Write each frame to ``<base>/<version>/<name>``, then record the version as current.

    ``partition_by`` names the columns by which a frame's files are divided into folders.

    The record is a one-row file written to ``<base>/_commits/number=<n>`` after
    every frame has been written, so readers never see a half-written version.
    Numbers count up by one from the newest record, whatever the clock says; if
    another writer has taken the number meanwhile, the commit fails.
    """
    spark = next(iter(frames.values())).sparkSession
    number = max(_commit_numbers(spark, base), default=0) + 1
    version = f"v{number:010d}-{uuid.uuid4().hex[:8]}"
    for name, frame in frames.items():
        frame.write.mode("errorifexists").partitionBy(*(partition_by or {}).get(name, ())).parquet(f"{base}/{version}/{name}")
    (spark.createDataFrame([(version, note)], "version string, note string")
     .withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("errorifexists").parquet(f"{base}/_commits/number={number}"))
    return version


def _commit_numbers(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the commits under ``base``, from the file listing alone."""
    try:
        files = spark.read.parquet(f"{base}/_commits").inputFiles()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return []
        raise
    return [int(part[len("number="):]) for path in files for part in path.split("/") if part.startswith("number=")]


def current_commit(spark: SparkSession, base: str):
    """The newest commit (``version``, ``note``) under ``base``, or None; only that commit's file is read."""
    numbers = _commit_numbers(spark, base)
    return spark.read.parquet(f"{base}/_commits/number={max(numbers)}").first() if numbers else None


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """All versions ever committed under ``base``, oldest first."""
    numbers = sorted(_commit_numbers(spark, base))
    if not numbers:
        return []
    commits = spark.read.parquet(f"{base}/_commits").select("number", "version").collect()
    return [row["version"] for row in sorted(commits)]


def table_versions(runs: DataFrame, cells: DataFrame) -> DataFrame:
    """``runs`` with the ``version`` each committed run made of its table (from 1, null for failed runs) and its ``cell_count``."""
    written = cells.select("run_id", "row_key", "family", "qualifier").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("cell_count"))
    done = global_rank(runs.where(F.col("committed_at").isNotNull()).select("run_id", "table_name", "committed_at"),
                       [F.col("table_name"), F.col("committed_at"), F.col("run_id")], "place")
    first = done.groupBy("table_name").agg(F.min("place").alias("first"))
    numbered = done.join(F.broadcast(first), "table_name").select("run_id", (F.col("place") - F.col("first") + 1).alias("version"))
    return (runs.join(numbered, "run_id", "left").join(written, "run_id", "left")
            .select("run_id", "table_name", "version", "started_at", "committed_at", F.coalesce("cell_count", F.lit(0)).cast("long").alias("cell_count"), "error"))


def publish_table(cells: DataFrame, store: str, table: str, columns=CELL_COLUMNS, run_id: int | None = None) -> str:
    """Replace ``table`` in ``store`` with ``cells``; returns the new version name.

    The new version becomes visible only after its data has been written.  Its commit names the ``run_id``
    of :func:`recorded_run`, if given.
    """
    base = f"{store.rstrip('/')}/{table}"
    return commit_version({"cells": cells.select(*columns)}, base, note="" if run_id is None else str(run_id))


def _record(spark: SparkSession, store: str, kind: str, run_id: int, table: str, text: str | None) -> None:
    (spark.createDataFrame([(run_id, table, text)], "run_id long, table_name string, error string").withColumn("at", F.current_timestamp())
     .coalesce(1).write.parquet(f"{store.rstrip('/')}/_runs/kind={kind}/run={run_id}"))


@contextmanager
def recorded_run(spark: SparkSession, store: str, table: str) -> Iterator[int]:
    """A run that is to replace ``table``: gives its id, and leaves a record whatever becomes of it.

    The start is recorded first, so a run that is killed shows as one that never committed.  An error is recorded too.
    """
    run_id = uuid.uuid4().int >> 65
    _record(spark, store, "start", run_id, table, None)
    try:
        yield run_id
    except Exception as error:
        _record(spark, store, "error", run_id, table, str(error)[:2000])
        raise


def recorded_versions(spark: SparkSession, store: str, tables=(TOP10_TABLE, TOP3_TABLE)) -> DataFrame:
    """All recorded runs of a store, as :func:`table_versions` returns them."""
    base = store.rstrip("/")
    records = spark.read.schema("run_id long, table_name string, error string, at timestamp, kind string").parquet(f"{base}/_runs")
    runs = records.groupBy("run_id", "table_name").agg(F.min(F.when(F.col("kind") == "start", F.col("at"))).alias("started_at"), F.max("error").alias("error"))
    commits, cells = spark.createDataFrame([], "run_id long, committed_at timestamp"), spark.createDataFrame([], f"run_id long, {CELLS_SCHEMA}")
    for table in tables:
        if _commit_numbers(spark, f"{base}/{table}"):
            made = spark.read.parquet(f"{base}/{table}/_commits").where("note != ''").select(F.col("note").cast("long").alias("run_id"), "committed_at", "version")
            commits = commits.union(made.select("run_id", "committed_at"))
            version = F.element_at(F.split("_metadata.file_path", "/"), -3)
            written = spark.read.schema(CELLS_SCHEMA).parquet(f"{base}/{table}/v*/cells").select("*", version.alias("version"))
            cells = cells.union(written.join(made, "version").select("run_id", *CELL_COLUMNS))
    return table_versions(runs.join(commits, "run_id", "left"), cells)


def current_version(spark: SparkSession, store: str, table: str) -> str | None:
    row = current_commit(spark, f"{store.rstrip('/')}/{table}")
    return row["version"] if row else None


def read_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The current contents of a published table (empty if never published)."""
    version = current_version(spark, store, table)
    if version is None:
        return spark.createDataFrame([], CELLS_SCHEMA)
    return spark.read.parquet(f"{store.rstrip('/')}/{table}/{version}/cells")


def publish_categories(ranking: DataFrame, store: str, run_id: int | None = None) -> str:
    """Publish the category ranking as table ``top10`` (full refresh)."""
    return publish_table(category_cells(ranking), store, TOP10_TABLE, run_id=run_id)


def publish_areas(ranking: DataFrame, store: str, sep: str = "", run_id: int | None = None, drop_shared: bool = False) -> str:
    """Publish the area ranking as table ``top3``; fails without writing on a row-key collision.

    With ``drop_shared``, of rows that share a row key only the one with the longest area is published, and
    the others are written to ``lost`` beside the cells.
    """
    if drop_shared:
        stored, lost = one_row_per_key(ranking, sep)
        return commit_version({"cells": area_cells(stored, sep).select(*CELL_COLUMNS), "lost": lost},
                              f"{store.rstrip('/')}/{TOP3_TABLE}", note="" if run_id is None else str(run_id))
    cells = area_cells(ranking, sep)
    check_unique_keys(cells)
    return publish_table(cells, store, TOP3_TABLE, run_id=run_id)

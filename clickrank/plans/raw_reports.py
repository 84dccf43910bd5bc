"""The two reports over raw JSON-lines events, and the loading of those lines.

The report jobs (:func:`run_category_report`, :func:`run_area_report`) take
a frame of raw lines, set aside invalid lines with their position, optionally
fail on the first invalid line (strict mode), compute the ranking and publish
it to the cell store as a full refresh.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators.reports import area_totals, category_totals, rank_areas, rank_categories
from clickrank.session import checkpoint_dir, work_path
from clickrank.sinks import store
from clickrank.sinks.incremental import IncrementalFunnel
from clickrank.sources.event_lines import (
    EVENT_COLUMNS, INVALID_FOR_AREA, INVALID_FOR_CATEGORY, NO_ADDRESS, InvalidLineError, check_strict,
    parse_event_lines, quarantine_lines,
)
from clickrank.sources.lines import read_text_lines, write_text_files
from clickrank.sources.summary import count_events, event_counts, invalid_lines, summarise_lines
from clickrank.tables import EVENT_LINES, read_table


def _counted(lines: DataFrame, keys, reasons, strict: bool, quarantine_dir: str | None, as_written: bool = False) -> DataFrame:
    """Counted events of the lines, after failing on an invalid line in strict mode and writing the quarantine.

    Lines are read and parsed once: what is checked, set aside and ranked comes from one checkpointed summary.
    """
    if not (strict or quarantine_dir):
        return count_events(lines, keys, as_written)
    summary = summarise_lines(lines, keys, reasons, as_written).checkpoint()
    if strict:
        check_strict(invalid_lines(summary), reasons)
    if quarantine_dir:
        invalid_lines(summary).write.mode("errorifexists").parquet(quarantine_dir)
    return event_counts(summary)


def run_category_report(lines: DataFrame, store_dir: str, quarantine_dir: str | None = None,
                        strict: bool = False, n: int = 10, as_written: bool = False,
                        publish: bool = True) -> DataFrame:
    """Category top ``n`` from raw lines; publishes table ``top10`` unless ``publish`` is false.

    Returns the ranking, checkpointed so that the published cells and the
    returned rows come from one computation.
    """
    checkpoint_dir(lines.sparkSession)
    with store.recorded_run(lines.sparkSession, store_dir, store.TOP10_TABLE) if publish else nullcontext() as run_id:
        events = _counted(lines, ("category_id",), INVALID_FOR_CATEGORY, strict, quarantine_dir)
        ranking = rank_categories(category_totals(events), n, as_written).checkpoint(eager=True)
        if publish:
            store.publish_categories(ranking, store_dir, run_id)
    return ranking


def run_area_report(lines: DataFrame, store_dir: str, quarantine_dir: str | None = None,
                    strict: bool = False, n: int = 3, as_written: bool = False, sep: str = "",
                    publish: bool = True) -> DataFrame:
    """Area top ``n`` from raw lines; publishes table ``top3`` unless ``publish`` is false."""
    checkpoint_dir(lines.sparkSession)
    with store.recorded_run(lines.sparkSession, store_dir, store.TOP3_TABLE) if publish else nullcontext() as run_id:
        events = _counted(lines, ("area", "product_id"), INVALID_FOR_AREA, strict, quarantine_dir, as_written)
        ranking = rank_areas(area_totals(events), n).checkpoint(eager=True)
        if publish:
            store.publish_areas(ranking, store_dir, sep, run_id)
    return ranking


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw lines table: ``file_name, line_no, line``."""
    return read_table(spark, folder, EVENT_LINES).select("file_name", "line_no", "line")


def category_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 categories from the raw event lines, published to a fresh store."""
    return run_category_report(event_lines(spark, folder), work_path(spark, "store"),
                               quarantine_dir=work_path(spark, "quarantine"))


def category_ranking_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The category report keyed by event type, as earlier published rankings were computed."""
    return run_category_report(event_lines(spark, folder), "", as_written=True, publish=False)


def area_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 most viewed products per area from the raw event lines, published to a fresh store."""
    return run_area_report(event_lines(spark, folder), work_path(spark, "store"),
                           quarantine_dir=work_path(spark, "quarantine"))


def area_ranking_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The area report with the literal cleaning rule (only NBSP followed by '+' removed)."""
    return run_area_report(event_lines(spark, folder), "", as_written=True, publish=False)


def category_ranking_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Contents of store table ``top10`` after the category report publishes."""
    store_dir = work_path(spark, "store")
    run_category_report(event_lines(spark, folder), store_dir)
    return store.read_table(spark, store_dir, store.TOP10_TABLE)


def area_ranking_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Contents of store table ``top3`` after the area report publishes."""
    store_dir = work_path(spark, "store")
    run_area_report(event_lines(spark, folder), store_dir)
    return store.read_table(spark, store_dir, store.TOP3_TABLE)


def area_ranking_as_written_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Contents of store table ``top3`` if areas were cleaned by the literal rule.

    Of rows that share a row key, the one with the longest area stays.
    """
    stored, _ = store.one_row_per_key(area_ranking_as_written(spark, folder))
    return store.area_cells(stored)


def run_load(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write typed events to ``<out>/kind=events`` and invalid lines to ``<out>/kind=quarantine``.

    One pass and one write: every line is parsed once and tagged with the
    tables it belongs to (a line without an address is both loaded and
    quarantined, since only the area report rejects it), then the tagged rows
    are written partitioned by table.  In strict mode the first line that
    cannot be loaded fails the write itself, so no output is committed.
    Returns the events.
    """
    spark = lines.sparkSession
    parsed = parse_event_lines(lines)
    loaded = F.col("reason").isNull() | (F.col("reason") == NO_ADDRESS)
    reason = F.col("reason")
    if strict:
        message = F.concat(F.lit("invalid event line ("), reason, F.lit(") at "), F.col("file_name"),
                           F.lit(":"), F.col("line_no").cast("string"))
        reason = F.when(~loaded, F.raise_error(message).cast("string")).otherwise(reason)
    tables = F.filter(F.array(F.when(loaded, F.lit("events")),
                              F.when(F.col("reason").isNotNull(), F.lit("quarantine"))),
                      lambda t: t.isNotNull())
    tagged = parsed.select(*EVENT_COLUMNS, F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
                           reason.alias("reason"), F.explode(tables).alias("kind"))
    try:
        tagged.write.mode("errorifexists").partitionBy("kind").parquet(out_dir)
    except Exception as exc:
        if strict and "invalid event line" in str(exc):
            detail = str(exc)[str(exc).index("invalid event line"):].split("\n")[0]
            raise InvalidLineError(detail) from None
        raise
    return read_loaded(spark, out_dir)


def read_loaded(spark: SparkSession, out_dir: str, table: str = "events") -> DataFrame:
    """A table written by :func:`run_load`: ``events`` or ``quarantine`` (empty if it has no rows)."""
    columns = EVENT_COLUMNS if table == "events" else ("file_name", "line_no", "line", "reason")
    kinds = {"line_no": "long"}
    schema = ", ".join(f"{name} {kinds.get(name, 'string')}" for name in (*EVENT_COLUMNS, "line", "reason", "kind"))
    written = spark.read.schema(schema).parquet(out_dir)
    return written.where(F.col("kind") == F.lit(table)).select(*columns)


def load_event_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events from raw lines, written as a table beside its quarantine; returns the events."""
    return run_load(event_lines(spark, folder), work_path(spark, "landed"))


def quarantine_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines invalid for at least one report, with position and reason, written as a table."""
    path = work_path(spark, "quarantine")
    quarantine_lines(parse_event_lines(event_lines(spark, folder))).write.parquet(path)
    return spark.read.parquet(path)


def text_lines_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed lines out as text files, then scan the folder back line by line."""

    landing = work_path(spark, "landing")
    write_text_files(event_lines(spark, folder), landing)
    return read_text_lines(spark, landing)


def incremental_category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals kept by the incremental job; the files are offered twice, counted once."""

    job = IncrementalFunnel(spark, work_path(spark, "incremental_funnel"))
    lines = event_lines(spark, folder)
    job.update(lines)
    # A restart offers the same files again; they are recognised and not recounted.
    job.update(lines)
    return job.totals()


def quarantine_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file and reason, the number of invalid lines and the first such line number.

    Points at the producers that send bad lines; files without invalid lines are absent.
    """
    bad = quarantine_lines(parse_event_lines(event_lines(spark, folder), ("event_type", "address_name")))
    return (bad.groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")))

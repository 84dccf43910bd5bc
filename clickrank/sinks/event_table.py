"""The clean event table: both event sources typed alike, without retries, divided by day.

Each refresh writes a whole new version and then makes it current, so a failed run leaves the old table.  Lines that
cannot be used are kept beside the events, with their file and line number.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.areas import clean_area
from clickrank.functions.events import utc_day
from clickrank.functions.json_fields import EVENT_TEXT_FIELDS
from clickrank.sinks.store import commit_version, current_commit
from clickrank.sources.event_lines import NOT_JSON, parse_event_lines

EVENTS, UNUSABLE = "events", "unusable"
SOURCE = ("file_name", "line_no", "line")
TYPES = {"event_time": "timestamp", "price": "double", "user_id": "bigint", "line_no": "bigint", "day": "date"}
EVENT_COLUMNS = ("event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session", "address_name")


def _typed(name: str) -> str:
    return TYPES.get(name, "string")


def event_time(text: Column) -> Column:
    """The time written as ``2026-10-03 12:01:33 UTC``, or null."""
    written = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z")
    return F.when(written, F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def whole_number(text: Column) -> Column:
    """Plain digits as a bigint, or null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def json_number(text: Column) -> Column:
    """A number in JSON's notation as a double, or null."""
    return F.when(text.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def clean_events(log: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct events of the landed ``log`` and the raw ``lines``, and the lines that cannot be used.

    A line is usable if it is one JSON object with a valid time and user.  Events without a type are left out; types lose
    outer blanks and capitals, area names their no-break spaces.  Equal rows meet in tasks that each hold a stretch of
    time, so a table divided by day can be written without moving the rows again.  Column ``line`` holds the text
    of an unusable one, whose event columns are null, and is null for events.
    """
    parsed = parse_event_lines(lines, EVENT_TEXT_FIELDS)
    typed = parsed.withColumns({"event_time": event_time(F.col("event_time")), "user_id": whole_number(F.col("user_id")), "price": json_number(F.col("price"))})
    usable = ~F.col("reason").eqNullSafe(NOT_JSON) & F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
    told = typed.withColumn("usable", usable)
    from_lines = told.select(*[F.when(F.col("usable"), F.col(name)).alias(name) for name in EVENT_COLUMNS],
                             *[F.when(~F.col("usable"), F.col(name)).alias(name) for name in SOURCE])
    from_log = log.select(*EVENT_COLUMNS, *[F.lit(None).cast(_typed(name)).alias(name) for name in SOURCE])
    kind = F.translate(F.trim("event_type"), string.ascii_uppercase, string.ascii_lowercase)
    rows = from_log.union(from_lines).where(F.col("event_type").isNotNull() | F.col("line").isNotNull())
    return rows.withColumns({"event_type": kind, "address_name": clean_area("address_name")}).repartitionByRange("event_time", "user_id", "file_name", "line_no").distinct()


def refresh_event_table(log: DataFrame, lines: DataFrame, base: str) -> str:
    """Replace the table at ``base`` and return its new version.

    The rows come in order of time, busy days from several tasks, so each day has few files of good size.
    """
    rows = clean_events(log, lines).withColumns({"kind": F.when(F.col("line").isNull(), EVENTS).otherwise(UNUSABLE), "day": utc_day()})
    return commit_version({"rows": rows}, base, partition_by={"rows": ("kind", "day")})


def _read(spark: SparkSession, base: str, kind: str) -> DataFrame:
    schema = ", ".join(f"{name} {_typed(name)}" for name in (*EVENT_COLUMNS, *SOURCE, "kind", "day"))
    return spark.read.schema(schema).parquet(f"{base}/{current_commit(spark, base)['version']}/rows").where(F.col("kind") == kind)


def read_events(spark: SparkSession, base: str) -> DataFrame:
    """The clean events; a filter on ``day`` opens only the files of those days."""
    return _read(spark, base, EVENTS).select(*EVENT_COLUMNS, "day")


def read_unusable_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines set aside by the last refresh: ``file_name, line_no, line``."""
    return _read(spark, base, UNUSABLE).select(*SOURCE)

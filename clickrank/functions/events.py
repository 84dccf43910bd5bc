"""Event-type constants and predicates.

Event types are matched exactly: case and surrounding spaces matter, so
``View`` or ``" view"`` count as neither a view nor anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The funnel steps, in funnel order.
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
REMOVE_FROM_CART = "remove_from_cart"
FUNNEL_STEPS = (VIEW, CART, PURCHASE)


def is_type(event_type: str, col: str = "event_type") -> Column:
    """True when the event type equals ``event_type`` exactly (null when the type is null).

    A plain equality, so Spark can push it into the Parquet scan as a filter.
    """
    return F.col(col) == F.lit(event_type)


def type_flag(event_type: str, col: str = "event_type") -> Column:
    """1 when the event type equals ``event_type`` exactly, else 0 (also for a null type)."""
    return F.coalesce(is_type(event_type, col), F.lit(False)).cast("int")


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(col: str = "event_time") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(col: str = "event_time") -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros)


def utc_hour_of_day(col: str = "event_time") -> Column:
    """Hour of the day (0-23) in UTC."""
    return F.pmod(F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_week_start(col: str = "event_time") -> Column:
    """Monday (UTC) of the week holding the timestamp; weeks start on Monday."""
    day = utc_day(col)
    return F.date_sub(day, F.pmod(F.datediff(day, F.lit("1970-01-05").cast("date")), F.lit(7)).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read in UTC (``YYYY-MM-DD HH:MM:SS``), whatever the session time zone."""
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")

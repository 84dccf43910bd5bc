"""Repeated rows of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_FIELDS = ("event_time", "event_type", "product_id", "category_id", "category_code", "brand",
                "price", "user_id", "user_session", "address_name", "arrival_time")


def event_copies(events: DataFrame) -> DataFrame:
    """Each distinct event row with the number of its ``copies``.

    Copies are rare, so rows are dealt out by time and user before they are compared: a task then holds one
    share of the log and not all the rows of a file.
    """
    return events.repartition("event_time", "user_id").groupBy(*EVENT_FIELDS).agg(F.count(F.lit(1)).alias("copies"))

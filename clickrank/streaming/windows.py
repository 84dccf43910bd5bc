"""Event-time windows over the event stream.

Lateness is decided per row from the collector's clock: a row is late when
``arrival_time`` is more than two hours after ``event_time``.  Window counts
are added up from the parts that each micro-batch contributes, so they need no
stream state, and neither a client's clock that runs ahead nor a file that lands
days later makes other rows late.  A window is final once the stream has passed
its end by two hours on the collector's clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.events import PURCHASE, VIEW, is_type, utc_hour_start
from clickrank.operators.sessions import local_sessions, merge_intervals
from clickrank.session import work_path
from clickrank.streaming.tables import PartialSumTable, StreamTable, run_available, stream_parquet_table
from clickrank.tables import BEHAVIOR_LOG

LATE_AFTER = "interval 2 hours"


def is_late(event: str = "event_time", arrival: str = "arrival_time") -> Column:
    return F.col(arrival) > F.col(event) + F.expr(LATE_AFTER)


VIEWS_SCHEMA = "window_start timestamp, window_end timestamp, category_id string, views long"
VIEWS_KEY = ("window_start", "window_end", "category_id")
HOURLY_SCHEMA = "hour_start timestamp, purchases long, revenue double"


def windowed_category_views_stream(events: DataFrame, table: PartialSumTable, checkpoint: str,
                                   minutes: int = 10):
    """Views per category in fixed ``minutes`` windows of event time (late rows excluded)."""
    def add(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.window("event_time", f"{minutes} minutes"), "category_id")
                  .agg(F.count(F.lit(1)).alias("views"), F.max("arrival_time").alias("newest")))
        table.append(counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                                   "category_id", "views", "newest"), batch_id)

    return events.where(~is_late() & is_type(VIEW)).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)


def late_rows_stream(events: DataFrame, path: str, checkpoint: str):
    """Append late rows to a side table (Parquet file sink, exactly once)."""
    return (events.where(is_late()).writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint))


def stream_windowed_category_views(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute view counts per category; rows over two hours late go to a side table."""
    base = work_path(spark, "stream_windowed_category_views")
    table = PartialSumTable(spark, f"{base}/views", VIEWS_SCHEMA, VIEWS_KEY)
    events = stream_parquet_table(spark, folder, BEHAVIOR_LOG)
    run_available(late_rows_stream(events, f"{base}/late", f"{base}/checkpoint_late"))
    run_available(windowed_category_views_stream(events, table, f"{base}/checkpoint"))
    return table.current()


def hourly_revenue_stream(events: DataFrame, table: PartialSumTable, checkpoint: str):
    """Purchases and revenue per event-time hour, excluding late rows."""
    def add(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.groupBy(utc_hour_start("event_time").alias("hour_start"))
                     .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"), F.max("arrival_time").alias("newest")), batch_id)

    return events.where(is_type(PURCHASE) & ~is_late()).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)


def stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly purchase count and revenue from the event stream."""
    base = work_path(spark, "stream_hourly_revenue")
    table = PartialSumTable(spark, f"{base}/hourly", HOURLY_SCHEMA, ["hour_start"])
    run_available(hourly_revenue_stream(stream_parquet_table(spark, folder, BEHAVIOR_LOG), table,
                                        f"{base}/checkpoint"))
    return table.current()


SESSION_GAP_SECONDS = 1800
OPEN_SCHEMA = "user_id long, session_start timestamp, session_end timestamp, events long"


class SessionState:
    """Open sessions, closed sessions and the arrival-time progress of the session stream.

    A non-late row arriving later has ``event_time`` at least its arrival time
    minus two hours, and rows land in arrival order, so once the newest arrival
    is more than two hours plus the gap past a session's last event, no future
    row can extend that session and it is closed.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.open = StreamTable(spark, f"{self.base}/open", OPEN_SCHEMA)
        self.progress = StreamTable(spark, f"{self.base}/progress", "max_arrival timestamp")

    def closed(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.base}/closed").select(*OPEN_SCHEMA_COLUMNS)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
                return self.spark.createDataFrame([], OPEN_SCHEMA)
            raise

    def sessions(self) -> DataFrame:
        """All sessions so far: closed ones plus those still open (``session_end`` = last event + gap)."""
        both = self.closed().unionByName(self.open.current())
        return both.select("user_id", "session_start",
                           (F.col("session_end") + F.make_interval(secs=F.lit(SESSION_GAP_SECONDS)))
                           .alias("session_end"),
                           "events")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        last = self.open.last_batch()
        if (last is not None and batch_id <= last) or batch.isEmpty():
            return
        rows = batch.where(~is_late())
        arrived = batch.agg(F.max("arrival_time")).first()[0]
        previous = self.progress.current().first()
        newest = max([t for t in (arrived, previous[0] if previous else None) if t is not None], default=None)
        # Summarise the batch per (user, hour) first, so a heavy user's rows are not sorted in one task.
        intervals = local_sessions(rows, "user_id", "event_time", SESSION_GAP_SECONDS).select(
            "user_id", "session_start", "session_end", F.col("events").cast("long").alias("events"))
        merged = merge_intervals(self.open.current().unionByName(intervals), "user_id", SESSION_GAP_SECONDS)
        merged = merged.select("user_id", "session_start", "session_end", F.col("events").cast("long")).persist()
        if newest is not None:
            horizon = F.lit(newest) - F.expr(LATE_AFTER) - F.make_interval(secs=F.lit(SESSION_GAP_SECONDS))
            done = F.col("session_end") < horizon
        else:
            done = F.lit(False)
        merged.where(done).write.mode("overwrite").parquet(f"{self.base}/closed/batch={batch_id}")
        self.open.apply(batch_id, lambda current: merged.where(~done))
        if newest is not None:
            latest = self.spark.createDataFrame([(newest,)], "max_arrival timestamp")
            self.progress.apply(batch_id, lambda current: latest)
        merged.unpersist()


OPEN_SCHEMA_COLUMNS = ("user_id", "session_start", "session_end", "events")


def user_session_windows_stream(events: DataFrame, state: SessionState, checkpoint: str):
    """Activity sessions per user (30-minute inactivity gap) on the stream, late rows dropped."""
    return (events.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: state.apply(batch, batch_id)))


def stream_user_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user activity sessions built on the stream."""
    base = work_path(spark, "stream_user_session_windows")
    state = SessionState(spark, f"{base}/state")
    run_available(user_session_windows_stream(stream_parquet_table(spark, folder, BEHAVIOR_LOG), state,
                                              f"{base}/checkpoint"))
    return state.sessions()

"""The two reports kept current over a stream of landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.areas import clean_area
from clickrank.functions.events import FUNNEL_STEPS, VIEW, is_type
from clickrank.operators.funnel import step_column
from clickrank.operators.reports import AREA_COLUMNS, area_order
from clickrank.operators.ranking import top_n_per_group
from clickrank.session import work_path
from clickrank.sinks import store
from clickrank.streaming.tables import AppendLogTable, StreamTable, run_available, stream_parquet_table, upsert
from clickrank.tables import BEHAVIOR_LOG

FUNNEL_SCHEMA = "category_id string, view_count long, cart_count long, purchase_count long"
AREA_COUNT_SCHEMA = "area string, product_id string, view_count long"
AREA_RANK_SCHEMA = "area string, product_id string, view_count long, rank long"


def category_funnel_stream(events: DataFrame, totals: AppendLogTable, checkpoint: str):
    """Running per-category funnel totals; each batch appends the totals it changed to ``totals``."""
    counts = events.groupBy("category_id").agg(
        *[F.count_if(is_type(s)).alias(step_column(s)) for s in FUNNEL_STEPS])

    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(totals.append))


def stream_category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category view, cart and purchase totals over ``behavior_log`` read as a stream."""
    base = work_path(spark, "stream_category_funnel")
    totals = AppendLogTable(spark, f"{base}/totals", FUNNEL_SCHEMA, ["category_id"])
    run_available(category_funnel_stream(stream_parquet_table(spark, folder, BEHAVIOR_LOG), totals,
                                         f"{base}/checkpoint"))
    return totals.current()


def area_top3_stream(events: DataFrame, counts: StreamTable, ranking: StreamTable, store_dir: str,
                     checkpoint: str, n: int = 3):
    """Views per area and product kept in ``counts``; the top ``n`` of changed areas is re-ranked
    and the whole ranking republished to store table ``top3`` after each batch.

    A batch that is replayed after a stop goes through all three writes again: each table skips a
    batch that it already holds, so whichever writes were missing are made up for.

    Ranked rows that share a row key don't stop the stream: the store keeps the one with the longest area.
    """
    views = events.where(is_type(VIEW) & F.col("address_name").isNotNull())
    running = (views.groupBy(clean_area("address_name").alias("area"), "product_id")
               .agg(F.count(F.lit(1)).alias("view_count")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        counts.apply(batch_id, lambda current: upsert(current, batch, ["area", "product_id"]))
        changed = batch.select("area").distinct()
        fresh = counts.current().join(changed, "area", "left_semi")
        reranked = top_n_per_group(fresh, "area", area_order(), n).select(*AREA_COLUMNS)
        ranking.apply(batch_id, lambda current: current.join(changed, "area", "left_anti").unionByName(reranked))
        store.publish_areas(ranking.current(), store_dir, drop_shared=True)
        batch.unpersist()

    return (running.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(sink))


def stream_area_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Area top 3 most viewed products over ``behavior_log`` read as a stream."""
    base = work_path(spark, "stream_area_top3")
    counts = StreamTable(spark, f"{base}/counts", AREA_COUNT_SCHEMA)
    ranking = StreamTable(spark, f"{base}/ranking", AREA_RANK_SCHEMA)
    run_available(area_top3_stream(stream_parquet_table(spark, folder, BEHAVIOR_LOG), counts, ranking,
                                   f"{base}/store", f"{base}/checkpoint"))
    return ranking.current()

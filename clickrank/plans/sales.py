"""What drives sales: categories viewed before a purchase, reduced prices, and a place in the published ranking.

All read the landed event log ``behavior_log``; event types match exactly and repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.events import PURCHASE, VIEW, is_type, utc_day, utc_hour_start
from clickrank.plans.landed import behavior
from clickrank.plans.store_log import RANK_KEY_PATTERN
from clickrank.sinks.store import TOP10_FAMILY, TOP10_TABLE
from clickrank.tables import PUBLISH_CELLS, PUBLISH_RUNS, read_table

WEEK = 7 * 86_400_000_000  # microseconds


def _week(micros: Column) -> Column:
    return F.floor(micros / F.lit(WEEK))


def category_sales_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, its own sales and its share of all sales whose buyers viewed it in the seven days before.

    Time is cut into fixed weeks, so the seven days before a sale reach from one week into the next.  A shopper's views
    are reduced to the first and last one per category and week before they are joined: the earlier week counts if its
    last view is late enough, the later one if its first view is early enough.
    """
    events = behavior(spark, folder).withColumn("at", F.unix_micros("event_time"))
    views = (events.where(is_type(VIEW) & F.col("category_id").isNotNull()).groupBy("user_id", _week(F.col("at")).alias("week"), F.col("category_id").alias("source"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    sales = (events.where(is_type(PURCHASE) & F.col("price").isNotNull()).groupBy("user_id", "at", "category_id")
             .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue")))
    weeks = F.explode(F.array(_week(F.col("at")), _week(F.col("at")) - 1)).alias("week")
    seen = F.when(F.col("week") == _week(F.col("at")), F.col("first") <= F.col("at")).otherwise(F.col("last") >= F.col("at") - F.lit(WEEK))
    sources = (sales.select("user_id", "at").distinct().select("*", weeks).join(views, ["user_id", "week"]).where(seen)
               .groupBy("user_id", "at").agg(F.collect_set("source").alias("sources")))
    nothing = [F.lit(0.0).alias("sold"), F.lit(0.0).alias("credited"), F.lit(0).cast("long").alias("led")]
    own = F.struct("category_id", F.col("revenue").alias("sold"), F.when(F.col("sources").isNull(), F.col("revenue")).otherwise(0.0).alias("credited"), nothing[2])
    shares = F.transform(F.coalesce("sources", F.array().cast("array<string>")), lambda source: F.struct(
        source.alias("category_id"), nothing[0], (F.col("revenue") / F.size("sources")).alias("credited"),
        F.when(source.eqNullSafe(F.col("category_id")), 0).otherwise(F.col("sales")).alias("led")))
    return (sales.join(sources, ["user_id", "at"], "left").select(F.inline(F.concat(F.array(own), shares))).groupBy("category_id")
            .agg(F.sum("sold").alias("sold_revenue"), F.sum("credited").alias("credited_revenue"), F.sum("led").alias("led_sales")))


def promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, views and purchases at reduced and at regular prices, and how often views turn into purchases.

    A product's regular price is the one seen on the most days (the highest of several).  Rows are first counted per
    product and price, so what the windows compare is a product's few prices and not its rows.
    """
    priced = behavior(spark, folder).where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    alike = (priced.groupBy("product_id", "price", "category_id")
             .agg(F.collect_set(utc_day()).alias("days"), F.count_if(is_type(VIEW)).alias("views"), F.count_if(is_type(PURCHASE)).alias("purchases")))
    at_price = Window.partitionBy("product_id", "price")
    days = alike.withColumn("days", F.size(F.array_distinct(F.flatten(F.collect_list("days").over(at_price)))))
    regular = F.max(F.struct("days", "price")).over(Window.partitionBy("product_id"))["price"]
    judged = days.withColumn("reduced", F.col("price") < regular).where("views + purchases > 0")
    counts = {f"{kind}_{name}": F.sum(F.when(F.col("reduced") == (kind == "reduced"), F.col(name)).otherwise(0))
              for kind in ("reduced", "regular") for name in ("views", "purchases")}
    rates = {kind: F.try_divide(f"{kind}_purchases", f"{kind}_views").alias(f"{kind}_rate") for kind in ("reduced", "regular")}
    return (judged.groupBy("category_id").agg(*[count.alias(name) for name, count in counts.items()])
            .select("category_id", "reduced_views", "reduced_purchases", rates["reduced"], "regular_views", "regular_purchases", rates["regular"]))


def published_rank_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and the rank that the published top ten showed for it, the views and purchases of that time.

    Each version is listed under the hours in which it was shown, so events find theirs by their hour.  Events are
    counted per category and version before the ranks are looked up.
    """
    events = behavior(spark, folder).where(F.col("event_type").isin(VIEW, PURCHASE) & F.col("category_id").isNotNull())
    runs = read_table(spark, folder, PUBLISH_RUNS).where((F.col("table_name") == TOP10_TABLE) & F.col("committed_at").isNotNull())
    hour = F.expr("interval 1 hour")
    # Versions of one day follow each other; the day's last one is shown until the first of the next day with any.
    shown = runs.groupBy(F.col("committed_at").alias("since")).agg(F.max("run_id").alias("run_id")).withColumn("day", utc_day("since"))
    next_day = shown.groupBy("day").agg(F.min("since").alias("first")).select("day", F.lead("first").over(Window.orderBy("day")).alias("next_first"))
    until = F.coalesce(F.lead("since").over(Window.partitionBy("day").orderBy("since")), "next_first")
    last_event = events.agg(F.max("event_time") + hour).scalar()
    versions = (shown.join(next_day, "day").select("run_id", "since", F.coalesce(until, F.greatest("since", last_event)).alias("until"))
                .select("*", F.explode(F.sequence(utc_hour_start("since"), utc_hour_start("until"), hour)).alias("hour")))
    within = (F.col("event_time") >= F.col("since")) & (F.col("event_time") < F.col("until"))
    counted = (events.withColumn("hour", utc_hour_start()).join(versions, "hour").where(within).groupBy("run_id", "category_id")
               .agg(F.count_if(is_type(VIEW)).alias("views"), F.count_if(is_type(PURCHASE)).alias("purchases")))
    cells = read_table(spark, folder, PUBLISH_CELLS).where(
        (F.col("family") == TOP10_FAMILY) & (F.col("qualifier") == "category_id") & F.col("row_key").rlike(RANK_KEY_PATTERN))
    ranks = (cells.groupBy("run_id", F.col("value").alias("category_id"))
             .agg(F.min(F.regexp_extract("row_key", RANK_KEY_PATTERN, 1).cast("bigint")).alias("rank")))
    return (counted.join(ranks, ["run_id", "category_id"], "left").groupBy("category_id", "rank")
            .agg(F.sum("views").alias("views"), F.sum("purchases").alias("purchases")))

"""Repairing and explaining the reports: past rankings, area names, product details, clean events and the effect of dirty rows.

All read the landed event log ``behavior_log``; the clean event table also reads the raw ``event_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.areas import NBSP
from clickrank.functions.events import FUNNEL_STEPS, VIEW, is_type, utc_day
from clickrank.operators.copies import EVENT_FIELDS
from clickrank.operators.funnel import step_column, viewed_only
from clickrank.operators.ranking import global_rank, top_n_per_group
from clickrank.operators.reports import category_order, category_ranking
from clickrank.plans.landed import behavior
from clickrank.plans.raw_reports import event_lines
from clickrank.session import checkpoint_dir, work_path
from clickrank.sinks.bulk_load import bulk_load_area_views, read_loaded_cells
from clickrank.sinks.event_table import read_events, refresh_event_table

STEPS = [step_column(step) for step in FUNNEL_STEPS]
#: A name that covers at least this share of the rows is an area of its own (so there are at most a thousand).
KNOWN_AREA_SHARE = 1000
ROBOT_ROWS = 100


def category_top10_history(spark: SparkSession, folder: str) -> DataFrame:
    """For each day, the ten top categories over all rows that had arrived by its end.

    Rows are counted once, per arrival day and category.  A running total holds until the category's next day with
    rows, so the days between repeat it.
    """
    events = behavior(spark, folder).withColumn("day", utc_day("arrival_time"))
    days = events.select("day").distinct()
    daily = (events.where(F.col("event_type").isin(*FUNNEL_STEPS)).groupBy("day", "category_id")
             .agg(*[F.count_if(is_type(step)).alias(step_column(step)) for step in FUNNEL_STEPS]))
    history = Window.partitionBy("category_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(history), 1), days.agg(F.max("day")).scalar())
    running = daily.select("category_id", *[F.sum(step).over(history).alias(step) for step in STEPS], F.sequence("day", until).alias("days"))
    standing = running.where(F.col(step_column(VIEW)) > 0).withColumn("day", F.explode("days")).join(days, "day", "left_semi")
    return top_n_per_group(standing, "day", category_order(), 10).select("day", "category_id", *STEPS, "rank")


def area_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """The area that each raw area name means.

    Names are cleaned of no-break spaces (with a plus sign behind them) and outer blanks.  Frequent names are known
    areas; another name belongs to the longest known one that it continues after a space, or else stands for itself.
    Only the beginnings of a name that end at a space are looked up, not every pair of names.
    """
    checkpoint_dir(spark)
    cleaned = F.trim(F.replace(F.replace(F.col("address_name"), F.lit(f"{NBSP}+"), F.lit("")), F.lit(NBSP), F.lit("")))
    names = (behavior(spark, folder).where(F.col("address_name").isNotNull()).groupBy("address_name")
             .agg(F.count(F.lit(1)).alias("rows")).withColumn("cleaned", cleaned).checkpoint())
    known = (names.groupBy(F.col("cleaned").alias("known")).agg(F.sum("rows").alias("covered"))
             .where((F.col("known") != "") & (F.col("covered") * KNOWN_AREA_SHARE >= names.agg(F.sum("rows")).scalar())).select("known"))
    words = F.split("cleaned", " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    found = (names.select("address_name", F.explode(beginnings).alias("known")).join(F.broadcast(known), "known")
             .groupBy("address_name").agg(F.max_by("known", F.length("known")).alias("found")))
    return names.join(found, "address_name", "left").select("address_name", F.coalesce("found", "cleaned").alias("area"), "rows")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's usual category, code and brand, and its latest known price.

    Rows are first counted per combination of the three values, of which a product has few; the most frequent value of
    each column and the latest price follow from those counts.
    """
    price = F.when(F.col("price").isNotNull(), F.struct("event_time", "arrival_time", "price"))
    columns = ("category_id", "category_code", "brand")
    alike = (behavior(spark, folder).where(F.col("product_id").isNotNull()).groupBy("product_id", *columns)
             .agg(F.count(F.lit(1)).alias("n"), F.max(price).alias("latest")))
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("column"), F.col(name).alias("value")) for name in columns])).alias("one")
    counted = alike.select("product_id", "n", "latest", values).groupBy("product_id", "one").agg(F.sum("n").alias("n"), F.max("latest").alias("latest"))
    usual = [F.min(F.when((F.col("one.column") == name) & F.col("one.value").isNotNull(), F.struct(-F.col("n"), "one.value")))["value"].alias(name)
             for name in columns]
    return counted.groupBy("product_id").agg(*usual, F.max("latest")["price"].alias("price"))


def category_ranking_dirt_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's rank and views from the rows as stored, and from cleaned rows.

    Cleaning drops repeated rows, mends blanks and case of event types, and leaves out shoppers with at least a hundred
    rows that are all views.
    """
    events = behavior(spark, folder)
    cleaned = (events.select(*EVENT_FIELDS).distinct().groupBy("user_id", "category_id", F.lower(F.trim("event_type")).alias("event_type"))
               .agg(F.count(F.lit(1)).alias("n")))
    of_user = Window.partitionBy("user_id")
    robot = (F.sum("n").over(of_user) >= ROBOT_ROWS) & (F.sum(F.when(is_type(VIEW), F.col("n")).otherwise(0)).over(of_user) == F.sum("n").over(of_user))
    people = cleaned.withColumn("robot", robot).where("not robot")
    funnel = people.groupBy("category_id").agg(*[F.coalesce(F.sum(F.when(is_type(step), F.col("n"))), F.lit(0)).alias(step_column(step)) for step in FUNNEL_STEPS])
    ranked = {"raw": category_ranking(events), "clean": global_rank(viewed_only(funnel), category_order())}
    sides = [rows.select("category_id", *[F.col(value).alias(f"{side}_{name}") if side == own else F.lit(None).cast("long").alias(f"{side}_{name}")
                                          for side in ranked for name, value in (("rank", "rank"), ("views", step_column(VIEW)))])
             for own, rows in ranked.items()]
    both = sides[0].union(sides[1])
    return both.groupBy("category_id").agg(*[F.max(name).alias(name) for name in both.columns[1:]])


def clean_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct events of the landed log and the raw lines, from the table of clean events that this builds."""
    base = work_path(spark, "clean_events")
    refresh_event_table(behavior(spark, folder), event_lines(spark, folder), base)
    return read_events(spark, base).drop("day")


def area_views_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """The views of every area and product as store cells, loaded as files in key order."""
    target = work_path(spark, "bulk_load")
    bulk_load_area_views(behavior(spark, folder), target)
    return read_loaded_cells(spark, target)

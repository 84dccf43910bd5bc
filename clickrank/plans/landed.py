"""Reports and analyses over the landed, typed event table ``behavior_log``.

Event types match exactly (``View`` or ``" view"`` count as nothing), null
keys form their own groups, and collector retries (repeated rows) count each
time unless a query says otherwise.  Days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.areas import clean_area
from clickrank.functions.events import (
    CART, PURCHASE, VIEW, is_type, type_flag, utc_day, utc_hour_start, utc_week_start,
)
from clickrank.operators.baskets import frequent_pairs
from clickrank.operators.copies import event_copies
from clickrank.operators.funnel import funnel_by_joins, funnel_counts, step_column, viewed_only
from clickrank.operators.ranking import collect_sorted, top_k, top_n_per_group
from clickrank.operators.reports import (
    area_order, area_top_n, area_view_counts, category_funnel, category_order, category_ranking, category_top_n,
)
from clickrank.operators.sessions import consecutive_pairs, gap_sessions as sessionize
from clickrank.plans.raw_reports import event_lines
from clickrank.session import work_path
from clickrank.sources.event_lines import parse_event_lines, valid_for_category
from clickrank.tables import BEHAVIOR_LOG, read_table


def behavior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BEHAVIOR_LOG)


def _count() -> F.Column:
    return F.count(F.lit(1))


# ---- the two reports and their intermediate tables -------------------------------------------

def landed_category_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 categories by views, carts, purchases over the whole landed log."""
    return category_top_n(behavior(spark, folder), 10)


def landed_area_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 most viewed products per cleaned area over the landed log."""
    return area_top_n(behavior(spark, folder), 3)


def category_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per category and event type as stored (no trimming or case folding)."""
    return (behavior(spark, folder).groupBy("category_id", "event_type")
            .agg(_count().alias("event_count")))


def area_product_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per cleaned area and product, without any cut."""
    return area_view_counts(behavior(spark, folder))


def category_funnel_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Every viewed category with zero-filled funnel counts and its global rank."""
    return category_ranking(behavior(spark, folder))


def area_product_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, all viewed products ordered from most to least viewed (then id, nulls last)."""
    counts = area_view_counts(behavior(spark, folder))
    keys = [-F.col("view_count"), F.col("product_id").isNull(), F.col("product_id")]
    return collect_sorted(counts, "area", ["product_id", "view_count"], keys, "products")


def area_ties_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Area top 3 where products tied at the cut are all kept (competition rank)."""
    return area_top_n(behavior(spark, folder), 3, with_ties=True)


def area_name_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw area name with its default and literal cleaning and its row count."""
    return (behavior(spark, folder).where(F.col("address_name").isNotNull())
            .groupBy("address_name").agg(_count().alias("rows"))
            .select("address_name", clean_area("address_name").alias("cleaned"),
                    clean_area("address_name", as_written=True).alias("as_written"), "rows"))


def row_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Glued area+product row keys shared by two or more distinct (area, product) pairs."""
    pairs = (area_view_counts(behavior(spark, folder)).where(F.col("product_id").isNotNull())
             .select("area", "product_id").distinct())
    return (pairs.groupBy(F.concat("area", "product_id").alias("row_key"))
            .agg(_count().alias("pair_count"), F.sort_array(F.collect_list("area")).alias("areas"))
            .where(F.col("pair_count") >= 2))


def dedup_behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event row once with the number of copies; written as a table."""
    path = work_path(spark, "dedup_behavior_log")
    event_copies(behavior(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


# ---- funnel variants ---------------------------------------------------------------------------

def daily_category_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten most viewed categories, ties broken by carts, purchases, id."""
    events = behavior(spark, folder).withColumn("day", utc_day())
    funnel = viewed_only(funnel_counts(events, ["day", "category_id"]))
    ranked = top_n_per_group(funnel, "day", category_order(), 10)
    return ranked.select("day", "category_id", "view_count", "cart_count", "purchase_count", "rank")


def category_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """View-to-cart and view-to-purchase rates per viewed category."""
    funnel = category_funnel(behavior(spark, folder))
    return funnel.select("category_id", "view_count", "cart_count", "purchase_count",
                         (F.col("cart_count") / F.col("view_count")).alias("cart_rate"),
                         (F.col("purchase_count") / F.col("view_count")).alias("purchase_rate"))


def combined_sources_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Category funnel over the landed log plus the valid raw JSON lines."""

    landed = behavior(spark, folder).select("category_id", "event_type")
    raw = (valid_for_category(parse_event_lines(event_lines(spark, folder), ("event_type", "category_id")))
           .select("category_id", "event_type"))
    counts = funnel_counts(landed.unionByName(raw), "category_id", only_steps=False)
    return counts.select("category_id", *[F.col(step_column(s)).cast("long").alias(step_column(s))
                                          for s in (VIEW, CART, PURCHASE)])


def brand_views_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed brands (exact brand text), ties by brand."""
    views = behavior(spark, folder).where(is_type(VIEW) & F.col("brand").isNotNull())
    counts = views.groupBy("brand").agg(_count().alias("view_count"))
    return top_k(counts, [F.desc("view_count"), F.asc("brand")], 10)


def category_purchases_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the three most purchased products."""
    rows = behavior(spark, folder).where(is_type(PURCHASE) & F.col("category_id").isNotNull()
                                         & F.col("product_id").isNotNull())
    counts = rows.groupBy("category_id", "product_id").agg(_count().alias("purchases"))
    return top_n_per_group(counts, "category_id", [F.desc("purchases"), F.asc("product_id")], 3)


def category_view_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of all views."""
    views = behavior(spark, folder).where(is_type(VIEW))
    counts = views.groupBy("category_id").agg(_count().alias("view_count"))
    total = views.agg(_count())
    return counts.select("category_id", "view_count",
                         (F.col("view_count") / total.scalar()).cast("double").alias("share"))


def top_category_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers in the most viewed category (ties: smallest id), with purchases and spend there."""
    events = behavior(spark, folder)
    views = (events.where(is_type(VIEW) & F.col("category_id").isNotNull())
             .groupBy("category_id").agg(_count().alias("views")))
    top = views.orderBy(F.desc("views"), F.asc("category_id")).limit(1).select("category_id")
    buys = events.where(is_type(PURCHASE) & (F.col("category_id") == top.scalar()))
    return (buys.groupBy("user_id", "category_id")
            .agg(_count().alias("purchases"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("spend"))
            .select("user_id", "category_id", "purchases", "spend"))


# ---- hierarchy ------------------------------------------------------------------------------------

def _prefixes(code: F.Column) -> F.Column:
    parts = F.split(code, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "."))


def category_code_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Events and purchases per category code, per first two levels, per first level and overall."""
    rows = behavior(spark, folder).where(F.col("category_code").isNotNull())
    parts = F.split("category_code", r"\.")
    rows = rows.select(parts[0].alias("level1"), F.array_join(F.slice(parts, 1, 2), ".").alias("level2"),
                       "category_code", type_flag(PURCHASE).alias("_p"))
    rolled = rows.rollup("level1", "level2", "category_code").agg(
        _count().alias("events"), F.sum("_p").cast("long").alias("purchases"),
        F.grouping_id().alias("_g"))
    depth = (F.lit(3) - F.bit_count("_g")).cast("int")
    return rolled.select(depth.alias("depth"), "level1", "level2", "category_code", "events", "purchases")


def _dots(col: str) -> F.Column:
    return F.size(F.split(F.col(col), r"\.")) - 1


def category_hierarchy_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every ancestor/descendant pair of dotted category paths with events under the ancestor."""
    codes = (behavior(spark, folder).where(F.col("category_code").isNotNull())
             .groupBy("category_code").agg(_count().alias("n")))
    under = (codes.select(F.explode(_prefixes(F.col("category_code"))).alias("ancestor"), "n")
             .groupBy("ancestor").agg(F.sum("n").cast("long").alias("events")))
    nodes = under.select(F.col("ancestor").alias("descendant"))
    pairs = nodes.select(F.explode(_prefixes(F.col("descendant"))).alias("ancestor"), "descendant")
    return (pairs.join(under, "ancestor")
            .select("ancestor", "descendant", (_dots("descendant") - _dots("ancestor")).cast("int")
                    .alias("depth_gap"), "events"))


def area_event_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Event counts by cleaned area and event type with all subtotals and the grand total."""
    rows = behavior(spark, folder).select(clean_area("address_name").alias("area"), "event_type")
    cube = rows.cube("area", "event_type").agg(
        _count().alias("events"), F.grouping("area").alias("_ga"), F.grouping("event_type").alias("_gt"))
    return cube.select("area", "event_type", (F.col("_ga") == 1).alias("all_areas"),
                       (F.col("_gt") == 1).alias("all_types"), "events")


# ---- time series -----------------------------------------------------------------------------

def daily_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue per day and category."""
    rows = behavior(spark, folder).where(is_type(PURCHASE))
    return (rows.groupBy(utc_day().alias("day"), "category_id")
            .agg(_count().alias("purchases"), F.sum("price").alias("revenue")))


def hourly_category_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per category per UTC clock hour."""
    rows = behavior(spark, folder).where(is_type(VIEW))
    return (rows.groupBy(utc_hour_start().alias("hour_start"), "category_id")
            .agg(_count().alias("views")))


def _daily_views(spark: SparkSession, folder: str) -> DataFrame:
    rows = behavior(spark, folder).where(is_type(VIEW) & F.col("category_id").isNotNull())
    return rows.groupBy("category_id", utc_day().alias("day")).agg(_count().alias("views"))


def daily_cumulative_category_views(spark: SparkSession, folder: str) -> DataFrame:
    """Daily views per category and their running total."""
    daily = _daily_views(spark, folder)
    w = Window.partitionBy("category_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_views", F.sum("views").over(w).cast("long"))


def category_views_7day_average(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing average of daily views per category, missing days counting as zero."""
    daily = _daily_views(spark, folder)
    last_day = behavior(spark, folder).where(is_type(VIEW)).agg(F.max(utc_day()))
    spans = daily.groupBy("category_id").agg(F.min("day").alias("first_day"))
    calendar = spans.select("category_id", F.explode(
        F.sequence("first_day", last_day.scalar(), F.expr("interval 1 day"))).alias("day"))
    filled = (calendar.join(daily, ["category_id", "day"], "left")
              .select("category_id", "day", F.coalesce("views", F.lit(0)).cast("long").alias("views")))
    w = Window.partitionBy("category_id").orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", (F.sum("views").over(w) / F.lit(7.0)).cast("double"))


def _active_periods(spark: SparkSession, folder: str, period: F.Column) -> DataFrame:
    """Per user, the set of periods (days or weeks) with any activity and the first of them.

    The set is bounded by the calendar, not by the user's number of events, and
    is combined map-side, so this takes one shuffle on the user id.
    """
    return (behavior(spark, folder).groupBy("user_id").agg(F.collect_set(period).alias("periods"))
            .select("user_id", F.array_min("periods").alias("first"), F.explode("periods").alias("period")))


def daily_new_returning_users(spark: SparkSession, folder: str) -> DataFrame:
    """Active, first-time and returning shoppers per day."""
    days = _active_periods(spark, folder, utc_day())
    return (days.groupBy(F.col("period").alias("day"))
            .agg(_count().alias("active_users"), F.count_if(F.col("period") == F.col("first")).alias("new_users"))
            .select("day", "active_users", "new_users",
                    (F.col("active_users") - F.col("new_users")).alias("returning_users")))


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Users per first-activity week (Monday start) and how many are active N weeks later."""
    weeks = _active_periods(spark, folder, utc_week_start())
    counts = (weeks.groupBy(F.col("first").alias("cohort_week"),
                            (F.datediff("period", "first") / 7).cast("int").alias("week_offset"))
              .agg(_count().alias("active_users")))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "week_offset", size.alias("cohort_size"), "active_users")


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: rows, rows over an hour late, rows with a clock ahead, worst delay."""
    rows = behavior(spark, folder)
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return (rows.groupBy(utc_day("arrival_time").alias("day"))
            .agg(_count().alias("rows"),
                 F.count_if(F.col("arrival_time") > F.col("event_time") + F.expr("interval 1 hour")).alias("late_rows"),
                 F.count_if(F.col("event_time") > F.col("arrival_time")).alias("ahead_rows"),
                 F.max(delay).cast("double").alias("max_delay_seconds")))


# ---- shoppers and sessions -----------------------------------------------------------------------

def user_funnel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per shopper: views, carts, purchases, sessions and first/last event."""
    rows = behavior(spark, folder)
    return rows.groupBy("user_id").agg(
        F.count_if(is_type(VIEW)).alias("views"), F.count_if(is_type(CART)).alias("carts"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
        F.count_distinct("user_session").alias("sessions"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))


def session_funnel_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Deepest funnel stage reached by each session."""
    rows = behavior(spark, folder).where(F.col("user_session").isNotNull())
    agg = rows.groupBy("user_session").agg(
        _count().alias("events"), F.max(is_type(PURCHASE)).alias("_p"),
        F.max(is_type(CART)).alias("_c"), F.max(is_type(VIEW)).alias("_v"))
    stage = (F.when(F.col("_p"), F.lit(PURCHASE)).when(F.col("_c"), F.lit(CART))
             .when(F.col("_v"), F.lit(VIEW)).otherwise(F.lit("none")))
    return agg.select("user_session", "events", stage.alias("stage"))


def cart_abandoned_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with a cart event and no purchase."""
    rows = behavior(spark, folder).where(F.col("user_session").isNotNull()
                                         & F.col("event_type").isin(CART, PURCHASE))
    cart = is_type(CART)
    agg = rows.groupBy("user_session").agg(
        F.count_if(cart).alias("cart_events"), F.count_if(is_type(PURCHASE)).alias("_purchases"),
        F.count_distinct(F.when(cart, F.col("product_id"))).alias("carted_products"),
        F.max(F.when(cart, F.col("event_time"))).alias("last_cart_time"))
    return (agg.where((F.col("cart_events") > 0) & (F.col("_purchases") == 0))
            .select("user_session", "cart_events", "carted_products", "last_cart_time"))


def carted_never_purchased(spark: SparkSession, folder: str) -> DataFrame:
    """Products each shopper carted but never bought."""
    rows = behavior(spark, folder).where(F.col("product_id").isNotNull() & F.col("event_type").isin(CART, PURCHASE))
    agg = rows.groupBy("user_id", "product_id").agg(
        F.count_if(is_type(CART)).alias("cart_events"), F.count_if(is_type(PURCHASE)).alias("_purchases"),
        F.max(F.when(is_type(CART), F.col("event_time"))).alias("last_cart_time"))
    return (agg.where((F.col("cart_events") > 0) & (F.col("_purchases") == 0))
            .select("user_id", "product_id", "cart_events", "last_cart_time"))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers who bought on at least two distinct days."""
    rows = behavior(spark, folder).where(is_type(PURCHASE))
    agg = rows.groupBy("user_id").agg(
        F.count_distinct(utc_day()).alias("purchase_days"), _count().alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("spend"))
    return agg.where(F.col("purchase_days") >= 2)


def view_only_heavy_users(spark: SparkSession, folder: str, min_views: int = 100) -> DataFrame:
    """Robot-like shoppers: only exact views, at least ``min_views`` rows.

    Candidates are found with plain counts first; distinct sessions and
    products are then counted for those few users only.
    """
    rows = behavior(spark, folder)
    candidates = (rows.groupBy("user_id")
                  .agg(_count().alias("_rows"), F.count_if(is_type(VIEW)).alias("_views"))
                  .where((F.col("_rows") == F.col("_views")) & (F.col("_rows") >= min_views))
                  .select("user_id"))
    # Every row of a candidate is a view, so the row count of the second pass is the view count.
    return (rows.join(candidates, "user_id", "left_semi")
            .groupBy("user_id").agg(_count().alias("views"), F.count_distinct("user_session").alias("sessions"),
                                    F.count_distinct("product_id").alias("products")))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per session: users, span, events, products, purchases and revenue."""
    rows = behavior(spark, folder).where(F.col("user_session").isNotNull())
    agg = rows.groupBy("user_session").agg(
        F.count_distinct("user_id").alias("users"),
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        _count().alias("events"), F.count_distinct("product_id").alias("products"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
        F.coalesce(F.sum(F.when(is_type(PURCHASE), F.col("price"))), F.lit(0.0)).alias("revenue"))
    duration = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)
    return agg.select("user_session", "users", "start_time", "end_time",
                      duration.cast("double").alias("duration_seconds"),
                      "events", "products", "purchases", "revenue")


def product_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: distinct prices, price range, first and last time seen, rows."""
    rows = behavior(spark, folder).where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    return rows.groupBy("product_id").agg(
        F.count_distinct("price").alias("distinct_prices"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"), _count().alias("rows"))


def view_to_purchase_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time from first view to first purchase per shopper and product.

    The earliest view not after the first purchase is the earliest view
    overall whenever that one is not after the first purchase (otherwise there
    is none), so one aggregation per (user, product) gives the answer.
    """
    rows = behavior(spark, folder).where(F.col("product_id").isNotNull() & F.col("event_type").isin(VIEW, PURCHASE))
    agg = rows.groupBy("user_id", "product_id").agg(
        F.min(F.when(is_type(PURCHASE), F.col("event_time"))).alias("first_purchase"),
        F.min(F.when(is_type(VIEW), F.col("event_time"))).alias("_first_view_any"))
    bought = agg.where(F.col("first_purchase").isNotNull())
    first_view = F.when(F.col("_first_view_any") <= F.col("first_purchase"), F.col("_first_view_any"))
    latency = (F.unix_micros("first_purchase") - F.unix_micros("first_view")) / F.lit(1e6)
    return (bought.select("user_id", "product_id", first_view.alias("first_view"), "first_purchase")
            .select("user_id", "product_id", "first_view", "first_purchase",
                    latency.cast("double").alias("latency_seconds")))


def gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions rebuilt from 30-minute inactivity gaps per shopper."""

    return sessionize(behavior(spark, folder), counts={"purchases": type_flag(PURCHASE)})


def event_type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of consecutive event-type pairs within sessions.

    Order: event time, arrival time, then event type with null first.  Pairs
    are built per (session, hour) and stitched across hours, so a long session
    never has to be sorted in one task.
    """

    rows = behavior(spark, folder).where(F.col("user_session").isNotNull())
    order = F.struct("event_time", "arrival_time", F.col("event_type").isNotNull(), "event_type")
    pairs = consecutive_pairs(rows, "user_session", order, F.col("event_type"), utc_hour_start())
    return (pairs.groupBy(F.col("from_value").alias("from_type"), F.col("to_value").alias("to_type"))
            .agg(_count().alias("transitions")))


def bought_together_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least two sessions."""
    baskets = (behavior(spark, folder)
               .where(is_type(PURCHASE) & F.col("user_session").isNotNull() & F.col("product_id").isNotNull())
               .select(F.col("user_session").alias("basket"), "product_id").distinct())
    return frequent_pairs(baskets, min_support=2)


def area_daily_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's and area's three most viewed products."""
    rows = behavior(spark, folder).where(is_type(VIEW) & F.col("address_name").isNotNull())
    counts = (rows.groupBy(utc_day().alias("day"), clean_area("address_name").alias("area"), "product_id")
              .agg(_count().alias("view_count")))
    return top_n_per_group(counts, ["day", "area"], area_order(), 3).select(
        "day", "area", "product_id", "view_count", "rank")


def stratified_event_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Reproducible sample with a fixed fraction per exact event type.

    Each row is kept or not by a hash of the seed and its place (file and row
    number), so the sample does not depend on how the scan is split.
    """
    fractions = {VIEW: 0.01, CART: 0.05, "remove_from_cart": 0.05, PURCHASE: 0.2}
    rows = behavior(spark, folder)
    place = F.xxhash64(F.lit(seed), F.element_at(F.split("_metadata.file_path", "/"), -1), "_metadata.row_index")
    chance = F.lit(0.0)
    for event_type, fraction in fractions.items():
        chance = F.when(F.col("event_type") == event_type, fraction).otherwise(chance)
    return rows.where(F.pmod(place, F.lit(1_000_000)) < chance * 1_000_000)


def funnel_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """The category funnel in its join form: view counts left-joined with cart and purchase counts.

    Categories without views are dropped; null ids match each other; missing
    counts become 0.  Gives the same rows as the single-aggregation funnel.
    """

    return funnel_by_joins(behavior(spark, folder))

"""The two ranking reports: category top 10 and per-area top 3.

Both take a frame of events with at least ``event_type`` and the key columns
(raw lines parsed by :mod:`clickrank.sources.event_lines`, or the landed
``behavior_log`` table) and return typed ranking rows.

Category ranking plan: scan (filter ``event_type IN (view, cart, purchase)``
pushed down) -> partial aggregate -> one exchange -> final aggregate ->
``TakeOrderedAndProject`` -> a 10-row window for the rank.

Area ranking plan: scan (view filter pushed down) -> partial aggregate ->
exchange on (area, product) -> final aggregate -> partial ``WindowGroupLimit``
-> exchange on area -> ``WindowGroupLimit`` -> window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.areas import clean_area
from clickrank.functions.events import FUNNEL_STEPS, VIEW, is_type
from clickrank.operators.funnel import funnel_counts, step_column, viewed_only
from clickrank.operators.ranking import global_rank, top_k, top_n_per_group

CATEGORY_COLUMNS = ("category_id", "view_count", "cart_count", "purchase_count", "rank")
AREA_COLUMNS = ("area", "product_id", "view_count", "rank")


def category_order(key: str = "category_id"):
    """Views, then carts, then purchases, all descending; then the id as text, nulls last."""
    return [F.desc(step_column(s)) for s in FUNNEL_STEPS] + [F.asc_nulls_last(key)]


def category_funnel(events: DataFrame, key: str = "category_id") -> DataFrame:
    """Viewed categories with their view, cart and purchase counts (zero when missing)."""
    return viewed_only(funnel_counts(events, key)).select(
        key, *[F.col(step_column(s)).cast("long").alias(step_column(s)) for s in FUNNEL_STEPS])


def category_totals(counts: DataFrame) -> DataFrame:
    """Views, carts and purchases per category from counted event lines (``event_type, category_id, n``)."""
    return counts.groupBy("category_id").agg(*[
        F.coalesce(F.sum(F.when(is_type(step), F.col("n"))), F.lit(0)).alias(step_column(step)) for step in FUNNEL_STEPS])


def category_top_n(events: DataFrame, n: int = 10, as_written: bool = False) -> DataFrame:
    """The ``n`` most viewed categories of ``events``; see :func:`rank_categories`."""
    return rank_categories(funnel_counts(events), n, as_written)


def rank_categories(funnel: DataFrame, n: int = 10, as_written: bool = False) -> DataFrame:
    """The ``n`` most viewed categories of a funnel, ties broken by carts then purchases then id.

    ``as_written=True`` reproduces earlier published rankings, which keyed the split
    counts by event type instead of category: it returns the ``n`` largest
    per-category view counts, each labelled ``view`` with zero carts and purchases.
    """
    if as_written:
        ranked = top_k(viewed_only(funnel), [F.desc("view_count"), F.asc_nulls_last("category_id")], n)
        return ranked.select(F.lit(VIEW).alias("category_id"), "view_count",
                             F.lit(0).cast("long").alias("cart_count"),
                             F.lit(0).cast("long").alias("purchase_count"), "rank")
    return top_k(viewed_only(funnel), category_order(), n).select(*CATEGORY_COLUMNS)


def category_ranking(events: DataFrame) -> DataFrame:
    """Every viewed category with its rank (the full list, distributed ranking)."""
    return global_rank(category_funnel(events), category_order()).select(*CATEGORY_COLUMNS)


def area_view_counts(events: DataFrame, as_written: bool = False) -> DataFrame:
    """Views per cleaned area and product (null product is a group); rows without an area are left out."""
    views = events.where(is_type(VIEW) & F.col("address_name").isNotNull())
    return (views.groupBy(clean_area("address_name", as_written).alias("area"), "product_id")
            .agg(F.count(F.lit(1)).alias("view_count")))


def area_order():
    return [F.desc("view_count"), F.asc_nulls_last("product_id")]


def area_totals(counts: DataFrame) -> DataFrame:
    """Views per area and product from counted event lines (``event_type, area, product_id, reason, n``)."""
    return (counts.where(F.col("reason").isNull() & is_type(VIEW)).groupBy("area", "product_id")
            .agg(F.sum("n").alias("view_count")))


def area_top_n(events: DataFrame, n: int = 3, as_written: bool = False, with_ties: bool = False) -> DataFrame:
    """Each area's ``n`` most viewed products of ``events``; see :func:`rank_areas`."""
    return rank_areas(area_view_counts(events, as_written), n, with_ties)


def rank_areas(counts: DataFrame, n: int = 3, with_ties: bool = False) -> DataFrame:
    """Each area's ``n`` most viewed products, ties broken by product id as text, nulls last.

    ``with_ties=True`` ranks by views only (1 + products with strictly more
    views) and keeps every product ranked ``n`` or better.
    """
    order = [F.desc("view_count")] if with_ties else area_order()
    return top_n_per_group(counts, "area", order, n, with_ties=with_ties).select(*AREA_COLUMNS)

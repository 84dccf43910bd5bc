"""Products bought together.

A basket is the set of distinct products of one session.  The support of a
product pair is the number of baskets holding both.  Products held by fewer
than ``min_support`` baskets are dropped first, since no pair with them can
qualify; the others are paired within their baskets by a join on the basket,
which adaptive execution splits where one basket is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(baskets: DataFrame, min_support: int = 2) -> DataFrame:
    """Product pairs held by at least ``min_support`` baskets: ``product_a, product_b, sessions``.

    ``baskets`` has one row per distinct (``basket``, ``product_id``).
    """
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_support).select("product_id"))
    kept = baskets.join(frequent, "product_id", "left_semi")
    first, second = (kept.select("basket", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    return (first.join(second, "basket").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= min_support))

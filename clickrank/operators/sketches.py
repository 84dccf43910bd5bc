"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), whose
small-cardinality mode is exact and whose sketches can be stored and merged
(``hll_union_agg``) for incremental runs.  Quantiles use ``percentile_approx``,
heavy hitters ``approx_top_k``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, lg_config_k: int = 14) -> Column:
    """Estimated distinct non-null values; exact for small sets, ~0.8% error at lgK=14."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k))


def approx_quantiles(col: str, quantiles, accuracy: int = 10000) -> Column:
    """Approximate quantiles (values that occur in the data), rank error <= 1/accuracy."""
    return F.percentile_approx(F.col(col), list(quantiles), accuracy)


def heavy_hitters(df: DataFrame, key: str, share: float, counters: int = 100_000) -> DataFrame:
    """Values holding at least ``share`` of the non-null ``key`` rows, with estimated counts.

    One pass over the rows with at most ``counters`` counters a task.  A value is
    returned from an estimate of 95% of ``share``, far more slack than the
    summary's error, so no value at or above ``share`` is missed.
    """
    least = 0.95 * share
    found = df.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("_rows"), F.expr(f"approx_top_k({key}, {math.ceil(1 / least) + 1}, {counters})").alias("_top"))
    return (found.select("_rows", F.inline("_top")).where(F.col("count") >= least * F.col("_rows"))
            .select(F.col("item").alias(key), F.col("count").alias("est_views")))

"""Ranking: global top-k, full global ranks, and top-n per group.

* :func:`top_k` sorts and cuts in one ``TakeOrderedAndProject`` (each task
  keeps only its k best rows), then numbers the k rows.
* :func:`global_rank` numbers every row of a frame without moving all rows to
  one task: rows are range-partitioned by the order, each partition numbers
  its own rows, and a per-partition row count (one row per partition, so its
  size is bounded by the partition count) gives each partition's offset.
* :func:`top_n_per_group` uses ``row_number``/``rank`` over a partitioned
  window; Spark inserts a ``WindowGroupLimit`` before and after the shuffle,
  so each task forwards at most n rows per group even for a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.session import checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` (no gaps, no shared ranks)."""
    cut = df.orderBy(*order).limit(k)
    return cut.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order`` (ties broken by the order given).

    The order should be total (end with a unique key) for a reproducible rank.
    The range-partitioned frame is checkpointed to the shared folder so that
    the partition of each row is fixed before the offsets are counted.
    """
    checkpoint_dir(df.sparkSession)
    parted = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    return (parted.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop("_part", "_offset"))


def top_n_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], n: int,
                    rank_col: str = "rank", with_ties: bool = False) -> DataFrame:
    """Within each group, rows ranked 1..n by ``order``.

    ``with_ties=False`` numbers rows (ties never extend the cut); ``with_ties=True``
    uses the competition rank (1 + number of strictly better rows), so rows tied
    at the cut are all kept.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.rank() if with_ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w).cast("long")).where(F.col(rank_col) <= n)


def collect_sorted(df: DataFrame, group: str, fields: Sequence[str], sort_keys: Sequence[Column],
                   name: str) -> DataFrame:
    """One row per group with an array of ``fields`` structs sorted by ``sort_keys``.

    ``sort_keys`` are compared ascending, in order (negate a number to sort it
    descending; put ``col.isNull()`` before ``col`` to sort its nulls last).  The
    array holds one element per row of the group, so use it where the consumer
    needs the whole list (a group's list must fit in one task's memory); the
    aggregation itself is a plain ``collect_list`` with no window or sort stage.
    """
    item = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)], *[F.col(f).alias(f) for f in fields])
    return (df.groupBy(group).agg(F.sort_array(F.collect_list(item)).alias("_items"))
            .select(group, F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name)))

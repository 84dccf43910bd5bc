"""Graph analyses on DataFrames: connected components and PageRank.

Both iterate joins and aggregations over an edge frame.  Each iteration's
result is checkpointed to the shared folder, so the plan stays short however
many iterations run and a lost executor recomputes at most one iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.session import checkpoint_dir, work_path

#: Links that one task goes through in an iteration of PageRank, at most, if they are dealt out evenly.
LINKS_PER_TASK = 8_000_000


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node it is connected to.

    Large-star links each node's larger neighbours to its smallest one,
    small-star does the same for its smaller neighbours.  Both keep what is
    connected and end, after a number of rounds that grows with the logarithm of
    the longest path, in one star per component.  Neighbour minima are combined
    in each task before the shuffle, and no neighbourhood is ever gathered.
    """
    checkpoint_dir(links.sparkSession)
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = links.select(low, high).where("low < high").distinct().checkpoint()

    def mark(frame: DataFrame) -> tuple:
        return frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()

    before = mark(edges)
    while True:
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = (both.where("other > node").join(smallest, "node")
                 .select(F.col("m").alias("low"), F.col("other").alias("high")).distinct())
        under = large.groupBy("high").agg(F.min("low").alias("m"))
        joined = large.join(under, "high")
        edges = (joined.select(F.col("m").alias("low"), F.explode(F.array("low", "high")).alias("high"))
                 .where("low < high").distinct().checkpoint())
        after = mark(edges)
        if after == before:
            break
        before = after
    roots = edges.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("root"))
    return roots.union(edges.select(F.col("high").alias("node"), F.col("low").alias("root")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node: ``node, component``.

    ``nodes`` has column ``node``; ``edges`` has ``src, dst`` (treated as undirected).
    """
    roots = smallest_reachable(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return nodes.distinct().join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
             max_iterations: int = 500, check_every: int = 5) -> DataFrame:
    """PageRank of a weighted directed graph: ``node, score`` (scores sum to 1).

    ``edges`` has ``src, dst, weight``.  Nodes are all ends of edges.  Mass of
    nodes without outgoing edges is spread evenly over all nodes.  Iterates
    until the total absolute change between two iterations is below
    ``tolerance`` (checked every ``check_every`` iterations).

    Links are dealt out by their source once and stay there, next to the scores
    of the same nodes.  An iteration shuffles only what flows into each node,
    added up in each task first.  This needs partitions that are the same in
    every iteration, so the iterations run in a session of their own, in which
    adaptive execution does not merge partitions; the caller's settings stay as
    they are.

    Every iteration is one checkpointed job: the scores reference the previous
    iteration's checkpoint only, so the plan stays one iteration deep, and the
    mass of nodes without outgoing edges enters as a scalar subquery of the
    same job.
    """
    spark = edges.sparkSession
    place = work_path(spark, "pagerank")
    edges.select("src", "dst", "weight").write.parquet(f"{place}/edges")
    steady = spark.newSession()
    stored = steady.read.parquet(f"{place}/edges")
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(stored.count() / LINKS_PER_TASK))
    steady.conf.set("spark.sql.adaptive.enabled", "false")
    steady.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    steady.conf.set("spark.sql.shuffle.partitions", str(parts))
    links = stored.repartition(parts, "src").sortWithinPartitions("src").checkpoint(eager=True)
    ends = links.select(F.col("src").alias("node"), "weight").union(
        links.select("dst", F.lit(None).cast(links.schema["weight"].dataType)))
    nodes = ends.groupBy("node").agg(F.sum("weight").alias("out_weight")).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    scores = nodes.select("node", "out_weight", F.lit(1.0 / n).alias("score"))
    for iteration in range(1, max_iterations + 1):
        dangling = scores.where(F.col("out_weight").isNull()).agg(F.coalesce(F.sum("score"), F.lit(0.0)))
        given = scores.select(F.col("node").alias("src"), (F.col("score") / F.col("out_weight")).alias("_each"))
        incoming = (links.join(given, "src").groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("_each") * F.col("weight")).alias("_in")))
        base = (F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling.scalar() / F.lit(n)))
        updated = (scores.join(incoming, "node", "left")
                   .select("node", "out_weight", base.alias("score"), F.col("score").alias("_old"))
                   .checkpoint(eager=True))
        scores = updated.drop("_old")
        if iteration % check_every == 0 or iteration == max_iterations:
            delta = updated.agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0]
            if delta is None or delta < tolerance:
                scores.select("node", "score").write.parquet(f"{place}/scores")
                return spark.read.parquet(f"{place}/scores")
    raise RuntimeError(f"PageRank still changes by {delta} after {max_iterations} iterations")

"""Exact de-duplication of texts by skew-safe combining.

Copies are merged three times: inside each task, then per salted digest
group, then over the salts.  Every merge groups by the digest *and* the full
text, so two texts are equal only when their characters are.  A group that
holds a third of all rows reaches the second merge as one row per task and
the third as one row per salt.

Rules: a null text counts as empty; of equal texts the row with the largest
``doc_id`` stays (a null id is smaller than any other); rows may carry any
further columns, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _content() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _combine(docs: DataFrame, best: Column, salts: int) -> DataFrame:
    """One row per distinct text: ``digest, content, best`` (the largest) and ``size`` (rows with that text)."""
    rows = docs.select(F.sha2(_content(), 256).alias("digest"), _content().alias("content"), best.alias("best"),
                       F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    per_salt = (rows.groupBy("digest", "salt", "content")
                .agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("size")))
    return per_salt.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("size").alias("size"))


def duplicate_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """For each row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest ``doc_id`` with the same text.  Rows that repeat
    both id and text count in ``group_size`` and share the same ``kept``.  Should
    two different texts ever have the same digest, the job fails.
    """
    distinct = _combine(docs, F.col("doc_id"), salts)
    texts = F.count(F.lit(1))
    groups = (distinct.groupBy("digest")
              .agg(F.max("best").alias("keep_id"), F.max("size").alias("group_size"),
                   F.when(texts > 1, F.raise_error(F.lit("different texts share a digest"))).alias("clash"))
              .where(F.col("clash").isNull()))
    rows = docs.select("doc_id", F.sha2(_content(), 256).alias("digest"))
    return (rows.join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def keep_one_copy(docs: DataFrame, salts: int = 16) -> DataFrame:
    """``docs`` with exactly one row per distinct text, the one with the largest ``doc_id``; columns unchanged."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    row = F.struct(F.col("doc_id").alias("id"), F.col("text").isNotNull().alias("has_text"),
                   *[F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(others)])
    restored = {"doc_id": F.col("best.id"), "text": F.when(F.col("best.has_text"), F.col("content")),
                **{name: F.col(f"best.c{i}") for i, name in enumerate(others)}}
    return _combine(docs, row, salts).select(*[restored[name].alias(name) for name in docs.columns])

"""Reproducible samples of bounded expected size, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(remainder: int = 2) -> F.Column:
    """True for the quarter of documents that classifiers must not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == remainder


def per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label``, or all where it has fewer.

    Rows are chosen by a hash of ``doc_id``, so the same rows come out however the
    input is split; labels are counted first, without reading the texts.
    """
    counts = {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}
    chance = F.lit(0.0)
    for value, count in counts.items():
        chance = F.when(F.col(label) == value, min(1.0, size / count)).otherwise(chance)
    spread = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return rows.where(spread < chance)

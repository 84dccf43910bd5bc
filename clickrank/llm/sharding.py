"""Reproducible shuffle into shards by a Feistel permutation.

Rows are numbered 0..n-1 in the order of their ids.  A keyed Feistel network
permutes the numbers; since its domain is a power of four, a value that falls
outside 0..n-1 is permuted again until it lands inside (cycle walking), which
keeps the mapping one to one.  Permuted number ``p`` goes to shard ``p % shards``
at slot ``p // shards``: shard sizes differ by one row at most, slots have no
gaps, and where a row goes can be computed from its number alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.operators.ranking import global_rank

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit integer hash (multiply and shift) of ``x`` under ``key``."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The place of each of ``numbers`` (in 0..n-1) in a shuffle of 0..n-1 chosen by ``seed``."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [(seed * ROUNDS + i) & (2**64 - 1) for i in range(ROUNDS)]
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """For each row of ``docs``: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 16; a null text has none.  Rows are
    numbered by ``doc_id`` (nulls first), then checksum and size, so the result
    depends only on the rows, the shard count and the seed, not on how the
    input is split.  Rows equal in all three are interchangeable.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered = global_rank(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "number")
    n = docs.count()

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy() - 1, n, seed))

    return (numbered.withColumn("place", place("number"))
            .select("doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))

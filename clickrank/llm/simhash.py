"""Near-duplicates by SimHash, compared exactly tile by tile.

Each text gets a 64-bit fingerprint of its word shingles; texts are linked when
their fingerprints differ in few bits.  Distinct fingerprints are dealt into a
grid of tiles and every pair of tiles is one independent piece of work.  Inside
it, fingerprints are grouped by the population counts of their four 16-bit
quarters: two fingerprints whose counts differ by more than the radius in total
differ in more bits than that, so such groups are skipped, and the others are
compared with exclusive-or and bit counts.  A piece returns a spanning forest of
its links, not every pair, so a large group of near copies stays small.

Rules: A-Z are lower-cased; words are split at ASCII white space; a text with
fewer words than a shingle is one shingle; a null or wordless text has
fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.operators.graph import smallest_reachable
from clickrank.session import checkpoint_dir

SEED = 42
#: Fingerprints in a tile, at most; fewer when that gives more tiles to work on at once.
TILE_ROWS = 1_000_000
LEAST_TILES = 8

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: bit i is set when over half of the shingle hashes have it."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle_words + 1)
    spans = map(slice, starts[:count].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64, count)
    lanes = hashes.view(np.uint8).reshape(-1, 8) + _LANES
    ones = np.einsum("lb,lbi->li", np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256),
                     np.broadcast_to(_BYTE_BITS, (8, 256, 8)))
    bits = (2 * ones.ravel() > count).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, column: str, shingle_words: int = 3) -> DataFrame:
    """``docs`` with a long ``column`` holding each text's fingerprint (the 64 bits as a signed number)."""
    position = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(batch.column(position), pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints.view(np.int64))],
                                             names=[*batch.schema.names, column])

    return docs.mapInArrow(run, docs.select("*", F.lit(0).cast("long").alias(column)).schema)


class Forest:
    """Disjoint sets over 0..n-1, joined many pairs at a time."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def roots(self, x: np.ndarray) -> np.ndarray:
        up = self.parent[x]
        while True:
            higher = self.parent[up]
            if np.array_equal(higher, up):
                return up
            up = higher

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            self.parent[b] = a


def _quarter_counts(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int8)


def link_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of all pairs, one from each tile, that differ in at most ``radius`` bits."""
    both = np.concatenate((left, right))
    forest = Forest(len(both))

    def grouped(prints: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, group = np.unique(_quarter_counts(prints), axis=0, return_inverse=True)
        order = np.argsort(group.ravel(), kind="stable")
        return counts, np.searchsorted(group.ravel()[order], np.arange(len(counts) + 1)), order + shift

    left_counts, left_bounds, left_order = grouped(left, 0)
    right_counts, right_bounds, right_order = grouped(right, len(left))
    for k, counts in enumerate(left_counts):
        near = np.flatnonzero(np.abs(right_counts - counts).sum(axis=1, dtype=np.int64) <= radius)
        if not len(near):
            continue
        others = np.concatenate([right_order[right_bounds[i]:right_bounds[i + 1]] for i in near])
        own = left_order[left_bounds[k]:left_bounds[k + 1]]
        step = max(1, 4_000_000 // len(others))
        for at in range(0, len(own), step):
            rows = own[at:at + step]
            a, b = np.nonzero(np.bitwise_count(both[rows][:, None] ^ both[others][None, :]) <= radius)
            forest.join(rows[a], others[b])
    nodes = np.arange(len(both))
    roots = forest.roots(nodes)
    linked = both[nodes] != both[roots]
    return both[nodes[linked]], both[roots[linked]]


def fingerprint_groups(prints: DataFrame, column: str, radius: int = 3) -> DataFrame:
    """``column, root`` for each distinct fingerprint that has a neighbour within ``radius`` bits.

    Fingerprints with the same root are connected through links; one that is
    missing here is linked to no other.
    """
    checkpoint_dir(prints.sparkSession)
    distinct = prints.select(F.col(column).alias("print")).distinct().checkpoint()
    tiles = max(LEAST_TILES, -(-distinct.count() // TILE_ROWS))
    tile = F.pmod(F.xxhash64("print"), F.lit(tiles)).cast("int")
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.lit(tiles - 1)), lambda other: F.struct(
        F.least(F.col("tile"), other).alias("i"), F.greatest(F.col("tile"), other).alias("j"))))
    dealt = (distinct.select("print", tile.alias("tile")).select("print", "tile", pairs.alias("pair"))
             .select("print", "tile", "pair.i", "pair.j"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        prints, own = frame["print"].to_numpy().view(np.uint64), (frame["tile"] == frame["i"]).to_numpy()
        left = prints[own]
        a, b = link_tiles(left, left if own.all() else prints[~own], radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    links = dealt.groupBy("i", "j").applyInPandas(compare, "a long, b long")
    return smallest_reachable(links).toDF(column, "root")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """For each row of ``docs``: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest non-null
    ``doc_id`` that can be reached over links, the document itself included.
    """
    checkpoint_dir(docs.sparkSession)
    rows = add_fingerprints(docs.select("doc_id", "text"), "print", shingle_words).select("doc_id", "print").checkpoint()
    least = rows.groupBy("print").agg(F.min("doc_id").alias("least"))
    groups = fingerprint_groups(rows, "print", radius)
    placed = least.join(groups, "print", "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(smallest, "root").select("print", "component_id")
    return (rows.join(named, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row per group of near-duplicates: the smallest ``doc_id``, nulls last; columns unchanged.

    Of rows that repeat both id and text, any one stays.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    rows = add_fingerprints(texts, "print", shingle_words).drop("text").checkpoint()
    groups = fingerprint_groups(rows, "print", radius)
    kept = (rows.join(groups, "print", "left").groupBy(F.coalesce("root", "print"))
            .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("keep"))
            .select(F.col("keep.id").alias("keep_id"), F.col("keep.text_hash").alias("keep_hash")))
    same = docs["doc_id"].eqNullSafe(kept["keep_id"]) & (F.xxhash64(docs["text"]) == kept["keep_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])

"""Links between texts whose sets of word shingles are nearly equal (Jaccard similarity).

Two sets as similar as asked differ in few shingles, so they must share some among their
first ones under *any* order of all shingles.  Candidates are narrowed under several orders
in turn, and only sets that pass all of them are compared:

* a random order (by a keyed hash) takes the first shingles of every set, about a fifth;
  similar sets share at least half of those,
* the order from rare to frequent, counted over these samples, then takes the rarest ones,
  so that passages found in many texts bring nobody together,
* further random orders, each with its own rare-first order, repeat both steps inside the
  candidate groups that are left.

An order yields groups: sets that share one of their first shingles are together, directly or
through others.  Pairs are never listed; what several orders keep together is the intersection
of their groups.  Inside it all sets are compared by exact counts of shared shingles, large
groups tile by tile, and only a spanning forest of the links leaves a task.

Rules: A-Z are lower-cased; words are split at ASCII white space; a text with fewer words than
a shingle is one shingle; a null or wordless text has an empty set and is linked with nothing.
Shingles and sets are told apart by 64-bit hashes; two sets with one hash fail the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.llm.simhash import Forest
from clickrank.operators.graph import smallest_reachable
from clickrank.session import checkpoint_dir

#: Bytes of text hashed together (a longer text is hashed alone).
BYTES_AT_ONCE = 2_000_000
#: Shingles in one comparison: usual number, and the most that a tile of a large group may hold.
UNIT_SHINGLES = 1_500_000
TILE_SHINGLES = 4_000_000
MOST_TILES = 8
#: Candidate sets up to this number are joined by broadcast (16 bytes each).
BROADCAST_SETS = 1_000_000

_ODD, _SPACE = np.uint64(0x9E3779B97F4A7C15), np.isin(np.arange(256), [32, *range(9, 14)])


def _mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (multiply and shift)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTES[65:91] = _BYTES[97:123]


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    The hash of a word is a polynomial over its bytes, read off running sums over all texts;
    a shingle's hash is built from those of its words.
    """
    data = np.frombuffer(b" " + b" ".join(text or b"" for text in texts) + b" ", np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, stops = edges[0::2], edges[1::2]
    powers = np.cumprod(np.full(len(data), _ODD))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers)))
    inverse = np.cumprod(np.full(len(data), np.uint64(pow(int(_ODD), -1, 2**64))))
    hashed = _mix((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))
    text_ends = np.cumsum([len(text or b"") + 1 for text in texts])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends, side="right")))
    whole = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
    for i in range(words if len(whole) else 0):
        whole = _mix(whole * _ODD + hashed[i:i + len(whole)])
    sets = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if stop - start >= words:
            sets.append(np.unique(whole[start:stop - words + 1]))
        else:
            short = np.zeros(min(1, stop - start), np.uint64)
            for word in hashed[start:stop]:
                short = _mix(short * _ODD + word)
            sets.append(short)
    return sets


def _hashed(batches: Iterator[pa.RecordBatch], position: int, words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[int]]]:
    """Pieces of the batches with the shingle set of each row and the set's 64-bit hash (0 for an empty one)."""
    for whole in batches:
        column = pc.cast(whole.column(position), pa.binary())
        group = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy().astype(np.int64)) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), whole.num_rows]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if stop > start:
                sets = shingle_sets(column.slice(start, stop - start).to_pylist(), words)
                yield whole.slice(start, stop - start), sets, [xxhash.xxh3_64_intdigest(own.tobytes()) - 2**63 if len(own) else 0 for own in sets]


def _lists(values: list[np.ndarray]) -> pa.Array:
    """An Arrow list column of 64-bit numbers."""
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64)))


def allowance(size: int | Column, percent: int) -> int | Column:
    """How many of a set's ``size`` shingles a similar set may lack, at most."""
    return size * (100 - percent) // 100 if isinstance(size, int) else F.floor(size * (100 - percent) / 100).cast("int")


def first_shingles(shingles: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first shingles of a set under a random order: one more than twice its allowance."""
    n = min(len(shingles), 2 * allowance(len(shingles), percent) + 1)
    ranks = _mix(shingles ^ _mix(np.full(1, order + 1, np.uint64) * _ODD))
    return shingles[np.argpartition(ranks, n - 1)[:n]] if n else shingles


def candidate_groups(samples: DataFrame, percent: int) -> DataFrame:
    """``set, root`` for sets that may be similar to another one; those with different roots are not.

    ``samples`` has ``set, size, sample``, where ``sample`` holds the set's first shingles under one random
    order.  If it has a ``part``, sets are compared only inside their part.
    """
    part = [name for name in samples.columns if name == "part"]
    entries = (samples.select(*part, "set", "size", F.explode("sample").alias("shingle"))
               .repartition(*part, "shingle").dropDuplicates([*part, "shingle", "set"]))
    same = Window.partitionBy(*part, "shingle")
    shared = entries.withColumn("held", F.count(F.lit(1)).over(same)).where("held > 1")
    # A similar set may be smaller; then the two share at least this many of their samples.
    needed = allowance(F.col("size") - allowance(F.col("size"), percent), percent) + 1
    rarest = (shared.groupBy(*part, "set").agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("found"))
              .where(F.size("found") >= needed)
              .select(*part, "set", F.explode(F.slice("found", F.lit(1), F.size("found") - needed + 1)).alias("one"))
              .select(*part, "set", F.col("one.shingle").alias("shingle")))
    links = rarest.select("set", F.min("set").over(same).alias("least")).where("set != least")
    return smallest_reachable(links.toDF("a", "b")).toDF("set", "root")


def compare_sets(sets: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, left: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between similar sets.

    ``shingles`` holds the sets one after the other.  Where only some are ``left``, those are compared with the others.
    """
    n, stops = len(sets), np.cumsum(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    holders, ranked = owner[order], shingles[order]
    fresh = np.append(True, ranked[1:] != ranked[:-1])
    begin = np.flatnonzero(fresh)
    many = np.diff(np.append(begin, len(ranked)))
    place = np.empty(len(shingles), np.int64)
    place[order] = np.cumsum(fresh) - 1
    both, forest = left.all(), Forest(n)
    for x in range(n) if both else np.flatnonzero(left).tolist():
        own = place[stops[x] - sizes[x]:stops[x]]
        own = own[many[own] > 1]
        if len(own):
            run = many[own]
            ends = np.cumsum(run)
            common = np.bincount(holders[np.arange(ends[-1]) + np.repeat(begin[own] - ends + run, run)], minlength=n)
            near = 100 * common >= percent * (sizes[x] + sizes - common)
            near[:x + 1] &= not both
            near &= both | ~left
            found = np.flatnonzero(near)
            forest.join(np.full(len(found), x), found)
    roots = forest.roots(np.arange(n))
    linked = roots != np.arange(n)
    return sets[linked], sets[roots[linked]]


def similar_links(groups: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that connect all similar sets of ``groups`` (``root, set, shingles``).

    Small groups are compared together.  A large one is dealt into tiles, and every pair of tiles is a separate
    piece of work.
    """
    volume = groups.groupBy("root").agg(F.sum(F.size("shingles")).alias("volume")).checkpoint()
    units = max(1, (volume.agg(F.sum("volume")).first()[0] or 0) // UNIT_SHINGLES)
    tiles = F.greatest(F.least(F.lit(MOST_TILES), F.ceil(F.col("volume") / UNIT_SHINGLES)), F.ceil(F.col("volume") / TILE_SHINGLES)).cast("int")
    tile = F.pmod(F.xxhash64("set"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(F.least("tile", other).alias("i"), F.greatest("tile", other).alias("j")))
    dealt = (groups.join(volume.select("root", tiles.alias("tiles")), "root").withColumn("tile", tile)
             .select("set", "shingles", "tile", F.when(F.col("tiles") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(units))).alias("unit"),
                     F.col("tiles") > 1, F.explode(pairs).alias("pair"))
             .toDF("set", "shingles", "tile", "unit", "large", "pair").select("set", "shingles", "tile", "unit", "large", "pair.i", "pair.j"))

    def compare(table: pa.Table) -> pa.Table:
        sets, at = np.unique(table["set"].to_numpy(), return_index=True)
        table = table.take(at)
        left = table["tile"].to_numpy() == table["i"].to_numpy()
        sizes = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
        a, b = compare_sets(sets, sizes, pc.list_flatten(table["shingles"]).to_numpy(), left, percent)
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("unit", "large", "i", "j").applyInArrow(compare, "a long, b long")


def link_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80, orders: int = 2) -> DataFrame:
    """For each row of ``docs``: ``doc_id, n_shingles, component_id``.

    Texts are linked when 100 * shared shingles >= ``percent`` * all shingles of both.  ``component_id`` is the
    smallest non-null ``doc_id`` that can be reached over links, the document itself included.
    """
    checkpoint_dir(docs.sparkSession)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch, sets, names in _hashed(batches, 1, shingle_words):
            fresh = [name not in seen and not seen.add(name) for name in names]
            chosen = [first_shingles(own, 0, percent) if new else own[:0] for own, new in zip(sets, fresh, strict=True)]
            checks = [xxhash.xxh3_64_intdigest(own.tobytes(), 1) - 2**63 for own in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(names, pa.int64()), pa.array(checks, pa.int64()),
                                              pa.array([len(own) for own in sets], pa.int64()), _lists(chosen)],
                                             names=["doc_id", "text_hash", "set", "check", "size", "sample"])

    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    rows = source.mapInArrow(sample, f"doc_id {id_type}, text_hash long, set long, check long, size long, sample array<long>").checkpoint()
    distinct = (rows.where("size > 0").groupBy("set")
                .agg(F.min("doc_id").alias("least"), F.min("text_hash").alias("text_hash"),
                     F.when(F.min("check") != F.max("check"), F.raise_error(F.lit("different sets share a hash"))).alias("clash"))
                .where(F.col("clash").isNull()).drop("clash").checkpoint())
    groups = candidate_groups(rows.where(F.size("sample") > 0).select("set", "size", "sample"), percent)
    held = _candidate_sets(source, distinct.join(groups, "set").select("set", "root", F.col("text_hash").alias("held_hash")), shingle_words)
    for order in range(1, orders):
        groups = candidate_groups(_samples(held, order, percent), percent)
        held = held.drop("root").join(groups, "set")
    linked = smallest_reachable(similar_links(held, percent)).toDF("set", "root")
    placed = distinct.join(linked, "set", "left").select("set", "least", F.coalesce("root", "set").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(smallest, "root").select("set", "component_id")
    return (rows.select("doc_id", "size", F.when(F.col("size") > 0, F.col("set")).alias("set")).join(named, "set", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _candidate_sets(source: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``root, set, shingles`` of the ``wanted`` sets, read from one text each; a set may come several times."""
    wanted = wanted.checkpoint()
    if wanted.count() <= BROADCAST_SETS:
        wanted = F.broadcast(wanted)
    texts = source.join(wanted, F.col("text_hash") == F.col("held_hash")).select("root", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch, sets, names in _hashed(batches, 1, shingle_words):
            fresh = [name not in seen and not seen.add(name) for name in names]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.int64()), _lists(sets)], names=["root", "set", "shingles"]).filter(pa.array(fresh))

    return texts.mapInArrow(read, "root long, set long, shingles array<long>").checkpoint()


def _samples(held: DataFrame, order: int, percent: int) -> DataFrame:
    """First shingles of candidate sets under another random order, to be compared inside their groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.array(own, np.int64).view(np.uint64) for own in batch.column(2).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(own) for own in sets], pa.int64()),
                                              _lists([first_shingles(own, order, percent) for own in sets])], names=["part", "set", "size", "sample"])

    return held.select("root", "set", "shingles").mapInArrow(run, "part long, set long, size long, sample array<long>")

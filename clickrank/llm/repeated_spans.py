"""Removal of long byte strings that occur earlier in the corpus, by suffix sorting.

Every string of ``length`` bytes is known by the smallest hash of the 32-byte
strings inside it, so equal strings carry the same mark.  Marks that occur once
are set aside: their strings have no copy.  Around the others, the stretches of
text that share a mark are brought together and their suffixes are sorted by the
difference-cover algorithm; neighbours in that order are compared over
``length`` bytes, and of equal strings the earliest stays.  Stretches that are
copies of each other as a whole are found by a digest first, and only the
earliest of them is sent to be sorted.  A mark that is very frequent, such as one
in a common passage with ever different text around it, is split first: its
strings are grouped by where the mark lies in them and by the bytes they must share.

Rules: places are ordered by ``doc_id`` (null first), then by byte; texts are
UTF-8 bytes and a null text is empty; overlapping strings count; rows with the
same ``doc_id`` and text are treated alike, and neither is earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.suffix_array import equal_prefixes, suffix_array

GRAM = 32
#: Bytes of text that one task is dealt, about, and that it sorts at a time (always all stretches of a mark).
BYTES_PER_TASK = 6_000_000
BYTES_AT_ONCE = 200_000
#: A mark found more often than this is split into groups whose strings differ in fewer than ``SPLIT_STEP`` bytes at each end.
FREQUENT = 100_000
SPLIT_STEP = 4
#: Place of rows without a ``doc_id``: before all others.
NO_ID = -2**63
#: Places hashed at a time, a random number per byte value, and the powers of an odd base and of its inverse modulo 2^64.
BLOCK = 1 << 14
SYMBOLS = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = (np.cumprod(np.full(BLOCK + GRAM, base, np.uint64)) for base in (BASE, pow(BASE, -1, 2**64)))
_SPANS = "array<struct<start: int, stop: int>>"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _gram_hashes(text: bytes) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place: differences of running polynomial sums, a block of text at a time."""
    symbols, found = np.frombuffer(text, np.uint8), []
    for at in range(0, len(text) - GRAM + 1, BLOCK):
        block = symbols[at:at + BLOCK + GRAM - 1]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(SYMBOLS[block] * POWERS[:len(block)], out=sums[1:])
        hashes = (sums[GRAM:] - sums[:-GRAM]) * INVERSES[:len(sums) - GRAM]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0x94D049BB133111EB)
        found.append(hashes)
    return np.concatenate(found)


def marked_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes that share one marking place: mark, first start, last start, digest and that place.

    The marking place of a string is where the smallest hash of 32 bytes lies in
    it (40 bits are compared; the leftmost wins), the mark is that whole hash.
    The digest stands for all bytes that the run covers.
    """
    if len(text) < length:
        return (np.empty(0, np.int64),) * 5
    hashes = _gram_hashes(text)
    places = np.uint64((1 << 24) - 1)
    least = _sliding_min(hashes & ~places | np.arange(len(hashes), dtype=np.uint64) & places, length - GRAM + 1)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    place = first + ((least[first] - first.astype(np.uint64)) & places).astype(np.int64)
    last = np.append(first[1:], len(least)) - 1
    digest = (last - first).astype(np.uint64)
    for at in range(0, 2 * length - GRAM, GRAM):
        digest = (digest ^ digest >> np.uint64(29) ^ hashes[np.minimum(first + at, last + length - GRAM)]) * np.uint64(BASE)
    return hashes[place].view(np.int64), first, last, digest.view(np.int64), place


def _digest(*parts: bytes) -> int:
    return int.from_bytes(blake2b(b"".join(parts), digest_size=8).digest(), "little", signed=True)


def grouped_runs(text: bytes, length: int, frequent: np.ndarray) -> np.ndarray:
    """All runs, those with a ``frequent`` mark split: rows of group, first start, last start, digest and mark.

    Equal strings have their mark at the same distance from their start.  Strings
    with distances from ``d`` to ``d + SPLIT_STEP - 1`` share the bytes from ``d``
    before the mark on, but for the last few; these bytes name the group.
    """
    marks, first, last, digests, places = marked_runs(text, length)
    split = np.isin(marks, frequent)
    found = np.stack((marks, first, last, digests, marks))[:, ~split]
    parts = []
    for mark, start, stop, place in zip(*(values[split].tolist() for values in (marks, first, last, places)), strict=True):
        for d in range((place - stop) // SPLIT_STEP * SPLIT_STEP, place - start + 1, SPLIT_STEP):
            a, b = max(start, place - d - SPLIT_STEP + 1), min(stop, place - d)
            group = _digest(b"%d " % d, text[place - d:place - d + length - SPLIT_STEP + 1])
            parts.append((group, a, b, _digest(text[a:b + length]), mark))
    return np.concatenate((found, np.array(parts, np.int64).T), axis=1) if parts else found


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in pc.cast(column, pa.binary()))


def _marks(length: int):
    """The mark of each run of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                found = [marked_runs(text, length) for text in _texts(some["text"])]
                owner = np.repeat(np.arange(len(found)), [len(marks) for marks, *_ in found])
                yield pa.RecordBatch.from_pydict({"at": some["at"].take(pa.array(owner)),
                                                  "mark": np.concatenate([marks for marks, *_ in found])})
    return run


def _digests(length: int):
    """Group and digest of each run whose mark occurs elsewhere, and the mark if it is frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                found = []
                for text, shared, frequent in zip(_texts(some["text"]), some["marks"], some["frequent"], strict=True):
                    runs = grouped_runs(text, length, frequent.values.to_numpy())
                    found.append(runs[:, np.isin(runs[4], shared.values.to_numpy())])
                owner = np.repeat(np.arange(len(found)), [runs.shape[1] for runs in found])
                groups, _, _, digests, marks = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_pydict({"at": some["at"].take(pa.array(owner)), "mark": groups, "digest": digests,
                                                  "frequent": pa.array(marks, mask=groups == marks)})
    return run


def _stretches(length: int):
    """The bytes covered by each run whose digest occurs in no earlier document; of equal runs in one text, the first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = {"mark": [], "stretch": [], "at": [], "start": []}
                some = batch.slice(at, 1000)
                for place, text, new, frequent in zip(some["at"].to_pylist(), _texts(some["text"]), some["digests"], some["frequent"],
                                                      strict=True):
                    runs = grouped_runs(text, length, frequent.values.to_numpy())
                    groups, first, last, digests, _ = runs[:, np.argsort(runs[1], kind="stable")]
                    found, leftmost = np.unique(digests, return_index=True)
                    for i in leftmost[np.isin(found, new.values.to_numpy())].tolist():
                        rows["mark"].append(int(groups[i]))
                        rows["stretch"].append(text[first[i]:last[i] + length])
                        rows["at"].append(place)
                        rows["start"].append(int(first[i]))
                yield pa.RecordBatch.from_arrays([pa.array(rows["mark"], pa.int64()), pa.array(rows["stretch"], pa.binary()),
                                                  pa.array(rows["at"], pa.int64()), pa.array(rows["start"], pa.int32())], names=list(rows))
    return run


def earliest_strings(stretches: list[bytes], order: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings of ``length`` bytes that occur nowhere earlier: number of their stretch and start in its text.

    ``order`` ranks each stretch's document and ``starts`` is its place there.
    """
    sizes = np.array([len(s) for s in stretches])
    text = np.frombuffer(b"".join(stretches), np.uint8)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(text)) - begins[owner]
    suffixes = suffix_array(text.astype(np.int64) + 1)
    suffixes = suffixes[inside[suffixes] + length <= sizes[owner[suffixes]]]
    groups = np.flatnonzero(np.append(True, ~equal_prefixes(text, suffixes, length)))
    place = order[owner[suffixes]] << 32 | starts[owner[suffixes]] + inside[suffixes]
    least = np.repeat(np.minimum.reduceat(place, groups), np.diff(np.append(groups, len(place))))
    first = suffixes[place == least]
    return owner[first], starts[owner[first]] + inside[first]


def _runs(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Sorted numbers as ``(first, last + 1)`` of each unbroken run."""
    cuts = np.flatnonzero(np.diff(numbers) > 1) + 1
    return list(zip(numbers[np.append(0, cuts)].tolist(), (numbers[np.append(cuts - 1, len(numbers) - 1)] + 1).tolist(), strict=True))


def _keep_earliest(length: int):
    """The earliest strings of each mark's stretches; marks are independent, so a few are sorted at a time.

    The strings of one stretch all differ, so a stretch that is alone with its mark needs no sorting.
    """
    def lone(frame: pd.DataFrame) -> pd.DataFrame:
        stops = frame["start"] + frame["stretch"].str.len() - length + 1
        return pd.DataFrame({"at": frame["at"], "spans": [[{"start": a, "stop": b}] for a, b in zip(frame["start"], stops, strict=True)]})

    def some(frame: pd.DataFrame) -> pd.DataFrame:
        order = np.unique(frame["at"].to_numpy(np.int64), return_inverse=True)[1]
        owner, starts = earliest_strings(frame["stretch"].tolist(), order, frame["start"].to_numpy(np.int64), length)
        by = np.lexsort((starts, owner))
        owner, starts = owner[by], starts[by]
        bounds = np.searchsorted(owner, np.arange(len(frame) + 1))
        spans = [[{"start": a, "stop": b} for a, b in _runs(starts[i:j])] if j > i else []
                 for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        return pd.DataFrame({"at": frame["at"], "spans": spans})

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        several = frame["mark"].duplicated(keep=False)
        alone, frame = frame[~several], frame[several].sort_values("mark", kind="stable", ignore_index=True)
        part = frame["stretch"].str.len().cumsum() // BYTES_AT_ONCE
        return pd.concat([lone(alone), *(some(group) for _, group in frame.groupby(part.groupby(frame["mark"]).transform("first")))])
    return run


def _cut(length: int):
    """Remove every string whose mark occurs elsewhere, unless it is listed in ``first``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                kept, removed = [], []
                for text, shared, first in zip(_texts(some["text"]), some["marks"], some["first"].to_pylist(), strict=True):
                    if not shared.is_valid:
                        kept.append(text)
                        removed.append([])
                        continue
                    marks, begin, end, *_ = marked_runs(text, length)
                    repeats = np.repeat(np.isin(marks, shared.values.to_numpy()), end - begin + 1)
                    for span in first or ():
                        repeats[span["start"]:span["stop"]] = False
                    changes = np.zeros(len(text) + 1, np.int32)
                    changes[:len(repeats)] += repeats
                    changes[len(changes) - len(repeats):] -= repeats
                    gone = np.cumsum(changes)[:-1] > 0
                    kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                    removed.append([{"start": a, "stop": b} for a, b in _runs(np.flatnonzero(gone))] if gone.any() else [])
                spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pc.fill_null(pc.cast(pc.binary_length(pc.cast(some["text"], pa.binary())), pa.int64()), 0),
                     pa.array(removed, spans), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 100, frequent: int = FREQUENT) -> DataFrame:
    """For each row of ``docs``: ``doc_id, n_bytes, spans, kept``.

    ``spans`` are the removed runs of bytes, ``kept`` the bytes that remain.  Marks
    found more than ``frequent`` times are split, which changes no result.
    """
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(F.coalesce(doc_id, F.lit(NO_ID)).alias("at"), doc_id.alias("doc_id"), "text")
    marks = texts.select("at", "text").mapInArrow(_marks(length), "at long, mark long")
    repeated = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    shared = marks.join(repeated, "mark").groupBy("at").agg(
        F.collect_set("mark").alias("marks"), F.collect_set(F.when(F.col("n") > frequent, F.col("mark"))).alias("frequent"))
    marked = texts.join(shared, "at", "left")
    new = (marked.where("marks is not null").mapInArrow(_digests(length), "at long, mark long, digest long, frequent long")
           .groupBy("mark", "digest", "frequent").agg(F.min("at").alias("at"))
           .groupBy("at").agg(F.collect_list("digest").alias("digests"), F.collect_set("frequent").alias("frequent")))
    stretches = texts.join(new, "at").mapInArrow(_stretches(length), "mark long, stretch binary, at long, start int")
    tasks = max(8, int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 4 // BYTES_PER_TASK)
    first = (stretches.select(F.pmod("mark", F.lit(tasks)).alias("task"), "*")
             .groupBy("task").applyInPandas(_keep_earliest(length), f"at long, spans {_SPANS}")
             .groupBy("at").agg(F.flatten(F.collect_list("spans")).alias("first")))
    # Reading the same columns of ``marked`` as above lets Spark reuse its shuffle.
    return (marked.join(first, "at", "left").select("doc_id", "text", "marks", "frequent", "first")
            .mapInArrow(_cut(length), f"doc_id long, n_bytes long, spans {_SPANS}, kept binary"))

"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by the vocabulary's split pattern and each one is
merged separately.  Pairs wait in a queue with one bucket per merge rank; a
two-level bitmap of non-empty buckets gives the next rank by find-first-set, and
the leftmost position of a pre-token is merged first.  Neighbours are tracked in
a linked list, and entries that a merge has made stale are skipped.  Each merge
costs the same however long the pre-token is, so a megabyte without a break is
encoded in near-linear time.

Short pre-tokens, which are most, share one queue: all that a batch of texts
brings anew lie in one linked list, and a bucket is merged in all of them at once.

Rules: a null text counts as empty and has no tokens; special tokens are
ordinary text.  Decoding returns the text's UTF-8 bytes exactly.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the .tiktoken rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a task remembers, at about 150 bytes each; when exceeded, it starts afresh.
REMEMBERED = 400_000
#: Bytes of text handled together (a longer text is handled alone).
BYTES_AT_ONCE = 8_000_000
#: The same for encoding, where each byte of new pre-tokens takes several numbers.
ENCODED_AT_ONCE = 4_000_000
#: Pre-tokens up to this many bytes share a queue.
SHORT = 64
#: Places of that queue whose first pairs are looked up together.
PLACES_AT_ONCE = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankBitmap:
    """The set of ranks that have a bucket: 256 to a block, and one bit for each block in use."""

    def __init__(self) -> None:
        self.blocks: dict[int, int] = {}
        self.top = 0

    def add(self, rank: int) -> None:
        block = rank >> 8
        self.blocks[block] = self.blocks.get(block, 0) | 1 << (rank & 255)
        self.top |= 1 << block

    def first(self) -> int:
        block = (self.top & -self.top).bit_length() - 1
        bits = self.blocks[block]
        return block << 8 | (bits & -bits).bit_length() - 1

    def remove_first(self) -> None:
        block = (self.top & -self.top).bit_length() - 1
        self.blocks[block] &= self.blocks[block] - 1
        if not self.blocks[block]:
            self.top &= self.top - 1


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: always merge the pair of lowest rank, the leftmost first."""
    n, queue, buckets = len(piece), RankBitmap(), {}
    following, before, waiting = list(range(1, n + 2)), list(range(-1, n)), [None] * (n + 1)

    def wait(start: int, stop: int) -> None:
        rank = waiting[start] = ranks.get(piece[start:stop]) if stop <= n else None
        if rank is not None:
            if rank not in buckets:
                buckets[rank] = []
                queue.add(rank)
            heappush(buckets[rank], start)

    if piece in ranks:
        return [ranks[piece]]
    for i in range(n - 1):
        wait(i, i + 2)
    while queue.top:
        rank = queue.first()
        i = heappop(buckets[rank])
        if not buckets[rank]:
            del buckets[rank]
            queue.remove_first()
        if waiting[i] != rank:
            continue
        gone = following[i]
        end = following[i] = following[gone]
        before[end], waiting[gone] = i, None
        if i:
            wait(before[i], end)
        wait(i, following[end])
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:following[i]]])
        i = following[i]
    return out


class Merges:
    """The vocabulary as arrays: which two tokens merge into which, and the token of each byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.none = ranks, max(ranks.values()) + 1
        pairs = {(ranks[t[:i]] * (self.none + 1) + ranks[t[i:]]): rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array([*sorted(pairs), 2**62])
        self.merged = np.array([*(pairs[pair] for pair in self.pairs[:-1].tolist()), self.none], np.int32)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``none`` where it does not merge."""
        wanted = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.merged[at], self.none)


def merge_many(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many short pre-tokens, one after the other, and how many each has."""
    none, text = merges.none, np.frombuffer(b" " + b" ".join(pieces) + b" ", np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    gaps = np.concatenate(([0], np.cumsum(sizes + 1)))
    token = merges.bytes[text]
    token[gaps] = none
    owner = np.repeat(np.arange(len(pieces) + 1, dtype=np.int32), np.append(sizes + 1, 1))
    following, before = np.arange(1, len(text) + 1, dtype=np.int32), np.arange(-1, len(text) - 1, dtype=np.int32)
    waiting, queue, buckets = np.full(len(text), none, np.int32), RankBitmap(), {}

    def wait(places: np.ndarray, ranks: np.ndarray) -> None:
        waiting[places] = ranks
        merging = ranks < none
        places, ranks = places[merging], ranks[merging]
        if len(places):
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, start, stop in zip(ranks[np.append(0, cuts)].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)], strict=True):
                if rank not in buckets:
                    buckets[rank] = []
                    queue.add(rank)
                buckets[rank].append(places[start:stop])

    for start in range(0, len(text) - 1, PLACES_AT_ONCE):
        stop = min(start + PLACES_AT_ONCE, len(text) - 1)
        wait(np.arange(start, stop, dtype=np.int32), merges.rank(token[start:stop], token[start + 1:stop + 1]))
    while queue.top:
        rank = queue.first()
        queue.remove_first()
        places = buckets.pop(rank)
        places = places[0] if len(places) == 1 else np.concatenate(places)
        places = np.sort(places[waiting[places] == rank])
        if not len(places):
            continue
        leftmost = np.append(True, owner[places[1:]] != owner[places[:-1]])
        if not leftmost.all():
            queue.add(rank)
            buckets[rank] = [places[~leftmost]]
            places = places[leftmost]
        gone = following[places]
        end = following[gone]
        following[places], before[end] = end, places
        token[places], token[gone], waiting[gone] = rank, -1, none
        previous = before[places]
        wait(np.concatenate((previous, places)), merges.rank(np.concatenate((token[previous], token[places])),
                                                             np.concatenate((token[places], token[end]))))
    left = (token >= 0) & (token != none)
    return token[left], np.bincount(owner[left], minlength=len(pieces) + 1)[:len(pieces)]


class Encoder:
    """Encodes texts; remembers the ids of the pre-tokens it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.merges, self.split = Merges(ranks), regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.sizes, self.known = np.empty(0, np.int32), np.empty(0, np.int32), 0

    def _learn(self) -> None:
        fresh = [piece.encode() for piece in islice(self.numbers, self.known, None)]
        short = [piece for piece in fresh if len(piece) <= SHORT]
        ids, sizes = merge_many(short, self.merges)
        if len(short) < len(fresh):
            ends = np.cumsum(sizes)
            runs = iter(np.split(ids, ends[:-1]) if len(short) else [])
            found = [next(runs) if len(piece) <= SHORT else np.array(merge(piece, self.merges.ranks), np.int32) for piece in fresh]
            ids, sizes = np.concatenate(found), np.array([len(run) for run in found])
        self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes.astype(np.int32)))
        self.known = len(self.numbers)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of ``texts``, one after the other, and how many each has."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        pieces = [np.fromiter(map(self.numbers.__getitem__, self.split(text)), np.int32) for text in texts]
        if len(self.numbers) > self.known:
            self._learn()
        bounds = np.cumsum([0, *map(len, pieces)])
        known = pa.ListArray.from_arrays(_offsets(self.sizes), pa.array(self.ids))
        found = known.take(pa.array(np.concatenate([np.empty(0, np.int32), *pieces])))
        return found.values.to_numpy(), np.diff(found.offsets.to_numpy()[bounds])


def slices(batches: Iterator[pa.RecordBatch], position: int, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``size`` bytes in the column at ``position``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(position)), 0).to_numpy()
        group = np.cumsum(sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if stop > start:
                yield batch.slice(start, stop - start)


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, column: str = "token_ids") -> DataFrame:
    """``docs`` with ``column``, the token ids (array of int) of its ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # a vocabulary file: under a megabyte
    position = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, pattern)
        for batch in slices(batches, position, ENCODED_AT_ONCE):
            ids, sizes = encoder.encode(text.as_py() or "" for text in batch.column(position))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(_offsets(sizes), pa.array(ids))],
                                             names=[*batch.schema.names, column])

    return docs.mapInArrow(run, docs.select("*", F.array(F.lit(0)).alias(column)).schema)


def decode_ids(rows: DataFrame, ranks_path: str, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """``rows`` with ``column``, the bytes that its token ids stand for."""
    shared = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    position = rows.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(shared.value, key=shared.value.get)
        ranks, vocabulary = np.array([shared.value[t] for t in tokens], np.int32), pa.array(tokens, pa.binary())
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = batch.column(position)
                text = vocabulary.take(pa.array(np.searchsorted(ranks, found.flatten().to_numpy())))
                _, ends, joined = text.buffers()
                bounds = np.cumsum([0, *pc.list_value_length(found).to_pylist()])
                offsets = pa.py_buffer(np.frombuffer(ends, np.int32)[bounds])
                decoded = pa.Array.from_buffers(pa.binary(), len(batch), [None, offsets, joined])
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, column])

    return rows.mapInArrow(run, rows.select("*", F.lit(b"").alias(column)).schema)

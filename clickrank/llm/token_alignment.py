"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

A text is encoded by a byte-level vocabulary and by a piece vocabulary, and both token
sequences are cut wherever a token of each ends at the same byte.  The two lists of ends
are matched by diagonal run skipping: while tokens correspond one to one, the lists agree
at a fixed shift, so slices of doubling length are compared there and whole stretches
jumped.  Where they differ, the side that is behind moves on until both ends meet again;
that irregular group changes the shift, and probing starts anew.

Two tokens are linked when their bytes overlap.  Over the whole corpus, each pair of ids
counts the texts that hold it linked; a text's links are then looked up in these counts.

Tokens never reach from a character into a space behind it, so texts are cut there, and a
task encodes and aligns each distinct word once.

Rules: a space is put in front of every text; strings that look like special tokens are
ordinary text; a text that is null, empty or not restored byte by byte by either
vocabulary has no tokens, and neither counts nor links anything.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.byte_bpe import SPLIT_PATTERN, merge, read_ranks, slices
from clickrank.session import checkpoint_dir

WORD_START, BLANKS = re.compile(r"(?<=\S) (?=.)", re.DOTALL), re.compile(r"\s | \Z")
#: Characters from which on a word is merged here: the encoder's own splitting runs out of stack on very long blanks.
LONG_WORD = 20_000
#: Distinct words whose alignment a task remembers; when exceeded, it starts afresh.
WORDS_KEPT = 400_000
#: Id pairs whose counts a task collects before it passes them on.
PAIRS_KEPT = 2_000_000
#: Id pairs looked up in one pass over the texts; larger count tables take several passes.
PAIRS_AT_ONCE = 4_000_000
SECOND = 2**32


class ByteTokens:
    """A byte-level vocabulary, given as token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encode_one = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ranks, self.split = ranks, regex.compile(SPLIT_PATTERN).findall
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.encode_one(word) if len(word) < LONG_WORD else [i for piece in self.split(word) for i in merge(piece.encode(), self.ranks)]
                for word in words]


class PieceTokens:
    """A piece vocabulary that puts a space in front of what it encodes, given as the bytes of its model file."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in enumerate(names)]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("a piece reaches from a word into the next one")

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


def match_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For two rising lists with the same last value, which of their elements occur in the other."""
    in_a, in_b, n = bytearray(len(a)), bytearray(len(b)), len(a)
    i = j = 0
    while i < n:
        probe, growing = 1, True
        while probe and i < n:
            if a[i:i + probe] == b[j:j + probe]:
                size = min(probe, n - i)
                in_a[i:i + size] = in_b[j:j + size] = b"\x01" * size
                i, j = i + size, j + size
            else:
                growing = False
            probe = 2 * probe if growing else probe // 2
        if i < n:
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            in_a[i] = in_b[j] = 1
            i, j = i + 1, j + 1
    return np.frombuffer(in_a, bool), np.frombuffer(in_b, bool)


def split_words(text: str) -> list[str]:
    """``text`` cut at the spaces that begin a word; the space in front of each word is left out."""
    if not text:
        return []
    if not BLANKS.search(f" {text}"):
        return text.split(" ")
    first, *others = WORD_START.split(f" {text}")
    return [first[1:], *others]


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum())), sizes


class Aligner:
    """Aligns texts word by word; remembers the words it has met.

    ``totals`` has a row per word: tokens of either side, groups, links, and whether it was
    restored (groups are counted only if asked for); ``links`` and ``link_ends`` hold the linked id pairs (first id * 2**32 + second id).
    """

    def __init__(self, ranks: dict[bytes, int], model: bytes, with_groups: bool) -> None:
        self.first, self.second, self.with_groups = ByteTokens(ranks), PieceTokens(model), with_groups
        self.lengths = [np.fromiter(map(len, side.bytes), np.int64) for side in (self.first, self.second)]
        most = max(len(self.first.bytes), len(self.second.bytes)) if with_groups else 0
        self.names = [f"{i}{mark}" for i in range(most) for mark in ",|;"]
        self.era = 0
        self.forget()

    def forget(self) -> None:
        self.era += 1
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.totals, self.links, self.link_ends = np.empty((0, 5), np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)
        self.groups: list[str] = []

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, one after the other, and how many each text has."""
        if len(self.numbers) > WORDS_KEPT:
            self.forget()
        found = [np.fromiter(map(self.numbers.__getitem__, split_words(text or "")), np.int64) for text in texts]
        if len(self.numbers) > len(self.totals):
            self._learn([*islice(self.numbers, len(self.totals), None)])
        return np.concatenate([np.empty(0, np.int64), *found]), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, fresh: list[str]) -> None:
        sides = [self.first.encode([f" {word}" for word in fresh]), self.second.encode(fresh)]
        good = np.ones(len(fresh), bool)
        whole = f" {' '.join(fresh)}".encode()
        if any(b"".join(map(names.__getitem__, chain.from_iterable(side))) != whole for side, names in zip(sides, (self.first.bytes, self.second.bytes), strict=True)):
            good = np.fromiter((b"".join([self.first.bytes[i] for i in a]) == b"".join([self.second.bytes[i] for i in b]) == f" {word}".encode()
                                for word, a, b in zip(fresh, *sides, strict=True)), bool, len(fresh))
            sides = [[ids if fine else [] for ids, fine in zip(side, good, strict=True)] for side in sides]
        (a, n_a), (b, n_b) = map(_flat, sides)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        word_of = np.repeat(np.arange(len(fresh)), n_a)
        ends = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)] if len(ends) else ends
        own = np.searchsorted(ends_a, ends)
        n_links = np.bincount(word_of[own], minlength=len(fresh))
        self.links = np.concatenate((self.links, a[own] * SECOND + b[np.searchsorted(ends_b, ends)]))
        self.link_ends = np.concatenate((self.link_ends, self.link_ends[-1] + np.cumsum(n_links)))
        n_groups = np.zeros(len(fresh), np.int64)
        if self.with_groups:
            last_a, last_b = match_ends(ends_a.tolist(), ends_b.tolist())
            n_groups = np.bincount(word_of[last_a], minlength=len(fresh))
            self.groups += self._spell(a, b, last_a, last_b, n_a + n_b)
        self.totals = np.concatenate((self.totals, np.stack((n_a, n_b, n_groups, n_links, good), axis=1)))

    def _spell(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of each word as text: ids of one side, a bar, ids of the other, a semicolon."""
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        until_a, until_b = np.append(0, np.cumsum(np.bincount(group_a))), np.append(0, np.cumsum(np.bincount(group_b)))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + until_b[group_a]] = a * 3 + last_a
        order[np.arange(len(b)) + until_a[group_b + 1]] = b * 3 + 2 * last_b
        parts, stops = [*map(self.names.__getitem__, order.tolist())], np.cumsum(sizes)
        return ["".join(parts[start:stop]) for start, stop in zip((stops - sizes).tolist(), stops.tolist(), strict=True)]


def _sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums (over the first axis) of runs of ``sizes`` values each."""
    sums = np.concatenate((np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)))
    stops = np.cumsum(sizes)
    return sums[stops] - sums[stops - sizes]


def count_links(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """``a, b, texts``: for each pair of ids, in how many texts tokens with these ids are linked."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))  # two vocabulary files: about a megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, numbers = Aligner(*shared.value, with_groups=False), defaultdict(count().__next__)
        texts, pairs, era = np.zeros(0, np.int64), np.empty(0, np.int64), aligner.era

        def counted() -> pa.RecordBatch:
            keys = np.fromiter(numbers, np.int64, len(numbers))
            return pa.RecordBatch.from_arrays([pa.array(keys // SECOND), pa.array(keys % SECOND), pa.array(texts[:len(keys)])], names=["a", "b", "texts"])

        for batch in slices(batches, 0):
            words, sizes = aligner.words(batch.column(0).to_pylist())
            if era != aligner.era:
                pairs, era = np.empty(0, np.int64), aligner.era
            distinct, at = np.unique(aligner.links[len(pairs):], return_inverse=True)
            pairs = np.append(pairs, np.fromiter(map(numbers.__getitem__, distinct.tolist()), np.int64, len(distinct))[at])
            texts = np.append(texts, np.zeros(len(numbers) - len(texts), np.int64))
            bad = _sum_runs(1 - aligner.totals[words, 4], sizes) > 0
            for own in (run for run, left_out in zip(np.split(words, np.cumsum(sizes)[:-1]), bad, strict=True) if not left_out):
                starts, stops = aligner.link_ends[own], aligner.link_ends[own + 1]
                n = stops - starts
                ends = np.cumsum(n)
                held = pairs[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + n, n)]
                texts[held] += 1  # counts a pair once, however often it is held
            if len(numbers) > PAIRS_KEPT:
                yield counted()
                numbers, texts = defaultdict(count().__next__), np.zeros(0, np.int64)
                aligner.forget()
        yield counted()

    return docs.select("text").mapInArrow(run, "a long, b long, texts long").where("texts > 0").groupBy("a", "b").agg(F.sum("texts").alias("texts"))


def _ranges(counts: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges of first ids that hold about ``most`` pairs each (a vocabulary has few ids)."""
    found, held = [], most
    for row in sorted(counts.groupBy("a").count().collect()):
        if held + row["count"] > most:
            found.append((row["a"], row["a"]))
            held = 0
        found[-1], held = (found[-1][0], row["a"]), held + row["count"]
    return found or [(0, 0)]


def align_texts(docs: DataFrame, ranks_path: str, model_path: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``doc_id`` of each row with its token groups and links.

    ``groups`` is text such as ``a1,a2|b1;a3|b2,b3`` and empty without tokens; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links`` count tokens, groups and overlapping pairs of tokens.  ``count_sum`` adds
    up over the links how many texts hold the same pair of ids linked, and ``n_best`` counts the links
    whose first id has no partner held by more texts.
    """
    checkpoint_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    with open(model_path, "rb") as file:
        vocabularies = read_ranks(ranks_path), file.read()
    counts = count_links(docs, *vocabularies).checkpoint()
    shared = context.broadcast(vocabularies)
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    rows = docs.select("doc_id", "text", F.lit("").alias("groups"), *[F.lit(0).cast("long").alias(name) for name in names])
    ranges = _ranges(counts, pairs_at_once)
    for turn, (low, high) in enumerate(ranges):
        found = counts.where(F.col("a").between(low, high)).toPandas().sort_values(["a", "b"])
        best = found["texts"].to_numpy() == found.groupby("a")["texts"].transform("max").to_numpy()
        table = context.broadcast(((found["a"] * SECOND + found["b"]).to_numpy(), np.stack((best, found["texts"]), axis=1).astype(np.int64)))
        rows = rows.mapInArrow(_look_up(shared, table, last=turn == len(ranges) - 1), rows.schema)
    return rows.drop("text")


def _look_up(shared, table, last: bool):
    """A pass over the texts that adds what the links in ``table`` count for; the last one fills in everything else."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (keys, weights) = Aligner(*shared.value, with_groups=last), table.value
        keys, weights = np.append(keys, -1), np.concatenate((weights, np.zeros((1, 2), np.int64)))
        per_word, era = np.empty((0, 2), np.int64), aligner.era
        for batch in slices(batches, 1):
            words, sizes = aligner.words(batch.column(1).to_pylist())
            if era != aligner.era:
                per_word, era = per_word[:0], aligner.era
            known = len(per_word)
            links = aligner.links[aligner.link_ends[known]:]
            at = np.searchsorted(keys[:-1], links)
            at[keys[at] != links] = len(keys) - 1
            per_word = np.concatenate((per_word, _sum_runs(weights[at], np.diff(aligner.link_ends[known:]))))
            totals = _sum_runs(np.concatenate((aligner.totals[words, :4], per_word[words], 1 - aligner.totals[words, 4:]), axis=1), sizes)
            good = totals[:, 6] == 0
            totals[~good] = 0
            sums = [batch.column(7 + i).to_numpy() + totals[:, 4 + i] for i in range(2)]
            groups = batch.column(2)
            if last:
                runs = zip(np.split(words, np.cumsum(sizes)[:-1]), good, strict=True)
                groups = pa.array(["".join(map(aligner.groups.__getitem__, own.tolist()))[:-1] if fine else "" for own, fine in runs], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1) if not last else pa.nulls(batch.num_rows, pa.string()), groups,
                                              *[pa.array(totals[:, i]) for i in range(4)], *map(pa.array, sums)], names=batch.schema.names)

    return run

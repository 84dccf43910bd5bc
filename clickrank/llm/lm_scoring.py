"""Language-model scores of whole texts, with a model that is never in one place.

The model is a bigram model with a Dirichlet prior: after context ``c``, word
``w`` has probability ``(n(c,w) + m * p(w)) / (n(c) + m)``, where ``n`` counts
training tokens, ``p`` is the smoothed word frequency and ``m`` the prior's
weight.  Its logarithm splits into a part that needs counts of ``w`` only and a
part that needs the count of ``c`` only, and ``c`` is itself a word of the text.
So tokens are dealt out by word: each task counts its own words, builds an
Elias-Fano trie of their contexts, looks up every token it was dealt, and
returns sums per text.  No task holds more than its share of words.

Frequent words are dealt out by word and context, with counts made beforehand,
and very frequent pairs are scored where their text is read, so no word gathers
in one task.  Which pairs these are is found in a sample; it changes only where
a token is scored, not its score.

Rules: A-Z are lower-cased; words are split at ASCII white space; every text ends
with an end token, so a null or empty text is that token alone.  Words are told
apart by 64-bit hashes, contexts of one word by 40 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.ngram_trie import Trie, quantise, restore
from clickrank.session import checkpoint_dir

START, END = 1, 2
CONTEXT_BITS = 40
PRIOR = 100.0
#: A word is frequent from this share of the training tokens, a pair from twice that.
FREQUENT = 1e-4
#: Tokens that one task scores at a time, about.
TOKENS_PER_SHARD = 3_000_000
BYTES_AT_ONCE = 8_000_000
SAMPLE_TEXTS = 2000


class Tokens(NamedTuple):
    """Word, context (the word before) and text number of each token of some texts."""

    words: np.ndarray
    contexts: np.ndarray
    texts: np.ndarray


def tokens_of(texts: list[bytes | None]) -> Tokens:
    split = [text.lower().split() if text else [] for text in texts]
    sizes = np.array([len(words) + 1 for words in split], np.int64)
    ends = np.cumsum(sizes) - 1
    words = np.full(int(sizes.sum()), END, np.uint64)
    inside = np.ones(len(words), bool)
    inside[ends] = False
    words[inside] = np.fromiter((h for found in split for h in map(xxhash.xxh64_intdigest, found, repeat(0))), np.uint64, inside.sum())
    contexts = np.concatenate(([np.uint64(START)], words[:-1]))
    contexts[ends[:-1] + 1] = START
    return Tokens(words, contexts, np.repeat(np.arange(len(texts)), sizes))


def pair_hash(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    mixed = (words ^ contexts * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(31)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``text`` batches, about :data:`BYTES_AT_ONCE` and at most 60,000 together."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        group = np.cumsum(sizes) // BYTES_AT_ONCE + np.arange(len(sizes)) // 60_000 * 10**9
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if stop > start:
                yield batch.slice(start, stop - start)


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return pc.cast(batch["text"], pa.binary()).to_pylist()


class Counts(NamedTuple):
    """Counts of all training tokens, of frequent words and of frequent pairs (keys sorted)."""

    tokens: int
    texts: int
    distinct: int
    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    def word_logs(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the smoothed frequency of words with these counts."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys`` and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def count_tokens(training: DataFrame) -> Counts:
    """Count every word of the training texts, and the pairs that are frequent in a sample of them."""
    checkpoint_dir(training.sparkSession)
    texts = training.count()
    chance = min(1.0, SAMPLE_TEXTS / max(1, texts))
    sample = training.where(F.pmod(F.xxhash64(F.lit("pairs"), "doc_id"), F.lit(1_000_000)) < chance * 1_000_000)

    def frequent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = tokens_of(_texts(batch))
            keys, counts = np.unique(pair_hash(tokens.words, tokens.contexts), return_counts=True)
            often = counts >= max(2, FREQUENT * len(tokens.words))
            yield pa.RecordBatch.from_pydict({"key": keys[often].view(np.int64), "n": counts[often]})

    found = (sample.select("text").mapInArrow(frequent_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "key").limit(int(1 / FREQUENT)).collect())
    candidates = np.sort(np.array([row["key"] for row in found], np.int64).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = tokens_of(_texts(batch))
            words, counts = np.unique(tokens.words, return_counts=True)
            at, known = find(candidates, pair_hash(tokens.words, tokens.contexts))
            pairs = np.bincount(at[known], minlength=len(candidates))
            keys = np.concatenate((words, candidates[pairs > 0])).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "pair": pa.array(np.arange(len(keys)) >= len(words)), "key": keys, "n": np.concatenate((counts, pairs[pairs > 0]))})

    counted = (training.select("text").mapInArrow(count, "pair boolean, key long, n long")
               .groupBy("pair", "key").agg(F.sum("n").alias("n")).checkpoint())
    total, distinct = counted.where("not pair").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def at_least(pair: bool, share: float) -> tuple[np.ndarray, np.ndarray]:
        rows = counted.where((F.col("pair") == pair) & (F.col("n") >= share * total)).select("key", "n").collect()  # 1 / share at most
        keys, counts = np.array([row["key"] for row in rows], np.int64).view(np.uint64), np.array([row["n"] for row in rows], np.int64)
        order = np.argsort(keys)
        return keys[order], counts[order]

    return Counts(total, texts, distinct, *at_least(False, FREQUENT), *at_least(True, 2 * FREQUENT))


def _bytes(values: np.ndarray, largest: int) -> bytes:
    return values.astype(np.min_scalar_type(largest)).tobytes()


def _numbers(stored: bytes, count: int) -> np.ndarray:
    return np.frombuffer(stored, f"u{len(stored) // count}").astype(np.int64) if count else np.empty(0, np.int64)


_DEALT = ("shard long, block long, ids array<long>, training binary, words binary, word binary, context binary, text binary, "
          "tokens binary, base binary, score binary, known binary")


def _deal(docs: DataFrame, counts: Counts, shards: int) -> DataFrame:
    """For each block of texts, one row with what is known at once and one for each shard with tokens to score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, training = tokens_of(_texts(batch)), batch["training"].to_numpy(zero_copy_only=False)
            n, block = batch.num_rows, batch["row"][0].as_py()
            at, often = find(counts.words, tokens.words)
            pairs = pair_hash(tokens.words, tokens.contexts)
            pair, settled = find(counts.pairs, pairs)
            text, word_counts = tokens.texts[settled], counts.word_counts[at[settled]]
            own = sums_of(text, n, counts, word_counts, tokens.words[settled] != END, restore(quantise(
                np.log10(counts.pair_counts[pair[settled]] + PRIOR * 10 ** counts.word_logs(word_counts)))))
            start = -np.log10(counts.texts + PRIOR)
            rows = [{"shard": block % shards, "block": block, "ids": batch["doc_id"], "training": training.tobytes(),
                     "tokens": np.bincount(tokens.texts, minlength=n).astype(np.int64).tobytes(),
                     "base": own[0].tobytes(), "score": (own[1] + start).tobytes(), "known": own[2].tobytes()}]
            place = np.where(often, pairs, tokens.words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            shard = (place * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
            left = np.flatnonzero(~settled)
            left = left[np.argsort(shard[left], kind="stable")]
            bounds = np.searchsorted(shard[left], np.arange(shards + 1))
            for k in np.flatnonzero(np.diff(bounds)).tolist():
                some = left[bounds[k]:bounds[k + 1]]
                words, word = np.unique(tokens.words[some], return_inverse=True)
                order = np.argsort(word, kind="stable")
                some, context = some[order], tokens.contexts[some[order]]
                rows.append({"shard": k, "block": block, "training": training.tobytes(), "words": words.tobytes(), "word": _bytes(word[order], len(words)),
                             "context": context.view(np.uint8).reshape(-1, 8)[:, :CONTEXT_BITS // 8].tobytes(), "text": _bytes(tokens.texts[some], n)})
            names = [field.split()[0] for field in _DEALT.split(", ")]
            kinds = dict.fromkeys(names, pa.binary()) | {"shard": pa.int64(), "block": pa.int64(), "ids": pa.list_(pa.int64())}
            for row in rows:
                row["ids"] = row["ids"].to_pylist() if "ids" in row else None
                yield pa.RecordBatch.from_arrays([pa.array([row.get(name)], kinds[name]) for name in names], names=names)

    return docs.mapInArrow(run, _DEALT)


def sums_of(text: np.ndarray, n: int, counts: Counts, word_counts: np.ndarray, leads: np.ndarray,
            logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: base score, model score and known tokens; ``leads`` marks tokens that are the context of another."""
    score = logs - np.where(leads, np.log10(word_counts + PRIOR), 0)
    return (np.bincount(text, counts.word_logs(word_counts), n), np.bincount(text, score, n),
            np.bincount(text, word_counts > 0, n))


def _score_shard(frame: pd.DataFrame, counts: Counts) -> pd.DataFrame:
    """Count, build the trie and score the tokens of one shard; rows that are sums already pass through."""
    done, dealt = frame[frame["words"].isna()], frame[frame["words"].notna()]
    parts = [(np.frombuffer(row.words, np.uint64), row) for row in dealt.itertuples()]
    words = np.unique(np.concatenate([np.empty(0, np.uint64), *[own for own, _ in parts]]))
    pairs, texts, training = [], [], []
    for own, row in parts:
        n = len(row.context) // (CONTEXT_BITS // 8)
        context = np.zeros((n, 8), np.uint8)
        context[:, :CONTEXT_BITS // 8] = np.frombuffer(row.context, np.uint8).reshape(n, -1)
        pairs.append(np.searchsorted(words, own)[_numbers(row.word, n)] << CONTEXT_BITS | context.view(np.int64).ravel())
        texts.append(_numbers(row.text, n))
        training.append(np.frombuffer(row.training, bool)[texts[-1]])
    every = np.concatenate([np.empty(0, np.int64), *pairs])
    learned, seen = np.unique(every[np.concatenate([np.empty(0, bool), *training])], return_counts=True)
    word_counts = np.bincount(learned >> CONTEXT_BITS, seen, len(words)).astype(np.int64)
    at, often = find(counts.words, words)
    word_counts[often] = counts.word_counts[at[often]]
    prior = PRIOR * 10 ** counts.word_logs(word_counts)
    trie = Trie(len(words), np.log10(prior), learned, np.log10(seen + prior[learned >> CONTEXT_BITS]), CONTEXT_BITS)
    columns = ["block", "ids", "training", "tokens", "base", "score", "known"]
    out = [done[columns]]
    for pair, text, (_, row) in zip(pairs, texts, parts, strict=True):
        word = pair >> CONTEXT_BITS
        sums = sums_of(text, len(row.training), counts, word_counts[word], words[word] != END, trie.look_up(pair))
        out.append(pd.DataFrame([[row.block, None, None, None, *(s.tobytes() for s in sums)]], columns=columns, dtype=object))
    return pd.concat(out)


def _add_up(frame: pd.DataFrame) -> pd.DataFrame:
    whole = frame[frame["tokens"].notna()].iloc[0]
    base, score, known = (sum(np.frombuffer(part) for part in frame[name]) for name in ("base", "score", "known"))
    return pd.DataFrame({"doc_id": pd.array(list(whole["ids"]), "Int64"), "training": np.frombuffer(whole["training"], bool),
                         "n_tokens": np.frombuffer(whole["tokens"], np.int64), "n_known": known.astype(np.int64), "base_score": base, "score": score})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """For each row of ``docs``: ``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows where ``learn`` is true.  ``score`` is the
    model's log10 probability of the whole text, ``base_score`` that of smoothed
    word frequencies alone, ``n_known`` the tokens seen in training.
    """
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("training"))
    counts = count_tokens(rows.where("training"))
    shards = max(8, round(counts.tokens / TOKENS_PER_SHARD))
    dealt = _deal(rows.withColumn("row", F.monotonically_increasing_id()), counts, shards)
    sums = dealt.groupBy("shard").applyInPandas(
        lambda frame: _score_shard(frame, counts),
        "block long, ids array<long>, training binary, tokens binary, base binary, score binary, known binary")
    scored = sums.groupBy("block").applyInPandas(
        _add_up, "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(counts.tokens).cast("long"))

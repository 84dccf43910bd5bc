"""Benchmark decontamination by winnowing.

A *window* is 13 consecutive words of a benchmark item, or a whole shorter
item.  Words are hashed, ``k`` consecutive hashes make a k-gram, and a window
is known by the smallest of its k-gram hashes.  Documents and benchmark are
joined on these fingerprints, and each hit is extended: the windows that the
fingerprint stands for are compared word by word.  Two equal windows always
have the same smallest hash, so no shared window is missed, and the
comparison removes every false hit.

Rules: A-Z are lower-cased; words are runs of digits, letters and non-ASCII
characters; a null or wordless text has no words and is never contaminated.
Rows that repeat both ``doc_id`` and text are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Benchmark fingerprints up to this size are sent to every executor; larger ones are shuffled.
BROADCAST_BYTES = 32 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, other letters as they are."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def window_minima(words: Column, length: int) -> Column:
    """For each window of ``length`` words, the smallest k-gram hash inside it."""
    k = (length + 1) // 2
    grams_per_window = length - k + 1

    def grams(hashes: Column) -> Column:
        return F.transform(_positions(F.size(hashes) - (k - 1)),
                           lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(k)]))

    def minima(gram: Column) -> Column:
        return F.transform(_positions(F.size(gram) - (grams_per_window - 1)),
                           lambda i: F.array_min(F.slice(gram, i + 1, F.lit(grams_per_window))))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _bind(grams(hashes), minima))


def _fingerprints(words: Column, length: int) -> Column:
    """``hash, start`` of each run of windows with one smallest hash; a run is cut after ``length`` windows."""
    return _bind(window_minima(words, length), lambda minima: F.filter(
        F.transform(minima, lambda m, i: F.when(
            (i % length == 0) | (m != F.get(minima, i - 1)), F.struct(m.alias("hash"), i.alias("start")))),
        lambda x: x.isNotNull()))


def _phrase(words: Column, start: Column, length: int) -> Column:
    return F.array_join(F.slice(words, start + 1, F.lit(length)), " ")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items: ``length, phrase, hash, items`` (ids as text)."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(F.array(words_of(F.col("text")))).alias("words"))
             .where(F.size("words") > 0))

    def windows(rows: DataFrame, length: int) -> DataFrame:
        return (rows.select("item", "words", F.posexplode(window_minima(F.col("words"), length)).alias("start", "hash"))
                .select(F.lit(length).alias("length"), "item", "hash",
                        _phrase(F.col("words"), F.col("start"), length).alias("phrase")))

    found = windows(items.where(F.size("words") >= WINDOW), WINDOW)
    for length in range(1, WINDOW):
        found = found.union(windows(items.where(F.size("words") == length), length))
    return found.groupBy("length", "hash", "phrase").agg(F.collect_set("item").alias("items"))


def shared_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark window found in a document: ``doc_id, text_hash, start, length, items``."""
    known = benchmark_windows(benchmark).checkpoint()
    sizes = (known.groupBy("length")
             .agg(F.sum(F.length("phrase") + 40 + 20 * F.size("items")).alias("bytes")).collect())
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.explode(F.array(words_of(F.col("text")))).alias("words"))
    found = None
    for length, size in sorted((row["length"], row["bytes"]) for row in sizes):
        windows = known.where(F.col("length") == length)
        windows = F.broadcast(windows) if size <= BROADCAST_BYTES else windows
        marks = (texts.select("doc_id", "text_hash", "words", F.explode(_fingerprints(F.col("words"), length)).alias("mark"))
                 .select("doc_id", "text_hash", F.col("mark.hash").alias("hash"), F.col("mark.start").alias("from"),
                         F.slice("words", F.col("mark.start") + 1, F.lit(2 * length - 1)).alias("near")))
        starts = F.filter(_positions(F.size("near") - (length - 1)),
                          lambda i: _phrase(F.col("near"), i, length) == F.col("phrase"))
        hits = (marks.join(windows, "hash")
                .select("doc_id", "text_hash", "length", "items", "from", F.explode(starts).alias("shift"))
                .select("doc_id", "text_hash", (F.col("from") + F.col("shift")).alias("start"), "length", "items"))
        found = hits if found is None else found.union(hits)
    if found is None:
        found = texts.select("doc_id", "text_hash", F.lit(0).alias("start"), F.lit(0).alias("length"),
                             F.array().cast("array<string>").alias("items")).where(F.lit(False))
    return found


def _covered(spans: Column) -> Column:
    """Number of words in the union of sorted ``start, length`` spans."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(spans, zero, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["start"] + s["length"]).alias("end"),
        (acc["words"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(acc["end"], s["start"]))).alias("words"),
    ), lambda acc: acc["words"])


def contamination(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """For each row of ``docs``: ``doc_id, n_words, n_hit, n_items, items, contaminated``, and ``text_hash``.

    ``n_hit`` counts the words inside shared windows, ``items`` lists the ids (as
    sorted text) of the items they come from; items without an id count as hits
    but are not listed.  A document is contaminated when at least one word in
    ``share`` is hit.
    """
    hits = (shared_windows(docs, benchmark).groupBy("doc_id", "text_hash")
            .agg(_covered(F.sort_array(F.collect_set(F.struct("start", "length")))).alias("n_hit"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"}))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = counted["doc_id"].eqNullSafe(hits["hit_id"]) & (counted["text_hash"] == hits["hit_hash"])
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("long")
    items = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return counted.join(hits, same, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"), "text_hash")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    bad = (contamination(docs, benchmark, share).where("contaminated")
           .select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct())
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_hash"])
    return docs.join(bad, same, "left_anti")

"""Compact codes for vectors: every part of a vector is replaced by its nearest codebook entry.

Vectors are cut into equal parts and each part position has a codebook, fitted in
rounds: assign every part to its nearest entry, then move each entry to the mean of
its parts.  Components are whole numbers (``floor(256 * x)``), so sums, means and
distances are exact and do not depend on how rows are split over tasks.  A round
sends only sums and counts per entry; codebooks have a fixed size.

The nearest entry is found by Orchard search.  Every entry has a list of the others
sorted by distance.  A search walks along the list of its best entry so far, jumps to
the list of any entry that is nearer, skips entries it has already compared, and
stops at the first one that is more than twice as far from the best entry as the part
is: by the triangle inequality nothing after it can be as near.

Rules: rows whose vector is null, is empty or holds a null or non-finite component are
dropped, as are vectors of another length than the first usable one; equally near
entries go to the lower index; components beyond +-131072 count as that; null labels
form one group; repeated ids are separate rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.session import checkpoint_dir

SCALE = 256
#: Largest scaled component, so that squared distances and sums stay within 64 bits.
LARGEST = 2**25
ROWS_AT_ONCE = 20_000


def scaled(components: np.ndarray) -> np.ndarray:
    """Components as whole numbers, all rounded down."""
    return np.clip(np.floor(components.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def orchard_search(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``entries`` for each row of ``parts``, and the squared distance."""
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    sorted_between = np.take_along_axis(between, lists, axis=1)
    best = np.zeros(len(parts), np.int64)
    distance = ((parts - entries[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(parts), len(entries)), bool)
    visited[:, 0] = True
    searching, at = np.arange(len(parts)), np.zeros(len(parts), np.int64)
    while len(searching):
        open_ = at[searching] < len(entries)
        searching = searching[open_]
        own, place = best[searching], at[searching]
        near = sorted_between[own, place] <= 4 * distance[searching]
        searching, own, place = searching[near], own[near], place[near]
        at[searching] += 1
        other = lists[own, place]
        fresh = ~visited[searching, other]
        rows, other = searching[fresh], other[fresh]
        visited[rows, other] = True
        found = ((parts[rows] - entries[other]) ** 2).sum(axis=1)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
        rows, other = rows[nearer], other[nearer]
        best[rows], distance[rows], at[rows] = other, found[nearer], 0
    return best, distance


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def _matrices(batches: Iterator[pa.RecordBatch], position: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches beside their vectors as whole numbers, one row each."""
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            yield batch, scaled(batch.column(position).flatten().to_numpy().reshape(batch.num_rows, -1))


def fit_codebooks(rows: DataFrame, codebooks: np.ndarray, vector: str) -> np.ndarray:
    """One round: every part assigned to its nearest entry, then each used entry moved to the mean of its parts."""
    parts, size, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for _, matrix in _matrices(batches, 0):
            for part in range(parts):
                own = matrix[:, part * width:(part + 1) * width]
                entry = orchard_search(own, codebooks[part])[0] + part * size
                np.add.at(sums, entry, own)
                counts += np.bincount(entry, minlength=parts * size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], names=["entry", "place", "total", "n"])

    sums = rows.select(vector).mapInArrow(add_up, "entry long, place long, total long, n long")
    moved = codebooks.reshape(-1, width).copy()
    for row in sums.groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row["entry"], row["place"]] = row["total"] // row["n"]
    return moved.reshape(codebooks.shape)


def encode_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``key, label, codes, error`` for each usable row, and the codebooks (part, entry, component).

    ``codes`` (array of int) holds one entry index per part and ``error`` (long) the squared
    distances summed over the parts.  Codebooks start as the parts of the rows with the smallest
    keys.  The result is checkpointed.  Without any usable row, both are empty.
    """
    checkpoint_dir(rows.sparkSession)
    kept = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(_usable("vector"))
    first = kept.orderBy(F.asc_nulls_last("key"), "vector").select("key", "vector").limit(1).collect()
    length = len(first[0]["vector"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of length {length} cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == length)
    seeds = kept.orderBy(F.asc_nulls_last("key"), "vector").select("vector").limit(entries).collect()
    start = scaled(np.array([row["vector"] for row in seeds], np.float64).reshape(len(seeds), length))
    codebooks = np.ascontiguousarray(start.reshape(len(seeds), parts, length // parts).transpose(1, 0, 2))
    width = length // parts
    for _ in range(rounds if seeds else 0):
        codebooks = fit_codebooks(kept, codebooks, "vector")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches, 2):
            found = [orchard_search(matrix[:, p * width:(p + 1) * width], codebooks[p]) for p in range(parts)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.int32)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())),
                 pa.array(sum(distance for _, distance in found))], names=["key", "label", "codes", "error"])

    schema = kept.select("key", "label", F.array(F.lit(0)).alias("codes"), F.lit(0).cast("long").alias("error")).schema
    return kept.mapInArrow(encode, schema).checkpoint(), codebooks


def label_errors(encoded: DataFrame) -> DataFrame:
    """``encoded`` with ``label_error``, the error summed over all rows with the same label."""
    totals = encoded.groupBy(F.col("label").alias("_of")).agg(F.sum("error").alias("label_error"))
    return encoded.join(totals, F.col("label").eqNullSafe(F.col("_of"))).drop("_of")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal text joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

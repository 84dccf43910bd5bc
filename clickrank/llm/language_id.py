"""Language identification by nearest centroid.

Texts become TF-IDF vectors of hashed character n-grams, scaled to length one.
Each language has several centroids, found by clustering its training vectors
by cosine.  A text gets the language of the centroid it is closest to, and is
rejected when it is much further from it than the training texts are.

Rules: a null text, or one without a letter, has language ``und``, score 0 and
is rejected; letters are compared in lower case and everything else counts as a
space; of equally close centroids the first language in sorted order wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.samples import held_out, per_class

UNKNOWN = "und"
BUCKETS = 1 << 13
_OTHER = re.compile(r"[\W\d_]+")


class Centroids(NamedTuple):
    """Fitted model: one row of ``vectors`` and ``least`` (smallest accepted cosine) per centroid."""

    languages: list[str]
    vectors: np.ndarray
    least: np.ndarray
    idf: np.ndarray


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed 2- and 3-grams of letters; None for a text without a letter."""
    letters = _OTHER.sub(" ", text.lower()).strip() if text else ""
    if not any(map(str.isalpha, letters)):  # signs such as ½ and ① are left, but are no letters
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA77) + codes[2:]
    mixed = np.concatenate((pairs, triples)) * np.uint32(0xC2B2AE3D)
    return np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of a spherical k-means that starts from far-apart members."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack((centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]))
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = _unit(np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i]
                                  for i in range(len(centres))]))
    return centres


def fit(texts: list[str], languages: list[str], clusters: int = 4, slack: float = 0.6) -> Centroids:
    """Fit centroids; a text is accepted down to ``slack`` times the lowest percentile of its centroid's members."""
    counted = [(gram_counts(text), language) for text, language in zip(texts, languages, strict=True)]
    counted = [(counts, language) for counts, language in counted if counts is not None]
    if not counted:
        return Centroids([], np.zeros((0, BUCKETS), np.float32), np.zeros(0), np.ones(BUCKETS, np.float32))
    counts = np.stack([c for c, _ in counted]).astype(np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors, labels = _unit(counts * idf), np.array([language for _, language in counted])
    names, centres, least = [], [], []
    for language in sorted(set(labels.tolist())):
        members = vectors[labels == language]
        found = _clusters(members, clusters)
        cosines = members @ found.T
        nearest = np.argmax(cosines, axis=1)
        for i, centre in enumerate(found):
            own = cosines[nearest == i, i]
            names.append(language)
            centres.append(centre)
            least.append(slack * np.quantile(own, 0.01) if len(own) else 0.0)
    return Centroids(names, np.stack(centres), np.array(least), idf)


def train(docs: DataFrame, sample_per_language: int = 600) -> Centroids:
    """Fit on about ``sample_per_language`` whole texts of each ``lang``; held-out documents and null labels are left out."""
    labelled = docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    rows = per_class(labelled, "lang", sample_per_language).select("text", "lang").orderBy("lang", "text").collect()
    return fit([row["text"] for row in rows], [row["lang"] for row in rows])


def nearest(text: str | None, model: Centroids) -> tuple[str, float, bool]:
    """Language, cosine (0 to 1) and whether the text is rejected as too far from every language."""
    counts = gram_counts(text)
    if counts is None or not model.languages:
        return UNKNOWN, 0.0, True
    cosines = model.vectors @ _unit(counts * model.idf).astype(np.float32)
    best = int(np.argmax(cosines))
    return model.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < model.least[best])


def identify(docs: DataFrame, model: Centroids, prefix: str = "lang_") -> DataFrame:
    """``docs`` with ``<prefix>pred`` (string), ``<prefix>score`` (double) and ``<prefix>rejected`` (boolean)."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # a fixed number of buckets for each centroid
    position = docs.columns.index("text")
    names = [f"{prefix}{name}" for name in ("pred", "score", "rejected")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(*shared.value)
        for batch in batches:
            found = [nearest(text.as_py(), centroids) for text in batch.column(position)]
            added = [pa.array(values, kind) for values, kind in
                     zip(zip(*found, strict=True) if found else ([], [], []), (pa.string(), pa.float64(), pa.bool_()), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *names])

    added = [F.lit("").alias(names[0]), F.lit(0.0).alias(names[1]), F.lit(True).alias(names[2])]
    return docs.mapInArrow(run, docs.select("*", *added).schema)

"""Prepare a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps.  The result
is written as Parquet and read again as the next stage's input, so a lost
executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import byte_bpe, decontamination, exact_dedup, language_id, simhash
from clickrank.llm.names import unused
from clickrank.llm.queries import ranks_file
from clickrank.session import work_path
from clickrank.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents close enough to a known language; those without a letter go."""
    prefix = unused(docs, "lang_id_")
    found = language_id.identify(docs, language_id.train(docs), prefix)
    return found.where(~F.col(f"{prefix}rejected")).drop(*[name for name in found.columns if name not in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per distinct text."""
    return exact_dedup.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, radius=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text"), ranks_file())
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return byte_bpe.decode_ids(encoded, ranks_file()).select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), (F.col("decoded") == text).alias("exact"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_text),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet`` and return the last one's rows."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The text operators applied to the tables of a folder.

Every function takes ``(spark, folder)``, reads whole tables from
``<folder>/<table>.parquet`` and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import (
    byte_bpe, decontamination, exact_dedup, jaccard_join, language_id, lm_scoring, repeated_spans, sharding, simhash, token_alignment, toxicity,
    url_filter, vector_codes,
)
from clickrank.llm.samples import held_out
from clickrank.llm.url_filter import ALLOW, BLOCK, Rule
from clickrank.tables import read_table

RULES = (Rule(ALLOW, "org"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
         Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/"))
SHARDS = 40
TOXIC_FROM = 0.3


def ranks_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its address."""
    model = url_filter.train(url_filter.labelled_urls(url_filter.known_sites(spark)))
    return url_filter.judge_urls(read_table(spark, folder, "pages"), RULES, model)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document, learned from four fifths of them."""
    scored = lm_scoring.score_texts(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document after a reproducible shuffle; shards differ by one row at most."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, radius=3)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text decoded from them."""
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks_file()).drop("text")
    return byte_bpe.decode_ids(encoded, ranks_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.score_texts(docs, model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier."""
    kept = repeated_spans.remove_repeats(read_table(spark, folder, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(docs.select("doc_id", "text"), language_id.train(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each text, and how many documents share it."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of each embedding, its distance from the original, and that distance summed over its label."""
    encoded, codebooks = vector_codes.encode_vectors(read_table(spark, folder, "embeddings"))
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    return vector_codes.label_errors(encoded).select(
        F.col("key").alias("vec_id"), F.concat_ws("", digits).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers cover each other in each document."""
    names = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_texts(read_table(spark, folder, "documents"), os.path.join(names, "byte_bpe_50k.tiktoken"),
                                          os.path.join(names, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest id among the documents that share nine tenths of their three-word shingles with each other."""
    return jaccard_join.link_similar(read_table(spark, folder, "documents"), shingle_words=3, percent=90)

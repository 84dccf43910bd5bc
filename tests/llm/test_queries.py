"""The text queries over a small folder of tables made up for the test, against plain versions."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from clickrank.llm import lm_scoring, queries
from clickrank.session import work_path
from tests.llm import brute_force

WORDS = {"aa": "lorun temi sadu boke riva", "bb": "xyq wozz kruj fyxo gwyz", "cc": "ñandé õtuk ñiru ãmba ẽnte"}


def remainder(doc_id: int, of: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % of


@pytest.fixture(scope="module")
def texts(rows) -> list[tuple]:
    """The shared documents, texts in three made-up languages, texts without a letter, and a very long one."""
    told = [(2000 + i, " ".join(WORDS[lang].split()[(i * k + k) % 5] for k in range(3, 30)), lang) for i in range(240) for lang in [list(WORDS)[i % 3]]]
    return [(i, text, None) for i, text in rows] + told + [(3000, "½ ①② 12", "aa"), (3001, "lorun temi " * 200_000, None)]


@pytest.fixture(scope="module")
def folder(spark, texts) -> str:
    base = work_path(spark, "text_tables")
    spark.createDataFrame(texts, "doc_id long, text string, lang string").repartition(4).write.parquet(f"{base}/documents.parquet")
    urls = ["http://A.com/fr/x?q", "http://a.com/de/x", "https://www.example.org/es/", "https://example.org/en/12#a", "https://example.org/en/2", "http://com/de/", None, "none"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{base}/pages.parquet")
    return base


def rows_of(frame) -> dict:
    return {row[0]: row for row in frame.collect()}


def test_page_url_verdicts(spark, folder):
    got = rows_of(queries.page_url_verdicts(spark, folder))
    rules = [(row["rule"], row["verdict"]) for _, row in sorted(got.items())]
    assert rules[:6] == [("com/fr/", "allow"), ("com/de/", "block"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/de/", "block")]
    assert [(row["host"], row["rule"]) for row in (got[6], got[7])] == [("", None)] * 2 and {got[6]["verdict"], got[7]["verdict"]} <= {"allow", "block"}


def test_document_shards(spark, folder, texts):
    got = rows_of(queries.document_shards(spark, folder))
    data = {i: (text or "").encode() for i, text, _ in texts}
    assert {i: (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) for i, row in got.items()} == {
        i: (len(text) + 16, zlib.crc32(text), "rows", None) for i, text in data.items()}
    counts = Counter(row["shard"] for row in got.values())
    assert set(counts) == set(range(40)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(row["shard"], row["slot"]) for row in got.values()} == {(shard, slot) for shard, n in counts.items() for slot in range(n)}


def test_document_languages(spark, folder, texts):
    got = rows_of(queries.document_languages(spark, folder))
    assert {i: row["held_out"] for i, row in got.items()} == {i: remainder(i, 4) == 2 for i, _, _ in texts}
    wordless = {i for i, text, _ in texts if not any(map(str.isalpha, text or ""))}
    assert {i for i, row in got.items() if row["lang_pred"] == "und"} == wordless and 3000 in wordless
    assert all(got[i]["lang_pred"] == lang for i, _, lang in texts if lang and i != 3000) and got[3001]["lang_pred"] == "aa"
    assert all(0 <= row["score"] <= 1 for row in got.values())


def test_exact_and_near_groups(spark, folder, texts):
    plain = [(i, text) for i, text, _ in texts]
    exact = queries.exact_duplicate_groups(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {i: tuple(row)[1:] for i, row in rows_of(exact).items()} == brute_force.exact_groups(plain)
    near = queries.near_duplicate_groups(spark, folder).select("doc_id", "fingerprint", "component_id")
    assert {i: tuple(row)[1:] for i, row in rows_of(near).items()} == brute_force.near_groups(plain)


def test_language_model_scores(spark, folder, texts):
    got = rows_of(queries.language_model_scores(spark, folder))
    expected = brute_force.language_model([(i, text) for i, text, _ in texts], lm_scoring.PRIOR)
    for i, row in got.items():
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (remainder(i, 5) == 1, *expected[i][:3])
        assert row["base_score"] == pytest.approx(expected[i][3], rel=1e-9) and row["score"] == pytest.approx(expected[i][4], abs=3e-4 * row["n_tokens"] + 1e-6)
    assert len(got) == len(texts)

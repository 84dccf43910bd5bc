"""Every text operator against a brute-force version, and on empty, repeated and odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from clickrank.llm import (
    byte_bpe, decontamination, exact_dedup, language_id, lm_scoring, repeated_spans, sharding, simhash, toxicity, url_filter,
)
from clickrank.llm.ngram_trie import EliasFano
from clickrank.llm.suffix_array import suffix_array
from clickrank.tables import read_table
from tests.llm import brute_force


def by_id(df, *columns) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}


def test_exact_groups(docs, rows):
    got = by_id(exact_dedup.duplicate_groups(docs, salts=3), "keep_id", "group_size", "kept", "text_sha256")
    assert got == brute_force.exact_groups(rows)


def test_keep_one_copy(odd):
    kept = exact_dedup.keep_one_copy(odd)
    assert kept.columns == odd.columns
    texts = [row["text"] or "" for row in kept.collect()]
    assert len(texts) == len(set(texts)) == odd.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_near_groups(docs, rows):
    assert by_id(simhash.near_duplicates(docs), "fingerprint", "component_id") == brute_force.near_groups(rows)


def test_keep_one_per_group(docs, rows, odd):
    groups = brute_force.near_groups(rows)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted({root for _, root in groups.values()})
    prints = [simhash.fingerprint((row["text"] or "").encode()) for row in simhash.keep_one_per_group(odd).collect()]
    assert all((a ^ b).bit_count() > 3 for i, a in enumerate(prints) for b in prints[i + 1:])


def test_links_within_and_between_tiles():
    dice = np.random.default_rng(1)
    prints = dice.integers(0, 2**63, 400).astype(np.uint64)
    prints = np.concatenate((prints, prints ^ (np.uint64(1) << dice.integers(0, 63, 400).astype(np.uint64))))
    a, b = simhash.link_tiles(prints[:500], prints[500:], 3)
    forest = simhash.Forest(800)
    place = {int(p): i for i, p in enumerate(prints)}
    forest.join(np.array([place[int(x)] for x in a]), np.array([place[int(x)] for x in b]))
    for i in range(100, 400):
        if i < 500 <= i + 400:
            assert forest.roots(np.array([i]))[0] == forest.roots(np.array([i + 400]))[0]


BENCHMARK = [(1, 12), (2, 13), (3, 30), (4, 3), (5, 1)]


@pytest.fixture(scope="module")
def items(rows):
    """Passages of the documents as benchmark items, with a repeated, a null and a wordless one."""
    words = max((text or "" for _, text in rows if text and len(text) < 2000), key=len).split()
    return [(i, " ".join(words[i:i + n])) for i, n in BENCHMARK] + [(9, " ".join(words[2:15])), (10, None), (11, "?!")]


def test_contamination(spark, docs, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(docs, benchmark)
    got = by_id(found.withColumn("ids", F.sha2(F.concat_ws(",", "items"), 256)), "n_words", "n_hit", "n_items", "ids", "contaminated")
    expected = brute_force.hit_words(rows, items)
    assert got == expected
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {i for i, row in expected.items() if not row[4]}


def test_large_benchmarks_are_shuffled(spark, docs, rows, items, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {i: row[0] for i, row in by_id(found, "n_hit").items()} == {i: row[1] for i, row in brute_force.hit_words(rows, items).items()}


@pytest.mark.parametrize("frequent", [repeated_spans.FREQUENT, 3, 1])
def test_repeated_spans(docs, rows, frequent):
    got = by_id(repeated_spans.remove_repeats(docs, frequent=frequent).select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0), lambda n, s: n + s["stop"] - s["start"]), F.size("spans"), F.sha2("kept", 256)), "*")
    assert {i: row[1:] for i, row in got.items()} == brute_force.without_repeats(rows)


def test_suffix_array():
    dice = random.Random(2)
    for _ in range(200):
        text = np.array([dice.randint(1, dice.choice([1, 2, 5])) for _ in range(dice.randint(0, 30))], np.int64)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_elias_fano_successor():
    dice = np.random.default_rng(4)
    for universe, n in ((10, 5), (1000, 300), (2**60, 1000), (5000, 0)):
        values, wanted = np.unique(dice.integers(0, universe, n)), dice.integers(0, universe, 500)
        place, equal = EliasFano(values, universe).successor(wanted, np.zeros(500, np.int64), np.full(500, len(values)))
        assert (place == np.searchsorted(values, wanted)).all() and (equal == np.isin(wanted, values)).all()


def test_language_model(docs, rows):
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    got = by_id(lm_scoring.score_texts(docs, learn), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    expected = brute_force.language_model(rows, lm_scoring.PRIOR)
    assert {i: row[:3] for i, row in got.items()} == {i: row[:3] for i, row in expected.items()}
    for i, row in got.items():
        assert row[3] == pytest.approx(expected[i][3], rel=1e-9)
        assert row[4] == pytest.approx(expected[i][4], abs=3e-4 * row[0] + 1e-6)  # logarithms are stored in steps of 1/2048


def test_shards(docs, rows):
    placed = sharding.assign_shards(docs, 7, seed=5)
    found = placed.collect()
    slots = {}
    for row in found:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(tuple, sharding.assign_shards(docs.repartition(2), 7, seed=5).collect())) == sorted(map(tuple, found))


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one(n):
    assert sorted(sharding.permute(np.arange(n), n, seed=9).tolist()) == list(range(n))


def test_tokens_match_the_public_encoder(docs, rows, ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    public = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    plain = docs.select("doc_id", "text")
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(plain, ranks_path), ranks_path).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == public.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


def test_long_pretokens_match_the_public_encoder(ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    public = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["a" * 3000, "thertion" * 700, "é" * 500, " " * 700 + "x", "<|endoftext|>"]
    ids, sizes = byte_bpe.Encoder(ranks).encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [public.encode_ordinary(text) for text in texts]


def test_encoding_new_words_takes_bounded_memory(ranks_path):
    encoder, dice = byte_bpe.Encoder(byte_bpe.read_ranks(ranks_path)), random.Random(7)
    texts = [" ".join("".join(dice.choices("abcdefghij", k=9)) for _ in range(500)) for _ in range(200)]  # made-up words, hardly any twice
    tracemalloc.start()
    try:
        encoder.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 75 * sum(map(len, texts))


def made_up_languages(n: int, seed: int) -> tuple[list[str], list[str]]:
    """Texts in two made-up languages that share most syllables."""
    dice = random.Random(seed)
    parts = {"xa": ["th", "er", "on", "ing", "ha"], "xb": ["sch", "er", "on", "ung", "ei"]}
    labels = [dice.choice(["xa", "xb"]) for _ in range(n)]
    return [" ".join("".join(dice.choices(parts[x], k=3)) for _ in range(dice.randint(4, 60))) for x in labels], labels


def test_languages_of_held_out_texts():
    model = language_id.fit(*made_up_languages(200, 1))
    texts, labels = made_up_languages(200, 2)
    found = [language_id.nearest(text, model) for text in texts]
    assert np.mean([a[0] == b for a, b in zip(found, labels, strict=True)]) > 0.97
    assert sum(rejected for _, _, rejected in found) <= 2
    assert language_id.nearest(None, model) == language_id.nearest("12 ?!", model) == ("und", 0.0, True)


def test_toxic_words_are_learned():
    dice = random.Random(6)
    def texts(n):
        labels = [i % 2 for i in range(n)]
        return [" ".join(dice.choice(["alpha", "beta", "gamma", "delta", "mu"]) for _ in range(90)) + (" vilething " if label else " ") + "omega nu"
                for label in labels], labels  # the insult is made up for the test
    model = toxicity.fit(*texts(300))
    held, labels = texts(100)
    scores = toxicity.scorer(model)([*held, None, ""])
    assert np.mean((scores[:100] >= 0.5) == np.array(labels, bool)) > 0.95
    assert scores[100:].tolist() == [0.0, 0.0]


@pytest.mark.parametrize(("parts", "insult"), [("天地人山水火木金土日月星風雨花草", "鬼畜"), (["alpha", "beta", "gamma", "delta", "mu"], "vilething")])
def test_toxic_words_are_found_anywhere_in_text_without_spaces(parts, insult):
    dice = random.Random(8)
    def texts(n):
        labels = [i % 2 for i in range(n)]
        return ["".join([*dice.choices(parts, k=dice.randint(12, 30)), insult if label else "", *dice.choices(parts, k=9)])
                for label in labels], labels  # the texts and insults are made up for the test
    model = toxicity.fit(*texts(300))
    held, labels = texts(100)
    assert np.mean((toxicity.scorer(model)(held) >= 0.5) == np.array(labels, bool)) > 0.95


def test_long_words_keep_all_trigrams():
    _, grams = toxicity.word_features([b"abcdefghijklmnopqrstuvwx", b"abcdefghijklmnopqrstuvwy"])
    assert grams.shape == (2, 24) and (grams < toxicity.GRAMS).all() and (grams[0] != grams[1]).any()


def test_passages_of_half_a_window_lie_whole_in_one():
    for n in (24, 48, 49, 200):
        windows = [set(window.tolist()) for window in toxicity.windows_of(np.arange(n))]
        assert all(any(set(range(at, at + 24)) <= window for window in windows) for at in range(n - 23))


def test_url_rules_and_classifier(spark):
    rules = (url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/es/"))
    urls = [(1, "https://A.Example.ORG/es/1?x"), (2, "http://example.org/es"), (3, "http://notexample.org/es/"), (4, "https://b.org"),
            (5, "https://free-bets.example.net/de/1"), (6, "https://city-library.net/en/12"), (7, None), (8, "no address"), (9, "x://h#/p"), (9, "x://h#/p")]
    model = url_filter.train(url_filter.labelled_urls(url_filter.known_sites(spark)))
    got = [tuple(row) for row in url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules, model).orderBy("page_id").collect()]
    assert got[:4] == [(1, "a.example.org", "/es/1", "example.org/es/", "block"), (2, "example.org", "/es", "org/", "allow"),
                       (3, "notexample.org", "/es/", "org/", "allow"), (4, "b.org", "", None, got[3][4])]
    assert [row[4] for row in got[4:6]] == ["block", "allow"]
    assert [row[1:4] for row in got[6:]] == [("", "", None), ("", "", None), ("h", "", None), ("h", "", None)]


def test_sites_left_out_of_training_are_judged(spark):
    sites = url_filter.known_sites(spark)
    left_out = F.crc32(F.col("site").cast("binary")) % 4 == 1
    model = url_filter.train(url_filter.labelled_urls(sites.where(~left_out)))
    pages = sites.where(left_out).select("unwanted", F.col("site").alias("page_id"), F.concat(F.lit("https://"), "site", F.lit(".net/a")).alias("url"))
    verdicts = {row["page_id"]: row["verdict"] for row in url_filter.judge_urls(pages, (), model).collect()}
    for unwanted, verdict, least in ((1.0, "block", 0.5), (0.0, "allow", 0.9)):
        names = [row["page_id"] for row in pages.where(F.col("unwanted") == unwanted).collect()]
        assert np.mean([verdicts[name] == verdict for name in names]) >= least


def test_labelled_sites_are_not_the_judged_ones(spark, small_dir):
    host, _ = url_filter.host_and_path(F.col("url"))
    names = read_table(spark, small_dir, "pages").select(F.explode(F.split(host, r"\.")).alias("site"))
    assert url_filter.known_sites(spark).join(names, "site", "left_semi").collect() == []


def everything(spark, docs, ranks_path) -> dict:
    """Each operator applied to ``docs``."""
    plain, labels = docs.select("doc_id", "text"), docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    return {
        "exact": exact_dedup.duplicate_groups(docs), "one copy": exact_dedup.keep_one_copy(docs),
        "near": simhash.near_duplicates(docs), "one per group": simhash.keep_one_per_group(docs),
        "contamination": decontamination.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text").where("length(text) < 300")),
        "spans": repeated_spans.remove_repeats(docs), "scores": lm_scoring.score_texts(docs, F.col("doc_id") > 5), "shards": sharding.assign_shards(docs, 4),
        "tokens": byte_bpe.decode_ids(byte_bpe.encode_texts(plain, ranks_path), ranks_path),
        "languages": language_id.identify(docs, language_id.train(docs)), "toxicity": toxicity.score_texts(docs, toxicity.train(docs, labels), "toxic"),
    }


def test_odd_rows(spark, odd, ranks_path):
    n = odd.count()
    for name, result in everything(spark, odd, ranks_path).items():
        count = len(result.collect())
        assert count < n if name.startswith("one") else count == n, name


def test_empty_table(spark, odd, ranks_path):
    for name, result in everything(spark, odd.limit(0), ranks_path).items():
        assert result.collect() == [], name

"""Similarity links, tokenizer alignment and vector codes against plain versions, and on odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrank.llm import jaccard_join, token_alignment, vector_codes
from tests.llm import brute_force


def near_copies() -> list[tuple]:
    """Made-up texts: chains of growing edits, a group of one-word edits around no original, shared passages, odd ones."""
    dice = random.Random(8)
    word = lambda: "".join(dice.choice("aeioubcdst") for _ in range(5))
    prose = lambda n: [word() for _ in range(n)]
    passage, texts = prose(25), [None, "", " \n", "one", "ONE", "one two", "a b c", "a  b\tc", "x" * 100_000]
    for size in (9, 10, 40, 150, 400):
        words = prose(size)
        for step in range(9):
            texts.append(" ".join(words))
            words = [word() if i == size * step // 9 else w for i, w in enumerate(words)]
        base = prose(size)
        texts += [" ".join(base[:i] + [word()] + base[i + 1:]) for i in range(0, size, max(1, size // 7))]
        texts += [" ".join(base + extra) for extra in (prose(size // 10), prose(size // 9), prose(size // 8))]
    texts += [" ".join(prose(20) + passage + prose(20)) for _ in range(15)]
    rows = [(i * 11 % 1009, text) for i, text in enumerate(texts + texts[20:30])]
    dice.shuffle(rows)
    return rows


@pytest.mark.parametrize(("size", "percent", "orders"), [(3, 90, 2), (5, 80, 1), (2, 70, 3)])
def test_similar_groups(spark, size, percent, orders):
    rows = near_copies()
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id long, text string, size int, component_id string").repartition(4)
    found = jaccard_join.link_similar(docs, size, percent, orders).collect()
    expected = brute_force.similar_groups(rows, size, percent)
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == expected
    assert len({root for _, root in expected.values()}) < len(expected) - 20


def test_similar_groups_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "UNIT_SHINGLES", 200)
    monkeypatch.setattr(jaccard_join, "BROADCAST_SETS", 0)
    rows = near_copies()
    found = jaccard_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == brute_force.similar_groups(rows, 3, 90)


def test_similar_groups_of_odd_and_no_rows(odd, docs):
    found = jaccard_join.link_similar(odd).collect()
    assert len(found) == odd.count()
    assert {row["component_id"] for row in found if row["doc_id"] is None} == {None}
    assert jaccard_join.link_similar(docs.limit(0)).collect() == []


def vectors() -> list[tuple]:
    """Made-up vectors with ties, repeats and unusable rows."""
    dice = random.Random(4)
    rows = [(i * 3, [dice.choice([-0.5, 0.0, 0.25, dice.gauss(0, 1)]) for _ in range(12)], dice.choice([1, 2, None])) for i in range(150)]
    rows += [(500, None, 1), (501, [None] * 12, 2), (502, [float("nan")] * 12, 2), (503, [float("inf")] * 12, 3), (504, [], 1), (505, rows[0][1], 1)]
    dice.shuffle(rows)
    return rows


def test_vector_codes(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    floats = [(key, None if vector is None else [None if x is None else float(np.float32(x)) for x in vector], label) for key, vector, label in rows]
    encoded, codebooks = vector_codes.encode_vectors(table, parts=4, entries=16, rounds=2)
    found = {row["key"]: row for row in vector_codes.label_errors(encoded).collect()}
    expected = brute_force.vector_codes(floats, parts=4, entries=16, rounds=2)
    assert codebooks.shape == (4, 16, 3)
    assert {key: (row["codes"], row["error"]) for key, row in found.items()} == expected
    for row in found.values():
        assert row["label_error"] == sum(other["error"] for other in found.values() if other["label"] == row["label"])


def test_vector_codes_without_usable_rows(spark):
    encoded, codebooks = vector_codes.encode_vectors(spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<double>, label int"))
    assert vector_codes.label_errors(encoded).collect() == [] and codebooks.size == 0


def test_orchard_search_equals_full_comparison():
    dice = np.random.default_rng(6)
    parts, entries = dice.integers(-9, 9, (500, 3)), dice.integers(-9, 9, (40, 3))
    gaps = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    best, distance = vector_codes.orchard_search(parts, entries)
    assert np.array_equal(best, gaps.argmin(axis=1)) and np.array_equal(distance, gaps.min(axis=1))


def test_match_ends():
    dice = random.Random(2)
    for _ in range(300):
        a, b = (sorted({*dice.sample(range(60), dice.randint(0, 50)), 60}) for _ in range(2))
        in_a, in_b = token_alignment.match_ends(a, b)
        assert [x for x, own in zip(a, in_a, strict=True) if own] == sorted(set(a) & set(b)) == [x for x, own in zip(b, in_b, strict=True) if own]


def test_very_long_words():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokens = token_alignment.ByteTokens(token_alignment.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"))
    long = " " + "abcé" * 8_000 + "\n\n" + "1" * 9_000
    assert tokens.encode([long])[0] == tokens.encode_one(long)
    blanks = " " * 1_000_000
    assert b"".join(tokens.bytes[i] for i in tokens.encode([blanks])[0]) == blanks.encode()


@pytest.mark.parametrize("pairs_at_once", [token_alignment.PAIRS_AT_ONCE, 50])
def test_token_alignment(spark, pairs_at_once):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", " ", "  ", "\n", "a ", " a", "a  b \n c\t ", "Word, words!  Ünïcödé 東京タワー 😀", "</s> <s> <|endoftext|> <unk> <0x41>", "under▁score ▁ ▁▁", "a\xa0 b c\r\n",
             "The tokenizers' internationalization; 12345 67,890", "ab" * 300, "x\x00y \x1c z", "naïve café " * 20]
    rows = list(enumerate(texts)) + [(50 + i, text) for i, text in enumerate(texts[8:12])]
    aligned = token_alignment.align_texts(spark.createDataFrame([(i, text, "n_a") for i, text in rows], "doc_id long, text string, n_a string").repartition(3),
                                          f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model", pairs_at_once)
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel
    whole, pieces = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    whole.encode_special_tokens = True
    level = ByteLevel(add_prefix_space=False, use_regex=False)
    # A byte-level entry spells each byte as one character; these are the characters of all bytes that occur in UTF-8.
    spelled = {}
    for code in [*range(0x800), 0x800, 0x2003, 0x2581, *range(0x1000, 0xD800, 0x400), *range(0xE000, 0x10000, 0x400), *range(0x10000, 0x110000, 0x4000)]:
        spelled.update(zip(level.pre_tokenize_str(chr(code))[0][0], chr(code).encode(), strict=True))
    first = lambda text: [(i, bytes(spelled[c] for c in whole.id_to_token(i))) for i in whole.encode(f" {text}", add_special_tokens=False).ids]
    second = lambda text: [(i, bytes([i - 3]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    expected = brute_force.aligned_tokens(rows, first, second)
    assert {row[0]: tuple(row[i] for i in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) for row in aligned.collect()} == expected
    assert expected[10][:2] == (0, 0)
    assert aligned.where(F.col("doc_id").isNull()).count() == 0

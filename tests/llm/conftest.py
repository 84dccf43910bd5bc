"""Small made-up documents with the cases that text operators must get right."""

from __future__ import annotations

import os
import random

import pytest

from clickrank.llm.queries import ranks_file

SCHEMA = "doc_id long, text string, lang string, SCORE double, mark string, token_ids string"


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages, long, short, empty and null texts, all made up for the tests."""
    dice = random.Random(3)
    word = lambda: "".join(dice.choice(["th", "er", "on", "É", "an", "ß", "re", "in", "o"]) for _ in range(dice.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, texts = prose(40), [None, "", " \n\t", "!?", "one", "Two words", "two WORDS", "a b c", "a" * 5000, "ab " * 900]
    texts += [prose(dice.randint(1, 120)) for _ in range(40)]
    texts += [f"{prose(30)} {passage} {prose(30)}" for _ in range(12)] + [passage.upper(), passage]
    long = prose(900)
    texts += [long] * 5 + [long.replace(" ", "  ", 1), long + " end", long.replace("on", "no", 1)] + ["", None, "one"]
    return texts


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """``doc_id, text`` in shuffled order."""
    found = [(i * 7 % 1000, text) for i, text in enumerate(made_up_texts())]
    random.Random(5).shuffle(found)
    return found


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents beside columns whose names clash with results."""
    return spark.createDataFrame([(i, text, "en", 0.5, "x", "y") for i, text in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def odd(spark, docs):
    """The documents with null ids, repeated rows and repeated ids added."""
    more = [(None, "no id", None, None, None, None)] * 2 + [(None, None, None, None, None, None), (3, "same id", "fr", 1.0, "", ""), (3, "same id", "fr", 1.0, "", ""),
                                                            (3, "other text under the same id", None, 2.0, "", "")]
    return docs.union(spark.createDataFrame(more, SCHEMA))


@pytest.fixture(scope="session")
def ranks_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return ranks_file()

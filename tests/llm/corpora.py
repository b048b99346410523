"""Small corpora for the tests; their texts are made up."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c\n" * 3, "äöü ß    x"]


def prose(seed: int, n: int, vocabulary: int = 2000) -> list[str]:
    """Words drawn at random, so that no long run of them repeats by chance."""
    drawn = random.Random(seed)
    return [f"w{drawn.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a documents table from texts, with more columns whose names could clash."""

    def make(texts, first_id=0):
        rows = [(first_id + i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make

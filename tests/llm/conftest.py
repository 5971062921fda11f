"""Helpers for tests of text preparation, on rows that the tests make up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_words string, key string, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Texts in a table that has columns with names the operators use themselves."""

    def make(texts, sources=("a", "b", None)):
        rows = [(i, text, sources[i % len(sources)], "x", "y", "z") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: copies, edited copies, shared passages, nulls, empty, blank and very long ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß漢Z.") for _ in range(rng.randint(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 150))) for _ in range(40)]
    passage = " ".join(word() for _ in range(60))
    long = " ".join(word() for _ in range(9000))
    edited = texts[0].split()
    edited[len(edited) // 2] = "changed"
    texts += texts[:8] + [" ".join(edited), passage, texts[3] + "\n" + passage + " end", passage + " " + texts[4]]
    return texts + [None, "", " \n\t ", "one", "one", "a b c", "A b\tC", "x " * 300, long, long[:9000], "y" * 3000, None]

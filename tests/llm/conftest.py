"""Small tables of documents for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, rows):
    """``rows`` of (doc_id, text, source) as a table with the columns of documents."""
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], DOCUMENTS)


def prose(seed: int, words: int) -> str:
    """Invented words in lines, the same for a seed."""
    rng = random.Random(seed)
    parts = ["ra", "mo", "ti", "lé", "ku", "san", "dor", "vi", "bel", "ña"]
    text = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(w + ("\n" if rng.random() < 0.05 else " ") for w in text)


@pytest.fixture()
def documents(spark):
    return lambda rows: make_documents(spark, rows)

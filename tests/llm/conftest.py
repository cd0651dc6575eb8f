"""Small corpora that the tests make up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, label string"


@pytest.fixture(scope="session")
def corpus(spark):
    """A function from a list of texts to a documents table with extra columns whose names operators use inside."""

    def make(texts, langs=None):
        rows = [(i, t, langs[i] if langs else None, f"host{i % 2}" if i % 5 else None, None, 7, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    """Invented words with line breaks."""
    rng = random.Random(seed)
    return "".join(f"w{rng.randrange(vocabulary)}" + ("\n" if rng.random() < 0.1 else " ") for _ in range(n))


ODD = [None, "", " \n\t ", "one", "Ünï çödé x", "a b c", "a b c", "\n\n", "<|endoftext|> 'S it's 12.5, K", "é" * 5000]

"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import numpy as np

from hoopspark.llm.runs import WaveletTree, find_runs, periodic_runs
from tests.llm.conftest import ODD, SCHEMA


def brute_force(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length, run = end - start + period, words[start : end + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def made_up_words(rng: np.random.Generator) -> list[int]:
    """Random words with repeated stretches among them."""
    words: list[int] = []
    for _ in range(rng.integers(0, 5)):
        part = rng.integers(0, rng.integers(2, 9), rng.integers(1, 20)).tolist()
        words += (part * 9)[: rng.integers(1, 9 * len(part) + 1)] if rng.random() < 0.7 else part
    return words


def test_runs_equal_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(150):
        texts = [made_up_words(rng) for _ in range(rng.integers(1, 6))]
        firsts = np.cumsum([0, *map(len, texts)])
        expected = [[i, *run] for i, words in enumerate(texts) for run in brute_force(words)]
        assert find_runs(np.array(sum(texts, []), np.uint64), firsts).tolist() == expected


def test_wavelet_tree_order_statistics():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 50, 300).astype(np.int32)
    tree, low = WaveletTree(values), rng.integers(0, 299, 100).astype(np.int32)
    high = (low + 1 + rng.integers(0, 300 - low)).astype(np.int32)
    bound = rng.integers(0, 50, 100).astype(np.int32)
    n = rng.integers(0, high - low).astype(np.int32)
    parts = [np.sort(values[lo:hi]) for lo, hi in zip(low, high)]
    assert tree.smaller(low, high, bound).tolist() == [int((part < b).sum()) for part, b in zip(parts, bound)]
    assert tree.nth(low, high, n).tolist() == [part[i] for part, i in zip(parts, n)]


def test_documents_lose_their_repeats(corpus):
    loop = "one two three " * 5
    texts = [*ODD, f"start {loop}end", "a " * 5, "a " * 6, "x y " * 30_000, f"{'b ' * 7}{'c d ' * 6}"]
    docs = corpus(texts)
    found = {r.doc_id: r for r in periodic_runs(docs.union(docs.where("doc_id = 12"))).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words) if len(words) < 1000 else [(0, 60_000, 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in found[i].runs] == runs
        assert found[i].text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0

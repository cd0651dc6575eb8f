"""Near duplicates, repeated passages and line rules against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hoopspark.llm import lines, passages, simhash
from tests.llm.conftest import ODD, prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def edited(text: str, every: int) -> str:
    return " ".join("edit" if i % every == 7 else w for i, w in enumerate(text.split()))


@pytest.fixture(scope="module")
def texts():
    long = [prose(i, 400) for i in range(12)]
    shared = prose(99, 80)
    return [
        *ODD, *long, *long[:3], *(edited(t, 150) for t in long[:4]), long[5] + shared, shared + long[6], shared, long[7] * 2,
        "word " * 300, prose(50, 20_000),
    ]


def test_fingerprints_and_components(corpus, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(corpus(texts)).collect()}
    prints = []
    for text in texts:
        words = [w.encode() for w in WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        runs = [words[i : i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == component


@pytest.mark.parametrize("bucket_size", [4096, 3])
def test_crowded_buckets_lose_no_link(spark, monkeypatch, bucket_size):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket_size)
    rng = np.random.default_rng(5)
    centers = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centers for a, b in rng.integers(0, 64, (25, 2))}
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "fp long"), 4, 7)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    label = {p: p for p in signed}
    for _ in range(10):
        label = {p: min(label[q] for q in signed if ((p ^ q) & (1 << 64) - 1).bit_count() <= 4) for p in signed}
    assert {p: roots.get(p, p) for p in signed} == label


def test_repeated_passages(corpus, texts):
    changed = {r.doc_id: r for r in passages.repeated_passages(corpus(texts)).collect()}
    first: dict[tuple, int] = {}
    for doc, text in enumerate(texts):
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), doc) < doc:
                gone[at : at + 50] = [True] * 50
        assert (changed[doc].n_removed if doc in changed else 0) == sum(gone)
        if any(gone):
            assert changed[doc].text.split() == [w for w, g in zip(words, gone) if not g]


def test_word_digests(corpus):
    found = {r.doc_id: r for r in passages.word_digests(corpus(ODD)).collect()}
    for doc, text in enumerate(ODD):
        words = WORDS.findall(text or "")
        assert (found[doc].n_words, found[doc].sha256) == (len(words), hashlib.sha256(" ".join(words).encode()).hexdigest())


def test_line_measures(corpus, texts):
    found = {r.doc_id: r for r in lines.line_quality(corpus(texts)).collect()}
    for doc, text in enumerate(texts):
        words = WORDS.findall(text or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        covered = {at + i for at, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for i in range(3)}
        with_word = [line for line in (text or "").split("\n") if WORDS.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(with_word) - len(set(with_word)), len(covered))
        assert tuple(found[doc])[1:6] == expected
        assert found[doc].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_boilerplate_lines_go_from_all_but_the_first_document(corpus):
    texts = [f"Accept all 12 cookies now please\n{prose(i, 100)}" for i in range(60)] + ["Accept all 12 cookies now please\n" * 2 + "x " * 49]
    docs = corpus(texts)
    left = {r.doc_id: r for r in lines.apply_line_quality(docs).collect()}
    assert set(left) == set(range(60))
    assert sum("cookies" in r.text for r in left.values()) == 3  # once on each host
    assert left[30].text == texts[30].split("\n", 1)[1] and left[30].label == "x"


def test_boilerplate_of_a_repeated_row_counts_once(corpus):
    notice = "accept all cookies now please " * 8
    docs = corpus([f"{notice}\n{prose(i, 60)}" for i in range(60)])
    again = docs.where("doc_id = 30")
    found = lines.line_quality(docs.union(again).union(again)).where("doc_id = 30").collect()
    assert [(r.n_words, r.n_boilerplate, r.boilerplate, r.kept) for r in found] == [(100, 40, [0], True)] * 3


def test_boilerplate_of_a_large_host(corpus):
    docs = corpus([("Subscribe to our letter\n" if i < 60 else "") + "page " + "".join(chr(97 + int(d)) for d in str(i)) for i in range(14_000)])
    found = lines.line_quality(docs, host="label").where("n_boilerplate > 0").collect()
    assert {r.doc_id for r in found} == set(range(1, 60)) and {r.n_boilerplate for r in found} == {4}


def test_repeated_rows_and_rows_without_id(corpus):
    texts = [prose(i, 200) for i in range(5)]
    docs = corpus([*texts, texts[0], texts[3]])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 3, F.col("doc_id"))).union(docs.where("doc_id < 3"))
    assert lines.apply_line_quality(docs).count() == 10
    for kept in (simhash.drop_near_duplicates(docs), simhash.drop_near_duplicates(lines.apply_line_quality(docs))):
        rows = kept.collect()
        assert sorted(r.text for r in rows) == sorted(texts)
        assert {r.doc_id for r in rows if r.text in texts[:3]} == {0, 1, 2} and len({r.doc_id for r in rows}) == 5


def test_empty_tables(corpus):
    empty = corpus([])
    assert simhash.near_duplicates(empty).isEmpty()
    assert passages.repeated_passages(empty).isEmpty()
    assert lines.line_quality(empty).isEmpty()
    assert passages.drop_repeated_passages(empty).columns == empty.columns


def test_stages_keep_columns_of_any_name(corpus, texts):
    names = ["boilerplate", "n_removed", "kept", "_left", "_lines", "a.b"]
    docs = corpus(texts).withColumns({name: F.lit(name) for name in names})
    for stage in (lines.apply_line_quality, simhash.drop_near_duplicates, passages.drop_repeated_passages):
        rows = stage(docs)
        assert rows.columns == docs.columns
        assert rows.select([F.col(f"`{name}`") for name in names]).distinct().collect() == [tuple(names)]

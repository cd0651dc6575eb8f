"""Merkle proofs against trees built in a loop."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hoopspark.llm import merkle
from tests.llm.conftest import ODD, SCHEMA


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[at : at + fanout]) for at in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_lead_to_the_root(corpus, fanout):
    texts = [*ODD, *map(str, range(27))]
    docs = corpus(texts, [("en", "de", None, "en")[i % 4] if i else "fr" for i in range(len(texts))])
    docs = docs.union(docs.where("doc_id = 3")).withColumn("path", F.lit("replaced"))
    leaves = docs.withColumn("leaf", merkle.row_digest("doc_id", "text", "n_chars"))
    rows = merkle.with_proofs(leaves, "lang", "doc_id", fanout).withColumns({
        "folded": merkle.folded("leaf"), "other": merkle.folded("text"), "proof": merkle.proof_digest()
    }).collect()
    assert len(rows) == len(texts) + 1

    def leaf(i: int) -> str:
        fields = (str(i), texts[i], None)
        return digest(*("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))

    by_lang: dict[str | None, list[int]] = {}
    for row in sorted(rows, key=lambda row: row.doc_id):
        by_lang.setdefault(row.lang, []).append(row.doc_id)
    subroots = {lang: tree([leaf(i) for i in ids], fanout) for lang, ids in by_lang.items()}
    root = tree([subroots[lang] for lang in (None, "de", "en", "fr")], fanout)
    for row in rows:
        assert (row.leaf, row.subroot, row.root, row.folded) == (leaf(row.doc_id), subroots[row.lang], root, root)
        assert row.other != root and row.row == 7
        assert row.proof == digest(*(level.before + level.after for level in row.path))


def test_tiny_tables(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("x"))
    assert merkle.with_proofs(empty, "lang", "doc_id").count() == 0
    one = merkle.with_proofs(spark.createDataFrame([(None, None, "x")], "doc_id long, lang string, leaf string"), "lang", "doc_id").first()
    assert (one.subroot, one.root, one.path) == ("x", "x", [])

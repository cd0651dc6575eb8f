"""Token-id files give back what the tokenizer makes of every text."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hoopspark.llm import rans, token_files
from hoopspark.llm.jobs import tokenizer_file
from hoopspark.llm.wordids import WordIds
from tests.llm.conftest import ODD, SCHEMA, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# Texts made up to meet the tokenizer's special cases.
TRICKY = ["<|endoftext|>", "<|EndOfText|>.", "a|b | c||", "x\x0by\x0cz q r\x1cz \x85 a", "É. é. ß! ΣΑΣ ΑΣ. 3. ²,", "'s. 'll, a's", " . ,, !!..", "é. ́. ﷺ, K."]


@pytest.mark.parametrize("n", [1, 127, 128, 129, 70_000, 131_073, 400_000])
def test_coder_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 40_000).astype(np.uint32)
    assert np.array_equal(rans.decode(rans.encode(ids)), ids)
    assert np.array_equal(rans.decode(rans.encode(ids * 0)), ids * 0)


def test_damaged_block_is_an_error():
    group = rans.encode(np.arange(5000, dtype=np.uint32))
    words = bytearray(group["blocks"][0]["words"])
    words[100] ^= 1
    group["blocks"][0]["words"] = bytes(words)
    with pytest.raises(rans.Damaged):
        rans.decode(group)


def test_words_have_the_ids_of_the_tokenizer(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    whole, by_word = Tokenizer.from_str(definition), WordIds(definition)
    monkeypatch.setattr("hoopspark.llm.wordids.REMEMBERED_WORDS", 50)
    for texts in (TRICKY, ODD, [prose(1, 500), None]):
        ids, counts = by_word.encode(pa.array(texts, pa.string()))
        expected = [whole.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])


def test_files_hold_all_documents_in_order(spark, corpus, tmp_path):
    texts = [*ODD, *TRICKY, prose(2, 30_000), *(prose(i, 50) for i in range(40))]
    docs = corpus(texts)
    docs = docs.union(docs.where("doc_id = 1").selectExpr("null", *docs.columns[1:]))
    path = str(tmp_path / "ids")
    token_files.write_token_ids(docs.repartition(5), path, tokenizer_file(), end_id=1)
    found = sorted(token_files.read_token_ids(spark, path).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == [None, *range(len(texts))]
    tokenizer, at = Tokenizer.from_file(tokenizer_file()), 0
    for row, text in zip(found, ["", *texts]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)


def test_empty_table(spark, tmp_path):
    token_files.write_token_ids(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), tokenizer_file())
    assert token_files.read_token_ids(spark, str(tmp_path / "none")).count() == 0

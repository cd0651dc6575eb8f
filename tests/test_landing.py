"""Landed files in text formats, paths with a scheme, views after a reload, and names in any script."""

from __future__ import annotations

import os

import pytest

from hoopspark.functions.exprs import fold, fold_text
from hoopspark.operators import quality
from hoopspark.sources.paths import children, exists
from hoopspark.sources.schemas import SCHEMAS


def test_paths_with_and_without_a_scheme(tmp_path):
    (tmp_path / "b").mkdir()
    (tmp_path / "a").mkdir()
    assert children(f"file://{tmp_path}") == children(str(tmp_path)) == ["a", "b"]
    assert exists(f"file://{tmp_path}/a") and not exists(os.path.join(tmp_path, "c"))
    assert children(str(tmp_path / "c")) == []


def test_audit_without_any_table(spark):
    found = {r["rule"]: r["violations"] for r in quality.warehouse_audit({name: None for name in SCHEMAS}).collect()}
    assert found.pop("missing_table") == len(SCHEMAS) and not any(found.values())


def test_folding_is_the_same_for_columns_and_arguments(spark):
    names = ["Dončić", "Dončić", "ガード", "ガード", "한글", "한글", "Øre", "ß", None]
    found = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(fold("n")).collect()]
    assert found == [n if n is None else fold_text(n) for n in names]
    assert found[0] == found[1] == "doncic" and found[2] == found[3] and found[4] == found[5]

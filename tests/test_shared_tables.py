"""Stored tables that model jobs share are built once for each state of the input."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from hoopspark.operators import features
from hoopspark.plans import models
from hoopspark.sources.schemas import SCHEMAS
from hoopspark.sources.tables import read_table


@pytest.fixture
def builds(monkeypatch):
    """The calls of the feature pipeline."""
    calls, build = [], features.game_features
    monkeypatch.setattr(features, "game_features", lambda *args, **kwargs: calls.append(1) or build(*args, **kwargs))
    return calls


def test_second_job_reads_the_stored_features(spark, sf0001, tmp_path, builds):
    data = str(tmp_path / "data")
    others = lambda _, names: [n for n in names if n.removesuffix(".parquet") not in SCHEMAS]
    shutil.copytree(sf0001, data, ignore=others, copy_function=shutil.copyfile)
    first = {row["model"]: row["auc"] for row in models.roc_auc(spark, data).collect()}
    assert len(builds) == 1
    games = models.cv_folds(spark, data).count()
    assert {row["model"]: row["auc"] for row in models.roc_auc(spark, data).collect()} == first
    assert len(builds) == 1

    shorter = read_table(spark, sf0001, "game_logs").where("SEASON <> '2013-14'").toArrow()
    pq.write_table(shorter, f"{data}/game_logs.parquet")
    assert models.cv_folds(spark, data).count() < games
    assert len(builds) == 2

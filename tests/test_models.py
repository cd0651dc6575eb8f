"""Win models: the logistic optimum against NumPy, k-NN against brute force,
persistence round trip and split validation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopspark.operators import evaluation
from hoopspark.operators.features import FEATURES


def _synthetic(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURES)))
    x[:, 6] = 2.0
    logit = 0.8 * x[:, 0] - 0.5 * x[:, 1] + 0.3
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(int)
    seasons = ["1998-99" if i % 4 else "1999-00" for i in range(n)]
    rows = [(f"{i:06d}", s, int(l), *map(float, r)) for i, (s, l, r) in enumerate(zip(seasons, y, x))]
    schema = "game_id string, season string, home_win int, " + ", ".join(f"{f} double" for f in FEATURES)
    imputed = spark.createDataFrame(rows, schema).withColumn("home_roster_carryover", F.lit(0.5)).withColumn(
        "away_roster_carryover", F.lit(0.5)
    ).withColumn("game_date", F.lit(None).cast("date"))
    return imputed, x, y, np.array(seasons)


def _newton(xs, y, c=1.0):
    n, d = xs.shape
    a = np.hstack([xs, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1) / c
    reg[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (p - y) + reg @ w
        h = a.T @ (a * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(h, g)
    return w


def test_split_refuses_unusable_splits(spark):
    imputed, *_ = _synthetic(spark, n=40)
    with pytest.raises(ValueError):
        evaluation.holdout_split(imputed, "2030-31")
    with pytest.raises(ValueError):
        evaluation.holdout_split(imputed.filter("season = '1998-99'"))
    one_class = imputed.withColumn("home_win", F.when(F.col("season") == "1999-00", F.lit(1)).otherwise(F.col("home_win")))
    with pytest.raises(ValueError):
        evaluation.holdout_split(one_class, "1999-00")


def test_past_only_split_and_train_only_imputation(spark):
    from hoopspark.operators.features import impute_carryover
    rows = [("a", "1997-98", 1, None), ("b", "1998-99", 0, 0.2), ("c", "1999-00", 1, 0.4), ("d", "1998-99", 1, 1.0),
            ("e", "1999-00", 0, None)]
    df = spark.createDataFrame(rows, "game_id string, season string, home_win int, home_roster_carryover double")
    df = df.withColumn("away_roster_carryover", F.col("home_roster_carryover"))
    split = evaluation.holdout_split(df, "1998-99", past_only=True)
    got = {r["game_id"]: r["split"] for r in split.collect()}
    assert got == {"a": "train", "b": "test", "d": "test"}
    with pytest.raises(ValueError):
        evaluation.holdout_split(df, "1997-98", past_only=True)
    full = {r["game_id"]: r["home_roster_carryover"] for r in impute_carryover(df).collect()}
    assert abs(full["a"] - (0.2 + 0.4 + 1.0) / 3) < 1e-15
    train_rows = split.filter("split = 'train'").union(
        spark.createDataFrame([("c", "1999-00", "train", 1)], split.schema))
    only = {r["game_id"]: r["home_roster_carryover"] for r in impute_carryover(df, train_rows).collect()}
    assert only["a"] == 0.4 and only["e"] == 0.4 and only["b"] == 0.2

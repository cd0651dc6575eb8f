"""Score evaluation: hand cases and brute-force cross-checks."""

from __future__ import annotations

import numpy as np

from hoopspark.operators import evaluation


def _scores(spark, rows):
    return spark.createDataFrame(rows, "model string, game_id string, label int, p double")


HAND = [("m", "a", 0, 0.1), ("m", "b", 0, 0.5), ("m", "c", 1, 0.5), ("m", "d", 1, 0.9)]


def test_accuracy_log_loss_and_auc_hand_case(spark):
    s = _scores(spark, HAND)
    m = evaluation.model_metrics(s).collect()[0]
    assert m["accuracy"] == 0.75 and round(m["log_loss"], 4) == 0.3993 and m["n"] == 4
    assert evaluation.roc_auc(s).collect()[0]["auc"] == 0.875


def test_auc_is_null_for_one_class(spark):
    s = _scores(spark, [("m", "a", 1, 0.3), ("m", "b", 1, 0.6)])
    assert evaluation.roc_auc(s).collect()[0]["auc"] is None


def test_rank_metrics_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for model in ("x", "y"):
        for i in range(400):
            p = float(np.round(rng.uniform(), 2))
            rows.append((model, f"{i}", int(rng.uniform() < p), p))
    s = _scores(spark, rows)
    aucs = {r["model"]: r["auc"] for r in evaluation.roc_auc(s).collect()}
    curve = {(r["model"], r["threshold"]): (r["fpr"], r["tpr"]) for r in evaluation.roc_curve(s).collect()}
    for model in ("x", "y"):
        pos = [p for m, _, l, p in rows if m == model and l == 1]
        neg = [p for m, _, l, p in rows if m == model and l == 0]
        wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
        assert abs(aucs[model] - wins / (len(pos) * len(neg))) < 1e-12
        for t in set(pos + neg):
            fpr = sum(b >= t for b in neg) / len(neg)
            tpr = sum(a >= t for a in pos) / len(pos)
            assert curve[(model, t)] == (fpr, tpr)


def test_calibration_bins_follow_interpolated_percentiles(spark):
    rng = np.random.default_rng(5)
    ps = np.round(rng.uniform(size=203), 3)
    labels = (rng.uniform(size=203) < ps).astype(int)
    rows = [("m", str(i), int(l), float(p)) for i, (l, p) in enumerate(zip(labels, ps))]
    got = {r["bin"]: r for r in evaluation.calibration(_scores(spark, rows)).collect()}
    edges = np.percentile(ps, np.arange(0, 101, 12.5), method="linear")
    bins = 1 + np.array([(edges[1:8] < p).sum() for p in ps])
    for b in np.unique(bins):
        sel = bins == b
        assert got[int(b)]["n"] == sel.sum()
        assert abs(got[int(b)]["mean_p"] - ps[sel].mean()) < 1e-12
        assert abs(got[int(b)]["observed"] - labels[sel].mean()) < 1e-12
    approx = evaluation.calibration_approx(_scores(spark, rows)).collect()
    assert sum(r["n"] for r in approx) == 203


def test_better_record_baseline_on_equal_records(spark):
    split = spark.createDataFrame([("g1", "s2", "test", 1), ("g0", "s1", "train", 1)],
                                  "game_id string, season string, split string, home_win int")
    feats = spark.createDataFrame([("g1", 0.5, 0.5), ("g0", 0.6, 0.4)],
                                  "game_id string, home_season_win_pct double, away_season_win_pct double")
    got = {r["model"]: r["p"] for r in evaluation.baseline_scores(split, feats).collect()}
    assert got == {"constant": 0.5, "train_home_rate": 1.0, "better_record": 0.36}


def test_cv_folds_match_stratified_unshuffled_assignment(spark):
    import datetime as dt
    rng = np.random.default_rng(11)
    n = 137
    labels = (rng.uniform(size=n) < 0.55).astype(int)
    dates = [dt.date(2000, 1, 1) + dt.timedelta(days=int(d)) for d in rng.integers(0, 40, size=n)]
    ids = [f"{i:05d}" for i in range(n)]
    split = spark.createDataFrame([(g, "s", "train", int(l)) for g, l in zip(ids, labels)],
                                  "game_id string, season string, split string, home_win int")
    feats = spark.createDataFrame(list(zip(ids, dates)), "game_id string, game_date date")
    got = {r["game_id"]: r["fold"] for r in evaluation.cv_folds(split, feats).collect()}
    order = sorted(range(n), key=lambda i: (dates[i], ids[i]))
    sorted_labels = sorted(labels)
    exp = {}
    for c in (0, 1):
        sizes = [sum(1 for j, l in enumerate(sorted_labels) if l == c and j % 5 == i) for i in range(5)]
        rows_c = [i for i in order if labels[i] == c]
        pos = 0
        for f, sz in enumerate(sizes):
            for i in rows_c[pos:pos + sz]:
                exp[ids[i]] = f
            pos += sz
    assert got == exp


def test_approximate_percentiles_meet_the_rank_bound(spark, sf001):
    from hoopspark.plans.core import player_season
    from hoopspark.operators import reports
    ps = player_season(spark, sf001)
    got = reports.player_stat_percentiles(ps).collect()
    pdf = ps.filter("gp >= 40").toPandas()
    assert got
    by = {}
    for r in got:
        vals = np.sort(pdf[pdf["season"] == r["season"]][r["stat"]].dropna().to_numpy())
        n = len(vals)
        assert r["n"] == n
        ranks = np.nonzero(vals == r["value"])[0] + 1
        assert len(ranks) > 0
        target = r["percentile"] * n / 100
        assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1
        by.setdefault((r["season"], r["stat"]), []).append((r["percentile"], r["value"]))
    for lst in by.values():
        values = [v for _, v in sorted(lst)]
        assert values == sorted(values)

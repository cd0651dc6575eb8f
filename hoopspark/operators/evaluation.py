"""Holdout split, baselines and score evaluation for win-probability models.

Scores are long-form ``(model, game_id, label, p)`` DataFrames, so every
metric serves any number of models at once.  Rank-based metrics (AUC, ROC,
exact percentiles) need running counts over sorted scores.  A window
partitioned only by model would put all of a model's scores in one task, so
running counts are built in two levels: distinct scores are aggregated with
their class counts, grouped into value-range buckets, bucket totals get
prefix sums over at most ``BUCKETS`` rows per model, and a window within one
bucket finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopspark.functions import safe_div

BUCKETS = 1024
CLIP = 1e-6
CALIBRATION_BINS = 8
FOLDS = 5


def holdout_split(imputed: DataFrame, test_season: str | None = None, past_only: bool = False) -> DataFrame:
    """Split labelled games into one held-out test season and training seasons.

    The default test season is the greatest one, and every other season
    trains, later ones included.  With ``past_only`` only seasons before the
    test season train and later ones are left out, so a model never learns
    from the future.  Raises ``ValueError`` for fewer than 2 seasons, an
    unknown test season, a test season whose labels are all equal, or (with
    ``past_only``) no earlier season; the check reads one row per season.
    """
    labelled = imputed.filter(F.col("home_win").isNotNull())
    per_season = labelled.groupBy("season").agg(
        F.count(F.lit(1)).alias("n"), F.min("home_win").alias("lo"), F.max("home_win").alias("hi")
    ).collect()
    stats = {r["season"]: r for r in per_season}
    if len(stats) < 2:
        raise ValueError("need at least 2 seasons with labelled games")
    test = test_season if test_season is not None else max(stats)
    if test not in stats:
        raise ValueError(f"test season {test!r} has no labelled games")
    if stats[test]["lo"] == stats[test]["hi"]:
        raise ValueError(f"test season {test!r} has only one class")
    if past_only and not any(s < test for s in stats):
        raise ValueError(f"no season before {test!r} to train on")
    if past_only:
        labelled = labelled.filter(F.col("season") <= F.lit(test))
    split = F.when(F.col("season") == F.lit(test), F.lit("test")).otherwise(F.lit("train"))
    return labelled.select("game_id", "season", split.alias("split"), "home_win")


def split_summary(split: DataFrame) -> DataFrame:
    """Games, home win rate and sorted seasons of each split."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("home_win").alias("home_win_rate"),
        F.sort_array(F.collect_set("season")).alias("seasons"),
    )


def baseline_scores(split: DataFrame, imputed: DataFrame) -> DataFrame:
    """Coin flip, training home-win rate and better-record pick for every test game."""
    rate = split.filter(F.col("split") == "train").agg(F.avg("home_win")).scalar()
    test = split.filter(F.col("split") == "test").select("game_id", F.col("home_win").alias("label"))
    test = test.join(imputed.select("game_id", "home_season_win_pct", "away_season_win_pct"), "game_id")
    better = F.when(F.col("home_season_win_pct") > F.col("away_season_win_pct"), F.lit(0.64)).otherwise(F.lit(0.36))
    parts = [
        test.select(F.lit("constant").alias("model"), "game_id", "label", F.lit(0.5).alias("p")),
        test.select(F.lit("train_home_rate").alias("model"), "game_id", "label", rate.cast("double").alias("p")),
        test.select(F.lit("better_record").alias("model"), "game_id", "label", better.alias("p")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def model_metrics(scores: DataFrame, clip: float = CLIP) -> DataFrame:
    """Rows, accuracy at 0.5 and mean log loss (probabilities clipped) per model."""
    p = F.least(F.greatest(F.col("p"), F.lit(clip)), F.lit(1.0 - clip))
    q = F.when(F.col("label") == 1, p).otherwise(F.lit(1.0) - p)
    hit = ((F.col("p") >= 0.5) == (F.col("label") == 1)).cast("double")
    return scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"), F.avg(-F.log(q)).alias("log_loss")
    )


def score_ranks(scores: DataFrame, value: str = "p", group: str = "model", buckets: int = BUCKETS) -> DataFrame:
    """Distinct scores per group with class counts and counts strictly below.

    Output: ``group``, ``value``, ``cnt``, ``pos``, ``neg`` and the running
    totals of all three over strictly smaller values (``cnt_lt``, ``pos_lt``,
    ``neg_lt``).
    """
    d = scores.groupBy(group, value).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )
    lo_hi = d.groupBy(group).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
    d = d.join(lo_hi, group).withColumn(
        "_b",
        F.when(width > 0, F.least(F.floor((F.col(value) - F.col("_lo")) / width), F.lit(buckets - 1))).otherwise(F.lit(0)),
    ).drop("_lo", "_hi")
    per_b = d.groupBy(group, "_b").agg(F.sum("cnt").alias("_bc"), F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before_b = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.select(
        group, "_b",
        F.coalesce(F.sum("_bc").over(before_b), F.lit(0)).alias("_oc"),
        F.coalesce(F.sum("_bp").over(before_b), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before_b), F.lit(0)).alias("_on"),
    )
    within = Window.partitionBy(group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    d = d.select(
        group, value, "cnt", "pos", "neg", "_b",
        F.coalesce(F.sum("cnt").over(within), F.lit(0)).alias("_ic"),
        F.coalesce(F.sum("pos").over(within), F.lit(0)).alias("_ip"),
        F.coalesce(F.sum("neg").over(within), F.lit(0)).alias("_in"),
    )
    j = d.join(per_b, [group, "_b"])
    return j.select(
        group, value, "cnt", "pos", "neg",
        (F.col("_oc") + F.col("_ic")).alias("cnt_lt"),
        (F.col("_op") + F.col("_ip")).alias("pos_lt"),
        (F.col("_on") + F.col("_in")).alias("neg_lt"),
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Exact area under the ROC curve per model; tied scores count one half.

    NULL when a model's scores lack either class.
    """
    r = score_ranks(scores)
    wins = F.col("pos") * (F.col("neg_lt") + F.lit(0.5) * F.col("neg"))
    agg = r.groupBy("model").agg(F.sum(wins).alias("_w"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return agg.select("model", safe_div(F.col("_w"), F.col("_p") * F.col("_n")).alias("auc"))


def roc_curve(scores: DataFrame) -> DataFrame:
    """False and true positive rates at every distinct score threshold per model."""
    r = score_ranks(scores)
    tot = r.groupBy("model").agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    j = r.join(tot, "model")
    return j.select(
        "model",
        F.col("p").alias("threshold"),
        safe_div(F.col("_N") - F.col("neg_lt"), F.col("_N")).alias("fpr"),
        safe_div(F.col("_P") - F.col("pos_lt"), F.col("_P")).alias("tpr"),
    )


def exact_quantiles(scores: DataFrame, fractions: list[float]) -> DataFrame:
    """Linearly interpolated quantiles of ``p`` per model.

    For fraction q the position is ``q (n - 1)`` (0-based) in sorted order.
    Returns one row per model with ``edges``, an array in fraction order.
    """
    r = score_ranks(scores)
    n = r.groupBy("model").agg(F.sum("cnt").alias("_n"))
    fr = F.array(*[F.lit(float(q)) for q in fractions])
    pos = n.select(
        "model", F.posexplode(fr).alias("_j", "_q"), "_n"
    ).select("model", "_j", (F.col("_q") * (F.col("_n") - 1)).alias("_pos"))
    pos = pos.select(
        "model", "_j", (F.col("_pos") - F.floor("_pos")).alias("_frac"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.floor("_pos").alias("at")),
            F.struct(F.lit(1).alias("side"), (F.floor("_pos") + 1).alias("at")),
        )).alias("_s"),
    ).select("model", "_j", "_frac", "_s.side", "_s.at")
    r = r.select(F.col("model").alias("_rm"), "p", "cnt", "cnt_lt")
    hit = r.join(
        F.broadcast(pos),
        (F.col("_rm") == F.col("model")) & (F.col("at") >= F.col("cnt_lt")) & (F.col("at") < F.col("cnt_lt") + F.col("cnt")),
    )
    vals = hit.groupBy("model", "_j").agg(
        F.max("_frac").alias("_frac"),
        F.max(F.when(F.col("side") == 0, F.col("p"))).alias("_lo"),
        F.max(F.when(F.col("side") == 1, F.col("p"))).alias("_hi"),
    )
    edge = F.when(F.col("_hi").isNull(), F.col("_lo")).otherwise(F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
    return vals.groupBy("model").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_j", edge.alias("e")))), lambda s: s["e"]).alias("edges")
    )


def _binned(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """``bin`` = 1 + number of inner edges strictly below p."""
    j = scores.join(F.broadcast(edges), "model")
    inner = F.slice(F.col("edges"), 2, F.size("edges") - 2)
    return j.withColumn("bin", (F.lit(1) + F.size(F.filter(inner, lambda e: e < F.col("p")))).cast("long"))


def calibration(scores: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Mean prediction and observed home-win rate in quantile bins per model.

    Edges are exact interpolated percentiles; a score equal to an edge goes
    to the lower bin; empty bins are not listed.
    """
    edges = exact_quantiles(scores, [i / bins for i in range(bins + 1)])
    b = _binned(scores, edges)
    return b.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg("label").alias("observed")
    )


def calibration_approx(scores: DataFrame, bins: int = CALIBRATION_BINS, accuracy: int = 10000) -> DataFrame:
    """Calibration bins with inner edges from ``percentile_approx``.

    The sketch merges map-side, so any number of scores works; rows are then
    binned exactly by the reported edges, so counts and means are exact for
    those edges.
    """
    inner = [i / bins for i in range(1, bins)]
    edges = scores.groupBy("model").agg(
        F.min("p").alias("_min"), F.max("p").alias("_max"),
        F.percentile_approx("p", inner, accuracy).alias("_inner"),
    )
    edges = edges.select(
        "model", F.concat(F.array(F.col("_min")), F.array_sort("_inner"), F.array(F.col("_max"))).alias("edges")
    )
    b = _binned(scores, edges)
    agg = b.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg("label").alias("observed"),
        F.first("edges").alias("_edges"),
    )
    return agg.select(
        "model", "bin",
        F.element_at("_edges", F.col("bin").cast("int")).alias("edge_lo"),
        F.element_at("_edges", F.col("bin").cast("int") + 1).alias("edge_hi"),
        "n", "mean_p", "observed",
    )


def cv_folds(split: DataFrame, imputed: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Stratified, unshuffled folds of the training games in date order.

    Labels sorted ascending fill positions 0..n-1; class c gets, for fold i,
    as many rows as positions j with ``j mod folds = i`` it holds, and its
    rows in (game_date, game_id) order fill fold 0 first.  A row's place in
    its class comes from day counts (prefix sums over at most one row per
    day) plus its place within the day.
    """
    train = split.filter(F.col("split") == "train").select("game_id", "home_win").join(
        imputed.select("game_id", "game_date"), "game_id"
    )
    days = train.groupBy("home_win", "game_date").agg(F.count(F.lit(1)).alias("_dn"))
    before = Window.partitionBy("home_win").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("home_win", "game_date", F.coalesce(F.sum("_dn").over(before), F.lit(0)).alias("_off"))
    in_day = Window.partitionBy("home_win", "game_date").orderBy("game_id")
    ranked = train.withColumn("_r", F.row_number().over(in_day) - 1).join(days, ["home_win", "game_date"])
    ranked = ranked.withColumn("_rank", F.col("_off") + F.col("_r"))

    sizes = train.agg(F.struct(F.count_if(F.col("home_win") == 0).alias("n0"), F.count(F.lit(1)).alias("n"))).scalar()

    def upto(x, i):
        return F.greatest(F.ceil((x - F.lit(i)) / F.lit(float(folds))), F.lit(0))

    n0, n = sizes.getField("n0"), sizes.getField("n")
    lo = F.when(F.col("home_win") == 0, F.lit(0)).otherwise(n0)
    hi = F.when(F.col("home_win") == 0, n0).otherwise(n)
    fold_sizes = [upto(hi, i) - upto(lo, i) for i in range(folds)]
    cum = []
    acc = None
    for s in fold_sizes:
        acc = s if acc is None else acc + s
        cum.append(acc)
    fold = F.lit(0)
    for c in cum:
        fold = fold + F.when(F.col("_rank") >= c, F.lit(1)).otherwise(F.lit(0))
    return ranked.select("game_id", "home_win", fold.cast("long").alias("fold"))

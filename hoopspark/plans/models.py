"""Jobs for the holdout split, baselines, evaluation, models and matchups.

Model jobs fit iteratively over the per-game feature table. They read it from a
stored table that all of them share, so a lost executor's share is read again
instead of recomputing windows and joins.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopspark.operators import evaluation, matchups, models, outlook, tuning
from hoopspark.plans.core import (
    FEATURE_INPUTS,
    current_form,
    game_features_imputed,
    roster_carryover,
    shared_game_features,
    team_form,
    team_game,
    team_season,
)
from hoopspark.plans.warehouse import build_views
from hoopspark.session import work_dir
from hoopspark.sources.paths import children
from hoopspark.sources.shared import shared_table
from hoopspark.sources.tables import read_table
from hoopspark.sources.warehouse import load_warehouse


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The default holdout split and the feature table it was made from."""
    imputed = game_features_imputed(spark, data_dir)
    return evaluation.holdout_split(imputed), imputed


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training seasons and the latest season held out."""
    return _split(spark, data_dir)[0]


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and home win rate of each split."""
    return evaluation.split_summary(holdout_split(spark, data_dir))


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified date-ordered folds of the training games."""
    split, imputed = _split(spark, data_dir)
    return evaluation.cv_folds(split, imputed)


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three baselines' scores on the held-out games."""
    split, imputed = _split(spark, data_dir)
    return evaluation.baseline_scores(split, imputed)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline scores as a stored table: rank metrics read them several times."""
    return shared_table(spark, data_dir, "baseline_scores", FEATURE_INPUTS, lambda: baseline_scores(spark, data_dir))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and log loss of the baselines."""
    return evaluation.model_metrics(_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the baselines."""
    return evaluation.roc_auc(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the baselines."""
    return evaluation.roc_curve(_scores(spark, data_dir))


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantile calibration bins of the baselines."""
    return evaluation.calibration(_scores(spark, data_dir))


def calibration_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate-edge calibration bins of the baselines."""
    return evaluation.calibration_approx(_scores(spark, data_dir))


def model_dir_for(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the versions of the win model trained on ``data_dir``.

    ``spark.hoopspark.modelDir`` names the folder for all models. It must outlive the
    session; without that setting it is in the session's warehouse.
    """
    key = hashlib.sha1(data_dir.removeprefix("file://").rstrip("/").encode("utf-8")).hexdigest()[:16]
    root = spark.conf.get("spark.hoopspark.modelDir", None) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "win-models")
    return os.path.join(root, key)


def win_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, select and save the win model as a new version; one summary row.

    Each training writes a fresh version folder named by its UTC time, so
    earlier versions are never overwritten.
    """
    split, imputed = _split(spark, data_dir)
    version = f"v={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    record, _ = models.train_win_model(split, imputed, os.path.join(model_dir_for(spark, data_dir), version))
    return models.training_summary(spark, record)


def game_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, republish the views and forecast every game without a result.

    Uses the newest saved win model and trains one only if there is none.
    """
    stored = work_dir(spark, "warehouse")
    load_warehouse(spark, data_dir, stored)
    build_views(spark, stored)
    games = shared_game_features(spark, stored)
    try:
        model, record = saved_win_model(spark, data_dir)
    except NoSavedModel:
        win_model_training(spark, data_dir)
        model, record = saved_win_model(spark, data_dir)
    return matchups.forecast_open_games(games, model, record)


class NoSavedModel(RuntimeError):
    """Scoring was asked for before any training."""


def saved_win_model(spark: SparkSession, data_dir: str):
    """The newest model saved by ``win_model_training`` for this data; an error if there is none."""
    base = model_dir_for(spark, data_dir)
    for name in reversed([n for n in children(base) if n.startswith("v=")]):
        loaded = models.load_model(spark, os.path.join(base, name))
        if loaded is not None:
            return loaded
    raise NoSavedModel(f"no saved win model under {base}; run win_model_training first")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized logistic weights by feature."""
    split, imputed = _split(spark, data_dir)
    return models.model_coefficients(split, imputed)


def win_model_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest scores of the held-out games."""
    split, imputed = _split(spark, data_dir)
    return models.forest_scores(split, imputed)


def win_model_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour scores of the held-out games."""
    split, imputed = _split(spark, data_dir)
    return models.knn_test_scores(split, imputed)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model with and without roster carryover."""
    split, imputed = _split(spark, data_dir)
    return models.feature_ablation(split, imputed)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three baselines and four model families on the held-out season."""
    split, imputed = _split(spark, data_dir)
    cands, _, test = models.fit_candidates(split, imputed)
    scores = evaluation.baseline_scores(split, imputed).unionByName(models.candidate_scores(cands, test))
    scores = scores.unionByName(models.forest_scores(split, imputed).select(F.lit("forest").alias("model"), "game_id", "label", "p"))
    scores = scores.unionByName(models.knn_test_scores(split, imputed).select(F.lit("knn").alias("model"), "game_id", "label", "p"))
    return models.evaluate(scores).select("model", "accuracy", "log_loss", "auc")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model; score every game with it as it was in memory and as it is read back."""
    split, imputed = _split(spark, data_dir)
    path = work_dir(spark, "win-model-copy")
    _, model = models.train_win_model(split, imputed, path)
    before = models.score(model, imputed).select("game_id", F.col("p").alias("p_before"))
    loaded, rec2 = models.load_model(spark, path)
    after = models.score(loaded, imputed).select("game_id", F.col("p").alias("p_after"))
    j = before.join(after, "game_id")
    return j.select(
        "game_id", "p_before", "p_after", (F.col("p_before") == F.col("p_after")).alias("equal"),
        F.lit(rec2["best_model"]).alias("model"),
    )


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows for every same-league pairing of active teams."""
    fixtures = matchups.league_fixtures(read_table(spark, data_dir, "teams"), team_season(spark, data_dir))
    return matchups.matchup_features(current_form(spark, data_dir), fixtures)


def predict_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every same-league fixture with the saved win model."""
    model, record = saved_win_model(spark, data_dir)
    return matchups.predict_matchups(matchup_features(spark, data_dir), model, record)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold tuning of both model families with held-out gains."""
    split, imputed = _split(spark, data_dir)
    folds = evaluation.cv_folds(split, imputed)
    return tuning.grid_search(split, imputed, folds)


def win_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic win model on every season, each time trained only on the seasons before."""
    return tuning.backtest(shared_game_features(spark, data_dir))


def opening_weeks_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-win probabilities of each season's first games, from last season's margins and roster carryover."""
    games = shared_table(spark, data_dir, "opening_games", FEATURE_INPUTS, lambda: outlook.opening_games(
        team_form(spark, data_dir), team_game(spark, data_dir), roster_carryover(spark, data_dir)
    ))
    return outlook.forecast_openings(games)

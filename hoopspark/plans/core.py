"""Jobs for the clean views, team form and the per-game model dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopspark.operators import cleaning, features, views
from hoopspark.sources.shared import shared_table
from hoopspark.sources.tables import read_table

#: The tables behind the game features.
FEATURE_INPUTS = ("game_logs", "player_season_base")
#: The tables behind the player-season view.
PLAYER_INPUTS = ("player_season_base", "player_season_advanced")


def game_log_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every team-game from the game logs."""
    return cleaning.game_log_latest(read_table(spark, data_dir, "game_logs"))


def team_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed team-game view."""
    return views.team_game(read_table(spark, data_dir, "game_logs"))


def player_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean player-season view."""
    return views.player_season(
        read_table(spark, data_dir, "player_season_base"), read_table(spark, data_dir, "player_season_advanced")
    )


def team_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean team-season view."""
    return views.team_season(
        read_table(spark, data_dir, "teams"),
        read_table(spark, data_dir, "team_season_base"),
        read_table(spark, data_dir, "team_season_advanced"),
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time form of every team going into every game."""
    return features.team_form(team_game(spark, data_dir))


def current_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's current form in its latest season."""
    return features.current_form(team_game(spark, data_dir))


def roster_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster continuity per team and season."""
    return features.roster_carryover(read_table(spark, data_dir, "player_season_base"))


def game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row per game with both teams' pregame form."""
    return features.game_features(team_form(spark, data_dir), roster_carryover(spark, data_dir))


def shared_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``game_features`` as a stored table that all model jobs over the same inputs share."""
    return shared_table(spark, data_dir, "game_features", FEATURE_INPUTS, lambda: game_features(spark, data_dir))


def game_features_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game features with missing carryover filled by column means, stored and shared like the features."""
    return shared_table(
        spark, data_dir, "game_features_imputed", FEATURE_INPUTS,
        lambda: features.impute_carryover(shared_game_features(spark, data_dir)),
    )


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per completed game with both scores and the winner."""
    return features.game_results(team_game(spark, data_dir))


def carryover_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster carryover of team-seasons in 24 equal-width bins."""
    return features.carryover_histogram(game_features_imputed(spark, data_dir))


def carryover_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most stable and three most rebuilt team-seasons."""
    return features.carryover_extremes(game_features_imputed(spark, data_dir))

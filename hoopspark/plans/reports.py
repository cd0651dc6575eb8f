"""Jobs for standings, histories, splits, leaderboards, search and analyst questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopspark.operators import cleaning, features, ratings, reports
from hoopspark.plans.core import PLAYER_INPUTS, game_features, game_results, player_season, team_game, team_season
from hoopspark.sources.shared import shared_table
from hoopspark.sources.tables import read_table

SEARCH_EXAMPLE = "ma"


def seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons present in the team-season view."""
    return reports.seasons(team_season(spark, data_dir))


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings of every season."""
    return reports.standings(team_season(spark, data_dir))


def best_team_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best net rating per season."""
    return reports.best_team_per_season(team_season(spark, data_dir))


def team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's seasons, oldest first."""
    return reports.team_history(team_season(spark, data_dir))


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's career rows under the latest name."""
    return reports.player_history(player_season(spark, data_dir))


def player_index(spark: SparkSession, data_dir: str, season: str | None = None) -> DataFrame:
    """Players of a season (default: latest)."""
    return reports.player_index(player_season(spark, data_dir), season)


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and road records."""
    return reports.home_away_splits(team_game(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str, stat: str = "pts_pg", season: str | None = None, limit: int = 10) -> DataFrame:
    """A season's leaders in one statistic among regulars (default: latest season's top ten scorers)."""
    return reports.leaderboard(player_season(spark, data_dir), stat, season, limit)


def leaderboards_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten of every season in each allowed statistic."""
    return reports.leaderboards_all(player_season(spark, data_dir))


def player_search(spark: SparkSession, data_dir: str, q: str = SEARCH_EXAMPLE, limit: int = 10) -> DataFrame:
    """Players matching a name fragment, ignoring case and accents."""
    names = shared_table(spark, data_dir, "player_names", PLAYER_INPUTS, lambda: reports.name_index(player_season(spark, data_dir)))
    return reports.player_search(names, q, limit)


def player_directory(spark: SparkSession, data_dir: str, season: str | None = None) -> DataFrame:
    """A season's players by folded first letter (default: latest)."""
    return reports.player_directory(player_season(spark, data_dir), season)


def player_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's latest-season snapshot."""
    return reports.player_latest(player_season(spark, data_dir))


def team_improvement(spark: SparkSession, data_dir: str, metric: str = "net_rating") -> DataFrame:
    """Teams ranked by season-over-season change in a rating (default: net rating)."""
    return reports.team_improvement(team_season(spark, data_dir), metric)


def player_comparison(
    spark: SparkSession, data_dir: str, player_a: int | None = None, player_b: int | None = None, season: str | None = None
) -> DataFrame:
    """Two players' season side by side (default: the latest season's two leading scorers).

    The default pair is derived from the data by Spark (the top two of the scoring
    leaderboard), so the job always compares two real players.
    """
    ps = player_season(spark, data_dir)
    given = [value is not None for value in (player_a, player_b, season)]
    if all(given):
        return reports.player_comparison(ps, player_a, player_b, season)
    if any(given):
        raise ValueError("player_a, player_b and season must be given together")
    top2 = reports.leaderboard(ps, "pts_pg", limit=2, min_gp=1)
    pairs = top2.agg(
        F.min_by("player_id", "rank").alias("player_a"),
        F.max_by("player_id", "rank").alias("player_b"),
        F.max("season").alias("season"),
    ).filter(F.col("player_a") != F.col("player_b"))
    return reports.player_comparison_pairs(ps, pairs).select("stat", "a_value", "b_value", "diff")


def efficient_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most efficient high-usage scorers per season."""
    return reports.efficient_scorers(player_season(spark, data_dir))


def road_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road records ranked per season."""
    return reports.road_records(team_game(spark, data_dir))


def league_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """League means per season over regulars."""
    return reports.league_averages(player_season(spark, data_dir))


def player_stat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate league percentiles per season."""
    return reports.player_stat_percentiles(player_season(spark, data_dir))


def record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported records against current game-log counts."""
    return reports.record_reconciliation(
        read_table(spark, data_dir, "team_season_base"),
        cleaning.game_log_latest(read_table(spark, data_dir, "game_logs")),
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season records between teams that met."""
    return reports.head_to_head(features.game_results(team_game(spark, data_dir)))


def rest_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win rate by rest-day difference."""
    return reports.rest_impact(game_features(spark, data_dir))


def player_career_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's peak scoring season and the rise from the season before."""
    return reports.career_arcs(player_season(spark, data_dir))


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency, pace and shooting of every club and season from box scores."""
    return reports.team_efficiency(cleaning.game_log_latest(read_table(spark, data_dir, "game_logs")))


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every club's margin adjusted for opponents and home advantage."""
    return ratings.team_power_ratings(game_results(spark, data_dir))

"""The three clean views: team games, player seasons and team seasons.

Each view reads raw extracts, keeps the current row per key and renames the
feed's upper-case columns to the names every other operator uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopspark.functions import rnd, safe_div
from hoopspark.operators.cleaning import game_log_latest, season_extract_latest

TEAM_GAME_COLUMNS = [
    "game_id", "season", "game_date", "team_id", "team", "matchup", "is_home", "is_win",
    "pts", "plus_minus", "fg_pct", "fg3m", "reb", "ast", "tov",
]


def team_game(game_logs: DataFrame) -> DataFrame:
    """One typed row per current team-game.

    ``is_home`` is true when the matchup text contains `` vs. `` exactly
    (road rows read ``@``; a home row missing the period is not home), and
    ``is_win`` is ``WL = 'W'``, NULL while the game is in progress.
    """
    g = game_log_latest(game_logs)
    return g.select(
        "game_id",
        "season",
        F.to_date("game_date").alias("game_date"),
        "team_id",
        F.col("team_abbreviation").alias("team"),
        "matchup",
        F.col("matchup").contains(" vs. ").alias("is_home"),
        (F.col("wl") == F.lit("W")).alias("is_win"),
        "pts", "plus_minus", "fg_pct", "fg3m", "reb", "ast", "tov",
    )


PER_GAME_PLAYER = ["MIN", "PTS", "REB", "AST", "STL", "BLK", "TOV", "FG3A"]


def player_season(player_season_base: DataFrame, player_season_advanced: DataFrame) -> DataFrame:
    """Player-season view: base joined to advanced, per-game averages.

    Both extracts are first reduced to their current row per player and
    season.  The inner join on player, team and season drops rows without a
    partner (including a traded player listed under different teams), and
    rows with no games are dropped.  Averages are rounded half away from
    zero to one decimal.
    """
    b = season_extract_latest(player_season_base, "PLAYER_ID").filter(F.col("GP") > 0).alias("b")
    a = season_extract_latest(player_season_advanced, "PLAYER_ID").alias("a")
    j = b.join(
        a,
        (F.col("b.PLAYER_ID") == F.col("a.PLAYER_ID"))
        & (F.col("b.TEAM_ID") == F.col("a.TEAM_ID"))
        & (F.col("b.SEASON") == F.col("a.SEASON")),
        "inner",
    )

    def pg(c: str) -> F.Column:
        return rnd(safe_div(F.col(f"b.{c}"), F.col("b.GP")), 1)

    return j.select(
        F.col("b.PLAYER_ID").alias("player_id"),
        F.col("b.PLAYER_NAME").alias("player_name"),
        F.col("b.TEAM_ID").alias("team_id"),
        F.col("b.TEAM_ABBREVIATION").alias("team"),
        F.col("b.SEASON").alias("season"),
        F.col("b.AGE").alias("age"),
        F.col("b.GP").alias("gp"),
        F.col("b.W_PCT").alias("win_pct"),
        pg("MIN").alias("min_pg"),
        pg("PTS").alias("pts_pg"),
        pg("REB").alias("reb_pg"),
        pg("AST").alias("ast_pg"),
        pg("STL").alias("stl_pg"),
        pg("BLK").alias("blk_pg"),
        pg("TOV").alias("tov_pg"),
        F.col("b.FG_PCT").alias("fg_pct"),
        F.col("b.FG3_PCT").alias("fg3_pct"),
        F.col("b.FT_PCT").alias("ft_pct"),
        pg("FG3A").alias("fg3a_pg"),
        F.col("a.TS_PCT").alias("ts_pct"),
        F.col("a.EFG_PCT").alias("efg_pct"),
        F.col("a.USG_PCT").alias("usg_pct"),
        F.col("a.OFF_RATING").alias("off_rating"),
        F.col("a.DEF_RATING").alias("def_rating"),
        F.col("a.NET_RATING").alias("net_rating"),
        F.col("a.AST_PCT").alias("ast_pct"),
        F.col("a.REB_PCT").alias("reb_pct"),
        F.col("a.PIE").alias("pie"),
        F.col("b.TEAM_COUNT").alias("team_count"),
    )


def team_season(teams: DataFrame, team_season_base: DataFrame, team_season_advanced: DataFrame) -> DataFrame:
    """Team-season view: base, advanced and the team abbreviation in one row.

    Per-game points, rebounds, assists and turnovers are rounded to one
    decimal and are NULL when the team has played no games.
    """
    b = season_extract_latest(team_season_base, "TEAM_ID").alias("b")
    a = season_extract_latest(team_season_advanced, "TEAM_ID").alias("a")
    t = teams.select(F.col("id").alias("t_id"), F.col("abbreviation").alias("t_abbr"))
    j = b.join(a, (F.col("b.TEAM_ID") == F.col("a.TEAM_ID")) & (F.col("b.SEASON") == F.col("a.SEASON")))
    j = j.join(t, F.col("b.TEAM_ID") == F.col("t_id"))

    def pg(c: str) -> F.Column:
        return rnd(safe_div(F.col(f"b.{c}"), F.col("b.GP")), 1)

    return j.select(
        F.col("b.TEAM_ID").alias("team_id"),
        F.col("b.TEAM_NAME").alias("team_name"),
        F.col("t_abbr").alias("team"),
        F.col("b.SEASON").alias("season"),
        F.col("b.GP").alias("gp"),
        F.col("b.W").alias("w"),
        F.col("b.L").alias("l"),
        F.col("b.W_PCT").alias("win_pct"),
        pg("PTS").alias("pts_pg"),
        pg("REB").alias("reb_pg"),
        pg("AST").alias("ast_pg"),
        pg("TOV").alias("tov_pg"),
        F.col("a.OFF_RATING").alias("off_rating"),
        F.col("a.DEF_RATING").alias("def_rating"),
        F.col("a.NET_RATING").alias("net_rating"),
        F.col("a.PACE").alias("pace"),
        F.col("a.EFG_PCT").alias("efg_pct"),
        F.col("a.TS_PCT").alias("ts_pct"),
        F.col("a.OREB_PCT").alias("oreb_pct"),
        F.col("a.DREB_PCT").alias("dreb_pct"),
        F.col("a.REB_PCT").alias("reb_pct"),
        F.col("a.TM_TOV_PCT").alias("tov_pct"),
        F.col("a.AST_PCT").alias("ast_pct"),
        F.col("a.PIE").alias("pie"),
    )

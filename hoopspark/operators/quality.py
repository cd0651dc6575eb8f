"""Data-quality checks: warehouse invariants, model-dataset integrity and
game-by-game validation of the current game logs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopspark.operators.features import FEATURES

REASONS = ["incomplete", "side_count", "no_home", "same_result", "unknown_team"]


def _count(df: DataFrame, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def warehouse_audit(tables: dict[str, DataFrame | None]) -> DataFrame:
    """Violation count per warehouse invariant.

    ``tables`` maps each of the seven table names to its DataFrame, or to
    None when the table is absent.  Rules over an absent table count 0.
    """
    spark = SparkSession.active()

    def const(rule: str, n: int) -> DataFrame:
        return spark.createDataFrame([(rule, n)], "rule string, violations long")

    gl, tsa = tables.get("game_logs"), tables.get("team_season_advanced")
    psb, tsb = tables.get("player_season_base"), tables.get("team_season_base")
    parts = [const("missing_table", sum(1 for t in tables.values() if t is None))]
    parts.append(
        _count(gl.groupBy("GAME_ID").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") != 2), "game_rows")
        if gl is not None else const("game_rows", 0)
    )
    parts.append(
        _count(tsa.filter(F.col("OFF_RATING").isNull() | F.col("DEF_RATING").isNull() | F.col("NET_RATING").isNull()),
               "null_rating")
        if tsa is not None else const("null_rating", 0)
    )
    parts.append(
        _count(psb.groupBy("PLAYER_ID", "SEASON").count().filter(F.col("count") > 1), "player_season_dup")
        if psb is not None else const("player_season_dup", 0)
    )
    parts.append(
        _count(tsb.groupBy("TEAM_ID", "SEASON").count().filter(F.col("count") > 1), "team_season_dup")
        if tsb is not None else const("team_season_dup", 0)
    )
    if tsb is not None and tsa is not None:
        b = tsb.groupBy("SEASON").agg(F.countDistinct("TEAM_ID").alias("nb"))
        a = tsa.groupBy("SEASON").agg(F.countDistinct("TEAM_ID").alias("na"))
        diff = b.join(a, "SEASON", "full").filter(
            F.col("nb").isNull() | F.col("na").isNull() | (F.col("nb") != F.col("na"))
        )
        parts.append(_count(diff, "team_count"))
    else:
        parts.append(const("team_count", 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("violations").cast("long"))


def feature_audit(imputed: DataFrame, min_rows: int = 500) -> DataFrame:
    """Failure count per integrity check of the model dataset, from one aggregate."""
    any_null = F.lit(False)
    for f in FEATURES:
        any_null = any_null | F.col(f).isNull()

    def out_of_range(c: str) -> F.Column:
        return F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 1))

    agg = imputed.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(any_null).alias("null_feature"),
        F.count_if(~F.coalesce(F.col("home_win").isin(0, 1), F.lit(False))).alias("bad_label"),
        F.countDistinct("game_id").alias("_distinct"),
        F.count_if(out_of_range("home_roster_carryover") | out_of_range("away_roster_carryover")).alias("carryover_range"),
    )
    agg = agg.select(
        F.when(F.col("_n") < min_rows, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("too_few_rows"),
        F.col("null_feature").cast("long"),
        F.col("bad_label").cast("long"),
        (F.col("_n") - F.col("_distinct")).cast("long").alias("duplicate_game"),
        F.col("carryover_range").cast("long"),
    )
    return agg.unpivot([], ["too_few_rows", "null_feature", "bad_label", "duplicate_game", "carryover_range"], "check", "failures")


def game_log_status(game_log_current: DataFrame, teams: DataFrame) -> DataFrame:
    """Every current team-game row with its game's status and reason.

    A game is quarantined with the first reason that applies: 'incomplete'
    (a row lacks WL or PTS), 'side_count' (not exactly 2 rows), 'no_home'
    (not exactly one row whose matchup contains `` vs. ``), 'same_result'
    (both rows have the same WL), 'unknown_team' (a team id missing from
    ``teams``).  Games hold a handful of rows, so one window per game
    evaluates all rules.
    """
    known = teams.select(F.col("id").alias("team_id"), F.lit(True).alias("_known")).distinct()
    g = game_log_current.join(known, "team_id", "left")
    w = Window.partitionBy("game_id")
    g = g.withColumn("_n", F.count(F.lit(1)).over(w))
    g = g.withColumn("_incomplete", F.max((F.col("wl").isNull() | F.col("pts").isNull()).cast("int")).over(w))
    g = g.withColumn("_home", F.sum(F.col("matchup").contains(" vs. ").cast("int")).over(w))
    g = g.withColumn("_wl", F.size(F.collect_set("wl").over(w)))
    g = g.withColumn("_unknown", F.max(F.col("_known").isNull().cast("int")).over(w))
    reason = (
        F.when(F.col("_incomplete") == 1, F.lit("incomplete"))
        .when(F.col("_n") != 2, F.lit("side_count"))
        .when(F.col("_home") != 1, F.lit("no_home"))
        .when(F.col("_wl") == 1, F.lit("same_result"))
        .when(F.col("_unknown") == 1, F.lit("unknown_team"))
    )
    g = g.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    )
    return g.drop("_known", "_n", "_incomplete", "_home", "_wl", "_unknown")

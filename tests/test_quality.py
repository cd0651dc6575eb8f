"""Audits find planted faults; quarantine gives the first reason that applies."""

from __future__ import annotations

import datetime as dt

from hoopspark.operators import cleaning, quality
from tests.builders import game_row, player_row, rows_df


def test_quarantine_reasons(spark):
    rows = [
        game_row("0000000001", 1, "1999-01-01", True), game_row("0000000001", 2, "1999-01-01", False, wl="L"),
        game_row("0000000002", 1, "1999-01-02", True, wl=None), game_row("0000000002", 2, "1999-01-02", False),
        game_row("0000000003", 1, "1999-01-03", True),
        game_row("0000000004", 1, "1999-01-04", False), game_row("0000000004", 2, "1999-01-04", False, wl="L"),
        game_row("0000000005", 1, "1999-01-05", True), game_row("0000000005", 2, "1999-01-05", False),
        game_row("0000000006", 1, "1999-01-06", True), game_row("0000000006", 99, "1999-01-06", False, wl="L"),
        game_row("0000000007", 1, "1999-01-07", True, matchup="T01 vs T02"),
        game_row("0000000007", 2, "1999-01-07", False, wl="L"),
    ]
    teams = spark.createDataFrame([(1, "T01"), (2, "T02")], "id long, abbreviation string")
    status = quality.game_log_status(cleaning.game_log_latest(rows_df(spark, "game_logs", rows)), teams)
    got = {r["game_id"]: (r["status"], r["reason"]) for r in status.collect()}
    assert got == {
        "0000000001": ("accepted", None),
        "0000000002": ("quarantined", "incomplete"),
        "0000000003": ("quarantined", "side_count"),
        "0000000004": ("quarantined", "no_home"),
        "0000000005": ("quarantined", "same_result"),
        "0000000006": ("quarantined", "unknown_team"),
        "0000000007": ("quarantined", "no_home"),
    }


def test_quarantine_shuffles_the_game_logs_once(spark):
    logs = rows_df(spark, "game_logs", [game_row("0000000001", 1, "1999-01-01", True)])
    teams = spark.range(1, 3)
    plan = quality.game_log_status(cleaning.game_log_latest(logs), teams)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "exchange hashpartitioning(game_id" in line.lower()]) == 1


def test_warehouse_audit_counts_planted_faults(spark):
    t = dt.datetime(2020, 1, 1)
    gl = rows_df(spark, "game_logs", [
        game_row("0000000001", 1, "1999-01-01", True), game_row("0000000001", 2, "1999-01-01", False),
        game_row("0000000002", 1, "1999-01-02", True),
        game_row("0000000003", 1, "1999-01-03", True), game_row("0000000003", 2, "1999-01-03", False),
        game_row("0000000003", 2, "1999-01-03", False),
    ])
    tsb = rows_df(spark, "team_season_base", [
        {"TEAM_ID": 1, "SEASON": "1998-99", "EXTRACTED_AT": t}, {"TEAM_ID": 1, "SEASON": "1998-99", "EXTRACTED_AT": t},
        {"TEAM_ID": 2, "SEASON": "1998-99", "EXTRACTED_AT": t}, {"TEAM_ID": 2, "SEASON": "1999-00", "EXTRACTED_AT": t},
    ])
    tsa = rows_df(spark, "team_season_advanced", [
        {"TEAM_ID": 1, "SEASON": "1998-99", "OFF_RATING": 1.0, "DEF_RATING": 1.0, "NET_RATING": None},
        {"TEAM_ID": 2, "SEASON": "1998-99", "OFF_RATING": 1.0, "DEF_RATING": 1.0, "NET_RATING": 0.0},
    ])
    psb = rows_df(spark, "player_season_base", [player_row(1, 1, "1998-99"), player_row(1, 1, "1998-99"), player_row(2, 1, "1998-99")])
    tables = {"teams": None, "players": None, "team_season_base": tsb, "team_season_advanced": tsa,
              "player_season_base": psb, "player_season_advanced": None, "game_logs": gl}
    got = {r["rule"]: r["violations"] for r in quality.warehouse_audit(tables).collect()}
    assert got == {"missing_table": 3, "game_rows": 2, "null_rating": 1, "player_season_dup": 1,
                   "team_season_dup": 1, "team_count": 1}


def test_feature_audit_counts_planted_faults(spark):
    from hoopspark.operators.features import FEATURES
    cols = ["game_id", "home_win", "home_roster_carryover", "away_roster_carryover"] + FEATURES
    rows = [("a", 1, 0.5, 0.5) + (0.1,) * 8, ("a", 2, 1.5, None) + (None,) + (0.1,) * 7, ("b", None, None, -0.1) + (0.1,) * 8]
    schema = "game_id string, home_win int, home_roster_carryover double, away_roster_carryover double, " + ", ".join(
        f"{f} double" for f in FEATURES)
    got = {r["check"]: r["failures"] for r in quality.feature_audit(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"too_few_rows": 1, "null_feature": 1, "bad_label": 2, "duplicate_game": 1, "carryover_range": 2}

"""Game pairing, roster carryover, imputation and expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from hoopspark.functions import fold, next_season, rnd
from hoopspark.operators import features, views
from tests.builders import game_row, player_row, rows_df


def test_next_season_rolls_over_the_century(spark):
    df = spark.createDataFrame([("1998-99",), ("1999-00",), ("2025-26",)], "s string")
    assert [r[0] for r in df.select(next_season("s")).collect()] == ["1999-00", "2000-01", "2026-27"]


def test_rnd_rounds_half_away_from_zero_on_doubles(spark):
    df = spark.createDataFrame([(0.25,), (-0.25,), (23 / 40,), (-0.04,), (None,)], "x double")
    got = [r[0] for r in df.select(rnd("x", 1).alias("a")).collect()]
    assert got[:2] == [0.3, -0.3]
    assert got[3] == 0.0 and str(got[3]) == "0.0"
    assert got[4] is None
    assert df.select(rnd("x", 2)).collect()[2][0] == 0.57


def test_fold_ignores_case_accents_and_decomposition(spark):
    # Names made up for the test; the second one is in decomposed form.
    composed = "Ana Mari\u0107"
    names = [composed, unicodedata.normalize("NFD", composed), "ANA MARIC", "\u00d8din Lund", "\u00c9LA"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(fold("n")).collect()]
    assert got[0] == got[1] == got[2] == "ana maric"
    assert got[3] == "\u00f8din lund"
    assert got[4] == "ela"


def _six_meetings(spark, last_gap_days=10):
    rows = []
    dates = ["1999-01-01", "1999-01-02", "1999-01-03", "1999-01-04", "1999-01-05"]
    last = f"1999-01-{5 + last_gap_days:02d}"
    for i, d in enumerate(dates + [last]):
        gid = f"{i + 1:010d}"
        rows.append(game_row(gid, 1, d, True, opp="T02", wl="W", pm=5))
        rows.append(game_row(gid, 2, d, False, opp="T01", wl="L", pm=-5))
    return features.team_form(views.team_game(rows_df(spark, "game_logs", rows)))


def test_sixth_meeting_gives_one_row_with_rest_capped(spark):
    tf = _six_meetings(spark)
    carry = spark.createDataFrame([], "team_id long, season string, roster_carryover double")
    gf = features.game_features(tf, carry).collect()
    assert len(gf) == 1
    assert gf[0]["home_rest_days"] == 7 and gf[0]["away_rest_days"] == 7
    assert gf[0]["home_win"] == 1 and gf[0]["home_roster_carryover"] is None


def test_game_with_both_sides_away_gives_no_row(spark):
    rows = []
    for i in range(6):
        gid = f"{i + 1:010d}"
        home = i < 5
        rows.append(game_row(gid, 1, f"1999-01-0{i + 1}", home, opp="T02", wl="W", pm=5))
        rows.append(game_row(gid, 2, f"1999-01-0{i + 1}", False, opp="T01", wl="L", pm=-5))
    tf = features.team_form(views.team_game(rows_df(spark, "game_logs", rows)))
    carry = spark.createDataFrame([], "team_id long, season string, roster_carryover double")
    assert features.game_features(tf, carry).count() == 0


def test_roster_carryover_hand_case(spark):
    rows = [
        player_row(1, 10, "1998-99", minutes=300.0),
        player_row(2, 10, "1998-99", minutes=100.0),
        player_row(1, 10, "1999-00", minutes=50.0),
        player_row(3, 11, "1999-00", minutes=None),
    ]
    got = {(r["team_id"], r["season"]): r["roster_carryover"]
           for r in features.roster_carryover(rows_df(spark, "player_season_base", rows)).collect()}
    assert got[(10, "1999-00")] == 0.75
    assert got[(10, "2000-01")] == 0.0
    assert got[(11, "2000-01")] is None
    assert (10, "1998-99") not in got


def test_roster_carryover_uses_the_newest_extract(spark):
    import datetime as dt
    later = dt.datetime(2021, 1, 1)
    rows = [
        player_row(1, 10, "1998-99", minutes=300.0),
        player_row(2, 10, "1998-99", minutes=100.0),
        player_row(2, 10, "1998-99", minutes=300.0, extracted=later),
        player_row(2, 10, "1999-00", minutes=10.0),
    ]
    got = features.roster_carryover(rows_df(spark, "player_season_base", rows)).filter(F.col("season") == "1999-00").collect()
    assert got[0]["roster_carryover"] == 0.5


def test_imputation_uses_each_column_mean(spark):
    df = spark.createDataFrame(
        [("a", None, 1.0), ("b", 0.5, None), ("c", 1.0, None)],
        "game_id string, home_roster_carryover double, away_roster_carryover double",
    )
    got = {r["game_id"]: r for r in features.impute_carryover(df).collect()}
    assert got["a"]["home_roster_carryover"] == 0.75
    assert got["b"]["away_roster_carryover"] == 1.0


def test_game_log_latest_keeps_the_newest_correction(spark):
    import datetime as dt
    rows = [
        game_row("0000000001", 1, "1999-01-01", True, pts=90, extracted=dt.datetime(2020, 1, 1)),
        game_row("0000000001", 1, "1999-01-01", True, pts=99, extracted=dt.datetime(2020, 1, 3)),
        game_row("0000000001", 1, "1999-01-01", True, pts=99, extracted=dt.datetime(2020, 1, 3)),
        game_row("0000000001", 2, "1999-01-01", False, pts=80, wl=None),
    ]
    from hoopspark.operators.cleaning import game_log_latest
    once = game_log_latest(rows_df(spark, "game_logs", rows))
    got = {r["team_id"]: r for r in once.collect()}
    assert len(got) == 2 and got[1]["pts"] == 99 and got[2]["wl"] is None
    twice = game_log_latest(once.toDF(*[c.upper() for c in once.columns]))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_older_versions_are_dropped_without_sorting_input_files(spark):
    from hoopspark.operators.cleaning import game_log_latest
    logs = rows_df(spark, "game_logs", [game_row("0000000001", 1, "1999-01-01", True)])
    plan = game_log_latest(logs)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange"):]

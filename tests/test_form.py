"""Point-in-time form: hand-computed cases, leakage and skew safety."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from hoopspark.operators import features, views
from tests.builders import game_row, rows_df


def _form(spark, rows):
    return features.team_form(views.team_game(rows_df(spark, "game_logs", rows))).orderBy("team_id", "game_num")


def test_three_games_with_gaps(spark):
    rows = [
        game_row("0000000001", 1, "1999-01-01", True, wl="W", pm=10),
        game_row("0000000002", 1, "1999-01-02", True, wl="L", pm=-4),
        game_row("0000000003", 1, "1999-01-12", True, wl="W", pm=6),
    ]
    got = [r.asDict() for r in _form(spark, rows).collect()]
    assert [r["form_win_pct"] for r in got] == [None, 1.0, 0.5]
    assert [r["form_margin"] for r in got] == [None, 10.0, 3.0]
    assert [r["rest_days"] for r in got] == [3, 1, 10]
    assert [r["game_num"] for r in got] == [1, 2, 3]


def test_ten_game_frame_and_season_rate(spark):
    rows = [game_row(f"{i:010d}", 1, f"1999-01-{i:02d}", True, wl="W" if i == 1 else "L", pm=1) for i in range(1, 13)]
    got = [r.asDict() for r in _form(spark, rows).collect()]
    assert got[10]["form_win_pct"] == 0.1
    assert got[11]["form_win_pct"] == 0.0
    assert abs(got[11]["season_win_pct"] - 1 / 11) < 1e-15
    cur = features.current_form(views.team_game(rows_df(spark, "game_logs", rows))).collect()[0]
    assert cur["form_win_pct"] == 0.0
    assert cur["season_win_pct"] == 0.083
    assert cur["games"] == 12


def test_same_day_games_break_ties_by_game_id(spark):
    rows = [
        game_row("0000000002", 1, "1999-01-01", True, wl="L", pm=-1),
        game_row("0000000001", 1, "1999-01-01", True, wl="W", pm=5),
        game_row("0000000003", 1, "1999-01-03", True, wl="W", pm=2),
    ]
    got = [r.asDict() for r in _form(spark, rows).collect()]
    assert [r["game_id"] for r in got] == ["0000000001", "0000000002", "0000000003"]
    assert [r["rest_days"] for r in got] == [3, 0, 2]
    assert [r["form_win_pct"] for r in got] == [None, 1.0, 0.5]


def test_form_resets_each_season_and_null_results_count_as_losses(spark):
    rows = [
        game_row("0000000001", 1, "1999-01-01", True, wl="W", pm=3, season="1998-99"),
        game_row("0000000002", 1, "1999-01-02", True, wl=None, pm=None, season="1998-99"),
        game_row("0000000003", 1, "1999-01-03", True, wl="W", pm=1, season="1998-99"),
        game_row("0000000004", 1, "1999-11-01", True, wl="W", pm=1, season="1999-00"),
    ]
    got = {r["game_id"]: r.asDict() for r in _form(spark, rows).collect()}
    assert got["0000000003"]["form_win_pct"] == 0.5
    assert got["0000000003"]["form_margin"] == 3.0
    assert got["0000000004"]["game_num"] == 1
    assert got["0000000004"]["form_win_pct"] is None
    assert got["0000000004"]["rest_days"] == 3


def _brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (_, _), g in pdf.sort_values(["team_id", "season", "game_date", "game_id"]).groupby(["team_id", "season"]):
        wins = g["is_win"].fillna(False).astype(float).tolist()
        pm = g["plus_minus"].tolist()
        dates = g["game_date"].tolist()
        for i, gid in enumerate(g["game_id"]):
            lo = max(0, i - 10)
            frame_pm = [x for x in pm[lo:i] if x is not None and not pd.isna(x)]
            out.append({
                "game_id": gid, "team_id": g["team_id"].iloc[0], "game_num": i + 1,
                "form_win_pct": None if i == 0 else sum(wins[lo:i]) / (i - lo),
                "form_margin": (sum(frame_pm) / len(frame_pm)) if frame_pm else None,
                "season_win_pct": None if i == 0 else sum(wins[:i]) / i,
                "rest_days": 3 if i == 0 else (dates[i] - dates[i - 1]).days,
            })
    return pd.DataFrame(out)


def test_hot_team_with_many_games_per_day_matches_brute_force(spark):
    rows = []
    start = dt.date(1999, 1, 1)
    n = 0
    for day in range(25):
        for k in range(7 if day % 3 == 0 else 1):
            n += 1
            rows.append(game_row(f"{(n * 7919) % 100000:010d}", 9, str(start + dt.timedelta(days=day)), k % 2 == 0,
                                 wl="W" if (n * 31) % 5 < 2 else "L", pm=None if n % 9 == 0 else (n % 13) - 6))
    for i in range(15):
        rows.append(game_row(f"{900000 + i:010d}", 2, str(start + dt.timedelta(days=2 * i)), True, wl="W", pm=i))
    tg = views.team_game(rows_df(spark, "game_logs", rows))
    got = features.team_form(tg).toPandas().set_index(["game_id", "team_id"]).sort_index()
    exp = _brute_force(tg.toPandas()).set_index(["game_id", "team_id"]).sort_index()
    assert len(got) == len(exp) == len(rows)
    for c in ["game_num", "rest_days"]:
        assert (got[c].astype(int) == exp[c].astype(int)).all(), c
    for c in ["form_win_pct", "form_margin", "season_win_pct"]:
        a, b = got[c].astype(float), exp[c].astype(float)
        assert ((a - b).abs().fillna(0) < 1e-12).all() and (a.isna() == b.isna()).all(), c


def test_form_carries_on_from_one_stretch_of_games_to_the_next(spark):
    rows = [game_row(f"{i:010d}", 1, f"1999-{1 + i // 28:02d}-{1 + i % 28:02d}", True, wl="W" if i * 7 % 5 < 2 else "L", pm=i % 11 - 5) for i in range(40)]
    tg = views.team_game(rows_df(spark, "game_logs", rows))
    whole = sorted(features.team_form(tg).collect())
    for games in (3, 11, 16):
        assert sorted(features.team_form(tg, stretch_games=games).collect()) == whole


def test_pairing_games_shuffles_rows_and_not_half_filled_pairs(spark):
    tg = views.team_game(rows_df(spark, "game_logs", [game_row("0000000001", 1, "1999-01-01", True)])).localCheckpoint()
    plan = features.paired_games(tg, ["team_id", "team"])._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_changing_a_result_leaves_earlier_form_unchanged(spark):
    base = [game_row(f"{i:010d}", 1, f"1999-02-{i:02d}", True, wl="W" if i % 2 else "L", pm=i) for i in range(1, 16)]
    flipped = [dict(r) for r in base]
    flipped[7]["WL"], flipped[7]["PLUS_MINUS"] = "W", 40
    a = {r["game_id"]: r.asDict() for r in _form(spark, base).collect()}
    b = {r["game_id"]: r.asDict() for r in _form(spark, flipped).collect()}
    for gid in sorted(a)[:8]:
        for c in ["form_win_pct", "form_margin", "season_win_pct"]:
            assert a[gid][c] == b[gid][c]
    assert a[sorted(a)[8]]["form_margin"] != b[sorted(b)[8]]["form_margin"]

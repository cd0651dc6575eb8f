"""The game-log stream: corrections, late rows and restart from saved progress."""

from __future__ import annotations

import datetime as dt

from hoopspark.operators import cleaning, features, views
from hoopspark.streaming import game_logs as stream
from tests.builders import game_row, rows_df


def _rows():
    early = [game_row(f"{i:010d}", t, f"1999-01-{i:02d}", t == 1, wl="W" if (i + t) % 3 else "L", pm=(i * t) % 9 - 4,
                      extracted=dt.datetime(2020, 1, i))
             for i in range(1, 9) for t in (1, 2)]
    late = [
        game_row("0000000003", 1, "1999-01-03", True, wl="L", pm=-12, extracted=dt.datetime(2020, 2, 1)),
        game_row("0000000099", 2, "1999-01-02", False, wl="W", pm=3, extracted=dt.datetime(2020, 2, 2)),
        game_row("0000000004", 2, "1999-01-04", False, wl=None, pm=None, extracted=dt.datetime(2019, 12, 1)),
    ]
    return early, late


def _land(spark, rows, path):
    rows_df(spark, "game_logs", rows).coalesce(1).write.mode("append").parquet(path)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_with_corrections_equals_one_batch_run(spark, tmp_path):
    early, late = _rows()
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, early[:10], landing)
    _land(spark, early[10:], landing)
    stream.run_game_log_stream(spark, landing, root).awaitTermination()
    _land(spark, late, landing)
    stream.run_game_log_stream(spark, landing, root).awaitTermination()
    stream.run_game_log_stream(spark, landing, root).awaitTermination()

    raw = rows_df(spark, "game_logs", early + late)
    current = cleaning.game_log_latest(raw)
    assert _sorted(stream.current_table(spark, root)) == _sorted(current)
    form = features.team_form(views.team_game(raw))
    cols = form.columns
    assert _sorted(stream.form_table(spark, root).select(*cols)) == _sorted(form)
    standings = {(r["team_id"], r["season"]): r for r in stream.standings_table(spark, root).collect()}
    assert standings[(1, "1998-99")]["gp"] == 8
    t2 = standings[(2, "1998-99")]
    assert t2["gp"] == t2["w"] + t2["l"] == 9


def test_a_batch_is_reduced_once_together_with_the_stored_rows(spark, tmp_path, monkeypatch):
    calls, latest = [], stream.latest_rows
    monkeypatch.setattr(stream, "latest_rows", lambda *args: calls.append(1) or latest(*args))
    early, late = _rows()
    for rows in (early, late):
        _land(spark, rows, str(tmp_path / "landing"))
    stream.run_game_log_stream(spark, str(tmp_path / "landing"), str(tmp_path / "state"), ()).awaitTermination()
    assert len(calls) == 2
    assert _sorted(stream.current_table(spark, str(tmp_path / "state"))) == _sorted(cleaning.game_log_latest(rows_df(spark, "game_logs", early + late)))

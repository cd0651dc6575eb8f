"""Jobs with parameters and the stream, started as from a shell."""

from __future__ import annotations

import pytest

from hoopspark.__main__ import main


def test_parameters_and_condition_reach_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "leaders")
    main(["leaderboard", sf0001, "--stat", "ts_pct", "--season", "2023-24", "--limit", "5", "--where", "rank > 1", "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [2, 3, 4, 5]
    assert {r["season"] for r in rows} == {"2023-24"}
    assert [r["value"] for r in rows] == sorted((r["value"] for r in rows), reverse=True)


def test_jobs_run_with_their_defaults(sf0001, capsys):
    main(["seasons", sf0001, "--show", "1"])
    assert "season" in capsys.readouterr().out


def test_unknown_jobs_and_bad_values_are_refused(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001])
    with pytest.raises(ValueError, match="stat must be one of"):
        main(["leaderboard", sf0001, "--stat", "height"])
    with pytest.raises(ValueError, match="together"):
        main(["player_comparison", sf0001, "--season", "2023-24"])


def test_stream_keeps_tables_current(spark, sf0001, tmp_path):
    landing, tables = str(tmp_path / "landing"), str(tmp_path / "tables")
    logs = spark.read.parquet(f"{sf0001}/game_logs.parquet")
    logs.coalesce(1).write.parquet(landing)
    main(["stream", landing, tables])
    games = logs.select("GAME_ID", "TEAM_ID").distinct().count()
    assert spark.read.parquet(f"{tables}/current").count() == games

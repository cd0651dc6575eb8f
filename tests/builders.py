"""Small hand-built feed tables for unit tests.

Rows are made up for the tests; every column not given is NULL.
"""

from __future__ import annotations

import datetime as dt

from hoopspark.sources.schemas import SCHEMAS

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def rows_df(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def game_row(game_id: str, team_id: int, date: str, home: bool, opp: str = "OPP", wl: str | None = "W",
             pts: int | None = 100, pm: int | None = 0, season: str = "1998-99", team: str | None = None,
             extracted: dt.datetime = T0, matchup: str | None = None) -> dict:
    abbr = team or f"T{team_id:02d}"
    return {
        "SEASON_ID": "2" + season[:4], "TEAM_ID": team_id, "TEAM_ABBREVIATION": abbr, "TEAM_NAME": abbr,
        "GAME_ID": game_id, "GAME_DATE": date,
        "MATCHUP": matchup or (f"{abbr} vs. {opp}" if home else f"{abbr} @ {opp}"),
        "WL": wl, "PTS": pts, "PLUS_MINUS": pm, "VIDEO_AVAILABLE": 0, "SEASON": season, "EXTRACTED_AT": extracted,
    }


def player_row(pid: int, team_id: int, season: str, gp: int = 30, minutes: float = 600.0, name: str | None = None,
               extracted: dt.datetime = T0, **stats) -> dict:
    r = {"PLAYER_ID": pid, "PLAYER_NAME": name or f"Player {pid}", "NICKNAME": "x", "TEAM_ID": team_id,
         "TEAM_ABBREVIATION": f"T{team_id:02d}", "GP": gp, "MIN": minutes, "TEAM_COUNT": 1, "SEASON": season,
         "EXTRACTED_AT": extracted}
    r.update(stats)
    return r

"""Landed files as they come, loads that stop, and what readers see meanwhile."""

from __future__ import annotations

import pytest

from hoopspark.plans.warehouse import sql_preview_of
from hoopspark.sources import versions
from hoopspark.sources.schemas import DIMENSION_TABLES, FACT_TABLES, SCHEMAS


def land(spark, folder, **tables):
    """Write the given tables as landed Parquet folders, and all others without rows."""
    for name in SCHEMAS:
        rows = tables.get(name, spark.createDataFrame([], SCHEMAS[name]))
        rows.coalesce(1).write.parquet(f"{folder}/{name}")
    return str(folder)


def report(loaded):
    return {row["table"]: (row["rows"], row["refused"]) for row in loaded.collect()}


def test_concurrent_commits_keep_both_changes(spark, tmp_path, monkeypatch):
    home, entry = str(tmp_path), {"load": "a", "rows": 1}
    create = versions.create_line

    def overtaken(path, text):
        monkeypatch.setattr(versions, "create_line", create)
        versions.commit(home, {"game_logs": {"1998-99": entry}})
        return create(path, text)

    monkeypatch.setattr(versions, "create_line", overtaken)
    versions.commit(home, {"teams": {"": entry}})
    assert versions.current_version(home) == {"game_logs": {"1998-99": entry}, "teams": {"": entry}}


def test_preview_keeps_the_order_and_counts_all_rows(spark, sf0001):
    query = "SELECT season, team_id FROM v_team_game ORDER BY season DESC, team_id"
    rows = sql_preview_of(spark, sf0001, query, rows=7).collect()
    assert [row[:2] for row in rows] == [tuple(row) for row in spark.sql(query).take(7)]
    assert {row["total_rows"] for row in rows} == {spark.table("v_team_game").count()}


def test_dimensions_and_facts_cover_all_tables():
    assert set(DIMENSION_TABLES + FACT_TABLES) == set(SCHEMAS)

"""Warehouse loads: season replacement, by-name conformance and rejection."""

from __future__ import annotations

import pytest
from hoopspark.sources.tables import read_table


def _stored(spark, wh):
    return sorted((r["PLAYER_ID"], r["SEASON"], r["GP"]) for r in read_table(spark, wh, "player_season_base").collect())


def test_season_union_aligns_by_name_and_keeps_duplicates(spark):
    from hoopspark.sources.tables import union_seasons
    a = spark.createDataFrame([("1998-99", 1, 2)], "SEASON string, A long, B long")
    b = spark.createDataFrame([(4, "1999-00", 3), (4, "1999-00", 3)], "B long, SEASON string, A long")
    c = spark.createDataFrame([("2000-01", 5)], "SEASON string, A long")
    got = sorted(tuple(r) for r in union_seasons([a, b, c]).collect())
    assert got == [("1998-99", 1, 2), ("1999-00", 3, 4), ("1999-00", 3, 4), ("2000-01", 5, None)]

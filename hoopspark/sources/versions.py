"""Versions of a warehouse folder: what is stored changes with one small file.

A load writes its rows to folders of its own, ``TABLE/load=ID``, and touches no others.
The newest file in ``_versions`` says which load holds each season of each table, so a new file
there replaces any number of tables and seasons at once. A load that stops earlier has changed
nothing, and a reader who has looked up a version can go on with it. Folders of replaced loads
stay until whoever runs the warehouse removes them.
"""

from __future__ import annotations

import json
import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hoopspark.sources.paths import children, create_line, read_line

SEASON = "SEASON"
#: Season of tables that have none.
WHOLE = ""

#: For each table and season: the load that holds its rows, and their number.
Version = dict[str, dict[str, dict]]


def _numbers(warehouse_dir: str) -> list[int]:
    names = children(os.path.join(warehouse_dir, "_versions"))
    return [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]


def _file(warehouse_dir: str, number: int) -> str:
    return os.path.join(warehouse_dir, "_versions", f"{number:012d}.json")


def current_version(warehouse_dir: str) -> Version | None:
    """What is stored now; None if the folder has no versions."""
    numbers = _numbers(warehouse_dir)
    return json.loads(read_line(_file(warehouse_dir, numbers[-1]))) if numbers else None


def commit(warehouse_dir: str, changes: dict[str, dict[str, dict | None]]) -> Version:
    """Replace the given seasons of the given tables, all in one step; a season set to None goes.

    If another load commits at the same time, the changes are applied to its version.
    """
    while True:
        numbers = _numbers(warehouse_dir)
        version = json.loads(read_line(_file(warehouse_dir, numbers[-1]))) if numbers else {}
        for name, seasons in changes.items():
            merged = version.get(name, {}) | seasons
            version[name] = {season: entry for season, entry in merged.items() if entry}
        if create_line(_file(warehouse_dir, numbers[-1] + 1 if numbers else 0), json.dumps(version)):
            return version


def read_version(spark: SparkSession, warehouse_dir: str, name: str, schema: StructType, version: Version) -> DataFrame:
    """Table ``name`` as ``version`` has it; no rows if it was never loaded."""
    by_load: dict[str, list[str]] = {}
    for season, entry in version.get(name, {}).items():
        by_load.setdefault(entry["load"], []).append(season)
    if not by_load:
        return spark.createDataFrame([], schema)
    root = os.path.join(warehouse_dir, name)
    rows = spark.read.schema(StructType([*schema.fields, StructField("load", StringType())])).option("basePath", root).parquet(
        *(f"{root}/load={load}" for load in by_load)
    )
    if SEASON in schema.names:
        rows = rows.where(reduce(or_, ((F.col("load") == load) & F.col(SEASON).isin(seasons) for load, seasons in by_load.items())))
    return rows.select(*schema.names)

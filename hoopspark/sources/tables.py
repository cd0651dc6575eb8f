"""Readers for landed extracts and stored tables.

A table ``name`` under a folder is either one Parquet file ``name.parquet``
or a directory of that name; a warehouse folder says itself where its tables
are.  Every read uses the declared schema, so column types never depend on
what the files happen to contain.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hoopspark.sources.paths import exists, fingerprint
from hoopspark.sources.schemas import SCHEMAS
from hoopspark.sources.versions import current_version, read_version


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    plain = os.path.join(data_dir, name)
    return plain if not exists(plain + ".parquet") and exists(plain) else plain + ".parquet"


def read_extract(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed extract of table ``name`` with its declared schema.

    ``fmt`` may be ``parquet``, ``json`` or ``csv``; CSV files carry a header
    line.  Columns absent from the files come back as NULL.
    """
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def union_seasons(frames: list[DataFrame]) -> DataFrame:
    """Stack per-season extracts of one table, aligned by column name.

    Duplicates are kept; a column missing from some extracts is NULL there.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_season_extracts(spark: SparkSession, paths: list[str], name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed extract per season and stack them by column name."""
    return union_seasons([read_extract(spark, p, name, fmt) for p in paths])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema; from a warehouse, as it is stored now."""
    version = current_version(data_dir)
    if version is not None:
        return read_version(spark, data_dir, name, SCHEMAS[name], version)
    return read_extract(spark, table_path(data_dir, name), name)


def has_table(data_dir: str, name: str) -> bool:
    """Whether ``data_dir`` holds table ``name``."""
    version = current_version(data_dir)
    return exists(table_path(data_dir, name)) if version is None else bool(version.get(name))


def table_state(data_dir: str, name: str) -> list:
    """What changes whenever the rows of a table may have changed."""
    version = current_version(data_dir)
    return fingerprint(table_path(data_dir, name)) if version is None else [data_dir, version.get(name)]


def read_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several stored tables; all seven by default."""
    return {n: read_table(spark, data_dir, n) for n in (names or SCHEMAS)}

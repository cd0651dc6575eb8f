"""Sinks that export results as JSON lines, keeping NULL fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_column(df: DataFrame, cols: list[str] | None = None) -> F.Column:
    """One JSON object per row holding ``cols`` (default: all), nulls written as null."""
    return F.to_json(F.struct(*(cols or df.columns)), JSON_OPTIONS)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines files, one object per row, NULL fields kept."""
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def export_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines and read the documents back with ``df``'s schema.

    Declaring the schema on the way back keeps nested types exact, so the
    result equals ``df`` row for row when the export is faithful.
    """
    write_json_lines(df, path)
    return df.sparkSession.read.schema(df.schema).json(path)

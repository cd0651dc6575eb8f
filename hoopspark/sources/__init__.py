"""Declared schemas, readers for landed extracts and warehouse writers."""

from hoopspark.sources.schemas import SCHEMAS, FACT_TABLES, DIMENSION_TABLES
from hoopspark.sources.tables import read_extract, read_tables

__all__ = ["SCHEMAS", "FACT_TABLES", "DIMENSION_TABLES", "read_extract", "read_tables"]

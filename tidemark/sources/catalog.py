"""Filters over the catalog listing that decide which tables get rolled up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.naming import EXCLUDE_PATTERN, name_matches

#: Schema that holds the user tables.
USER_SCHEMA = "iox"


def rename_column(listing: DataFrame) -> DataFrame:
    """Call the listing's ``table_name`` column ``Measurement``; nothing else changes."""
    return listing.withColumnRenamed("table_name", "Measurement")


def filter_schema(listing: DataFrame, schema: str = USER_SCHEMA) -> DataFrame:
    """Rows whose ``db_schema_name`` equals ``schema`` exactly (case-sensitive)."""
    return listing.where(F.col("db_schema_name") == F.lit(schema))


def exclude_tables(
    listing: DataFrame, name_col: str = "table_name", pattern: str = EXCLUDE_PATTERN
) -> DataFrame:
    """Drop stored rollups and Windows process tables (substring match on the name)."""
    return listing.where(~name_matches(name_col, pattern))


def discover_measurements(
    listing: DataFrame, schema: str = USER_SCHEMA, pattern: str = EXCLUDE_PATTERN
) -> DataFrame:
    """The work list: ``Measurement`` names of user tables that are not excluded."""
    return (
        exclude_tables(filter_schema(rename_column(listing), schema), "Measurement", pattern)
        .select("Measurement")
    )

"""Orderings, previews and bounded scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import col


def order_by_host_time(df: DataFrame, keys: Sequence[str] = ("host",), time_col: str = "time") -> DataFrame:
    """Rows by key (binary text order), then time: the layout of a snapshot.

    A range-partitioned global sort; the sampled bounds cover (key, time), so a
    key with many rows is split over several partitions by time.
    """
    return df.orderBy(*[col(k).asc() for k in keys], col(time_col).asc())


def order_by_time(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Rows in time order; order among equal times is unspecified."""
    return df.orderBy(col(time_col).asc())


def preview(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a total order (a top-k: each partition keeps only n rows)."""
    return df.orderBy(*[col(c).asc_nulls_first() for c in order]).limit(n)


def limited_scan(df: DataFrame, n: int = 100_000) -> DataFrame:
    """Any ``n`` rows of a table, or all when it has fewer."""
    return df.limit(n)


def with_part(df: DataFrame, part: str) -> DataFrame:
    return df.select(F.lit(part).alias("part"), *[col(c) for c in df.columns])

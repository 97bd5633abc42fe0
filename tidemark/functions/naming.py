"""Names and report text derived from bucket and table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Table names holding this pattern are stored rollups or Windows process
#: tables and are never rolled up (unanchored, case-sensitive regex).
EXCLUDE_PATTERN = "downsampled|win_proc"

#: Suffix of the per-table report key.
REPORT_KEY_SUFFIX = "-parquet-filesize-report"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_matches(name: str | Column, pattern: str = EXCLUDE_PATTERN) -> Column:
    """True when ``pattern`` occurs anywhere in ``name`` (case-sensitive regex)."""
    return _c(name).rlike(pattern)


def report_key(bucket: str | Column, measurement: str | Column) -> Column:
    """``lower(bucket)-lower(table with '_' as '-')-parquet-filesize-report``.

    Only the table part has underscores replaced.
    """
    b = F.lit(bucket) if isinstance(bucket, str) else bucket
    return F.concat(
        F.lower(b),
        F.lit("-"),
        F.lower(F.translate(_c(measurement), "_", "-")),
        F.lit(REPORT_KEY_SUFFIX),
    )


def format_bytes(n: str | Column) -> Column:
    """An integer with ',' between groups of three digits: 1234567 -> '1,234,567'."""
    return F.format_number(_c(n).cast("bigint"), 0)


def destination_name(measurement: str | Column, agg: str = "mean") -> Column:
    """Name a rollup is stored under: ``<table>_<agg>_downsampled``."""
    return F.concat(_c(measurement), F.lit(f"_{agg}_downsampled"))


def render_markdown(
    bucket: str | Column, measurement: str | Column, nbytes: str | Column, columns: str | Column
) -> Column:
    """Markdown note on one snapshot: what it holds, how large it is and which columns it has."""
    b = F.lit(bucket) if isinstance(bucket, str) else bucket
    m = _c(measurement)
    return F.concat(
        F.lit("# "), m, F.lit("\n\n## Summary\n\nSnapshot of "), m, F.lit(" from bucket "), b, F.lit(": "),
        format_bytes(nbytes), F.lit(" bytes on disk, with "), F.array_join(_c(columns), ", "), F.lit(".\n"),
    )

"""One measurement through the whole rollup: thin, keep the retention window, aggregate.

The lazy plan is: Parquet scan with the retention filter pushed down, a
partial window-group limit, one exchange on (host, minute), the rank filter,
a partial aggregate, one exchange on (host, bin) and the final aggregate.
Retention is applied before thinning: a minute's latest row survives
``time > cutoff`` whenever any row of that minute does, so the two commute and
the filter can reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tidemark.operators.downsample import (
    RETENTION,
    TEN_MINUTES,
    check_aggregate,
    downsample,
    retention_filter,
)
from tidemark.operators.schema import field_plan
from tidemark.operators.thinning import last_per_minute
from tidemark.sources.bucket import check_measurement


def thin_and_retain(
    df: DataFrame,
    now: datetime,
    retention: timedelta = RETENTION,
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
) -> DataFrame:
    """Rows of each series' latest time per minute that lie inside the retention window."""
    return last_per_minute(retention_filter(df, now, retention, time_col), keys, time_col)


def downsample_measurement(
    df: DataFrame,
    now: datetime,
    interval: timedelta = TEN_MINUTES,
    retention: timedelta = RETENTION,
    agg: str = "mean",
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
    table: str = "measurement",
) -> DataFrame:
    """Rollup of one measurement: ``keys..., time, <aggregate of each field>``.

    Raises for a table without a timestamp ``time`` or string ``host`` column,
    for an unknown aggregate, and for a table with no numeric field (pass such
    a table through instead, see :func:`rollup_or_passthrough`).
    """
    check_aggregate(agg)
    check_measurement(table, df.schema, time_col, keys)
    if not field_plan(df.schema, time_col, keys).can_roll_up:
        raise ValueError(f"measurement {table!r} has no numeric field to aggregate")
    return downsample(thin_and_retain(df, now, retention, keys, time_col), interval, agg, keys, time_col)


def rollup_or_passthrough(
    retained: DataFrame,
    interval: timedelta = TEN_MINUTES,
    agg: str = "mean",
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
) -> tuple[str, DataFrame]:
    """``("written", rollup)`` for a table with numeric fields, else ``("passthrough", rows)``.

    ``retained`` is already thinned and filtered. A table without numeric
    fields is passed on unaggregated.
    """
    if field_plan(retained.schema, time_col, keys).can_roll_up:
        return "written", downsample(retained, interval, agg, keys, time_col)
    return "passthrough", retained

"""Retention, fixed-width rollups and the bin-completeness rule.

A rollup groups a measurement by series key and time bin and aggregates every
numeric field. Each aggregate skips nulls and NaN. Integer and DECIMAL fields
are aggregated as DOUBLE; BOOLEAN fields are averaged as 0/1. Spark computes
partial aggregates before the shuffle, so only one row per (key, bin) and
input partition crosses the network.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tidemark.functions.timecols import (
    col,
    floor_micros,
    micros_to_ntz,
    retention_cutoff,
    slot_start,
    time_bin,
    width_micros,
)
from tidemark.operators.schema import field_plan, helper_name
from tidemark.operators.thinning import keys_present

TEN_MINUTES = timedelta(minutes=10)
RETENTION = timedelta(days=29)

#: Aggregates a rollup accepts, by name.
AGGREGATES = ("mean", "max")


def check_aggregate(agg: str) -> str:
    if agg not in AGGREGATES:
        raise ValueError(f"unsupported aggregate {agg!r}; expected one of {AGGREGATES}")
    return agg


def retention_filter(
    df: DataFrame, now: datetime, retention: timedelta = RETENTION, time_col: str = "time"
) -> DataFrame:
    """Rows strictly newer than ``now - retention``; reaches the Parquet scan as a pushed filter."""
    return df.where(col(time_col) > retention_cutoff(now, retention))


def clean_value(name: str, dtype: DataType) -> Column:
    """A field as DOUBLE with NaN turned into null, so aggregates skip it."""
    c = col(name).cast("double")
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.nanvl(c, F.lit(None).cast("double"))
    return c


def _agg(agg: str, c: Column) -> Column:
    return F.avg(c) if agg == "mean" else F.max(c)


def drop_incomplete_bins(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep the rows in which every listed aggregate is non-null."""
    if not fields:
        return df
    # By position, as names may differ in case only.
    placed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    full = [F.col(f"c{i}").isNotNull() for i, name in enumerate(df.columns) if name in set(fields)]
    return placed.where(reduce(lambda a, b: a & b, full)).toDF(*df.columns)


def downsample(
    df: DataFrame,
    interval: timedelta = TEN_MINUTES,
    agg: str = "mean",
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
    fields: Sequence[str] | None = None,
    drop_incomplete: bool = True,
) -> DataFrame:
    """Aggregate every numeric field per series key and epoch-aligned bin.

    Output: ``keys..., time`` (bin start), then one DOUBLE per aggregated field
    under its own name. Null keys are dropped. With ``drop_incomplete`` a bin is
    dropped when any numeric aggregate is null (BOOLEAN fields never drop a bin).
    """
    check_aggregate(agg)
    plan = field_plan(df.schema, time_col, keys)
    if fields is None:
        fields, required = plan.averaged, plan.numeric
    else:
        required = tuple(fields)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = (
        df.where(keys_present(keys, time_col))
        .groupBy(*[col(k) for k in keys], slot_start(time_col, interval).alias(time_col))
        .agg(*[_agg(agg, clean_value(f, types[f])).alias(f) for f in fields])
    )
    return drop_incomplete_bins(out, required) if drop_incomplete else out


def downsample_from_first_day(
    df: DataFrame,
    interval: timedelta,
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
    fields: Sequence[str] | None = None,
    drop_incomplete: bool = True,
    minute_col: str | None = None,
) -> DataFrame:
    """Mean rollup whose bins are counted from midnight of each series' first day.

    Each series gets bins ``[origin + k*interval, origin + (k+1)*interval)`` with
    ``origin`` the midnight before its earliest row, so two hosts can have
    differently placed bins. Rows are first summed into slots of
    ``gcd(interval, 1 day)``, which every origin and bin edge is a multiple of;
    the per-series origin is then a window over these bounded slot rows, never
    over raw rows, so a host with a large share of the data costs one task at
    most ``retention / slot`` rows. When the slot is one minute and the input
    carries its minute index in ``minute_col`` (as thinning can leave it), the
    slot sums reuse the input's partitioning instead of shuffling again.
    """
    carried = [minute_col] if minute_col else []
    plan = field_plan(df.drop(*carried).schema, time_col, keys)
    if fields is None:
        fields, required = plan.averaged, plan.numeric
    else:
        required = tuple(fields)
    types = {f.name: f.dataType for f in df.schema.fields}
    day_us = 86_400_000_000
    slot_us = math.gcd(width_micros(interval), day_us)
    width = width_micros(interval)
    cols = list(df.columns)
    slot = helper_name(cols, "slot")
    first = helper_name([*cols, slot], "first_slot")
    s = {f: helper_name([*cols, slot, first], f"sum_{i}") for i, f in enumerate(fields)}
    n = {f: helper_name([*cols, slot, first, *s.values()], f"cnt_{i}") for i, f in enumerate(fields)}

    if minute_col is not None and slot_us == 60_000_000:
        slot_expr = F.col(minute_col).alias(slot)
    else:
        slot_expr = floor_micros(time_col, timedelta(microseconds=slot_us)).alias(slot)
    slots = (
        df.where(keys_present(keys, time_col))
        .groupBy(*[col(k) for k in keys], slot_expr)
        .agg(
            *[F.sum(clean_value(f, types[f])).alias(s[f]) for f in fields],
            *[F.count(clean_value(f, types[f])).alias(n[f]) for f in fields],
        )
    )
    per_series = Window.partitionBy(*[col(k) for k in keys])
    slot_start_us = F.col(slot) * F.lit(slot_us)
    origin_us = F.min(F.col(slot)).over(per_series) * F.lit(slot_us)
    origin_us = origin_us - F.pmod(origin_us, F.lit(day_us))
    d = slot_start_us - F.col(first)
    bin_start_us = F.col(first) + d - F.pmod(d, F.lit(width))
    binned = helper_name([*cols, slot, first, *s.values(), *n.values()], "bin_us")
    out = (
        slots.withColumn(first, origin_us)
        .groupBy(*[col(k) for k in keys], bin_start_us.alias(binned))
        .agg(*[(F.sum(F.col(s[f])) / F.sum(F.col(n[f]))).alias(f) for f in fields])
        .select(
            *[col(k) for k in keys],
            micros_to_ntz(F.col(binned)).alias(time_col),
            *[col(f) for f in fields],
        )
    )
    return drop_incomplete_bins(out, required) if drop_incomplete else out


def nanosecond_means(
    df: DataFrame,
    now: datetime,
    retention: timedelta = RETENTION,
    interval: timedelta = TEN_MINUTES,
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
) -> DataFrame:
    """Thin, retain and average a table whose ``time_col`` counts nanoseconds since the epoch.

    Rows compete on the full nanosecond count; only the bin's start is turned
    into a timestamp. A bin without a mean for every numeric field is dropped.
    """
    fields = [f for f in field_plan(df.drop(time_col).schema, time_col, keys).numeric]
    types = {f.name: f.dataType for f in df.schema.fields}
    span = lambda width: (col(time_col) - F.pmod(col(time_col), F.lit(width_micros(width) * 1000)))
    cutoff = width_micros(now - retention - datetime(1970, 1, 1)) * 1000
    latest = helper_name(df.columns, "latest")
    start = helper_name([*df.columns, latest], "start")
    minute = Window.partitionBy(*[col(k) for k in keys], span(timedelta(minutes=1))).orderBy(col(time_col).desc())
    means = (
        df.where(keys_present(keys, time_col) & (col(time_col) > cutoff))
        .withColumn(latest, F.rank().over(minute)).where(F.col(latest) == 1)
        .groupBy(*[col(k) for k in keys], span(interval).alias(start))
        .agg(*[F.avg(clean_value(f, types[f])).alias(f) for f in fields])
    )
    begins = micros_to_ntz((F.col(start) / 1000).cast("bigint")).alias(time_col)
    return drop_incomplete_bins(means.select(*[col(k) for k in keys], begins, *[col(f) for f in fields]), fields)


def minute_maxima(
    df: DataFrame,
    aliases: Sequence[tuple[str, str]],
    interval: timedelta = timedelta(minutes=1),
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
) -> DataFrame:
    """Maximum of chosen fields per key and bin over raw rows, in time order.

    No thinning and no null filtering: a null key forms its own group.
    ``aliases`` pairs each source field with its output name. Output:
    ``time, keys..., aliases``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return (
        df.groupBy(time_bin(time_col, interval).alias(time_col), *[col(k) for k in keys])
        .agg(*[F.max(clean_value(src, types[src])).alias(dst) for src, dst in aliases])
        .orderBy(col(time_col))
    )


def non_numeric_passthrough(df: DataFrame, time_col: str = "time", keys: Sequence[str] = ("host",)) -> DataFrame:
    """A table with no numeric field is passed on unaggregated (columns unchanged)."""
    if field_plan(df.schema, time_col, keys).can_roll_up:
        raise ValueError("table has numeric fields; roll it up instead")
    return df


"""Thinning: keep only each series' latest sample(s) in every minute.

Collectors stamp all instances of one host (cores, mounts) with the same time,
so thinning keeps *every* row at the latest time of a (host, minute) group:
ties and exact repeats stay, as often as they occur. Rows with a null key or
time never belong to a series and are dropped.

The plan is one shuffle on (host, minute slot): the slot, not the host alone,
is part of the partitioning, so a host holding a large share of all rows is
still spread over many tasks. ``rank() == 1`` lets Spark insert a partial
window-group limit before the exchange, which drops most superseded rows
map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import col, floor_micros, slot_start
from tidemark.operators.schema import helper_name

MINUTE = timedelta(minutes=1)


def keys_present(keys: Sequence[str], time_col: str = "time") -> Column:
    """True when every key and the time are non-null."""
    return reduce(lambda a, b: a & b, [col(k).isNotNull() for k in (*keys, time_col)])


def last_per_minute(
    df: DataFrame,
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
    grain: timedelta = MINUTE,
    slot_col: str | None = None,
) -> DataFrame:
    """Every row at the latest time of its (keys, minute) group; columns unchanged.

    With ``slot_col`` the minute index is kept as that extra column; the rows
    stay partitioned by (keys, slot_col), so a following aggregation by the
    same columns needs no new shuffle.
    """
    rank = helper_name(df.columns, "thin_rank")
    rows = df.where(keys_present(keys, time_col))
    slot = slot_col or helper_name([*df.columns, rank], "thin_slot")
    rows = rows.withColumn(slot, floor_micros(time_col, grain) if slot_col else slot_start(time_col, grain))
    w = Window.partitionBy(*[col(k) for k in keys], F.col(slot)).orderBy(col(time_col).desc())
    latest = rows.withColumn(rank, F.rank().over(w)).where(F.col(rank) == 1).drop(rank)
    return latest if slot_col else latest.drop(slot)


def latest_time_per_minute(
    df: DataFrame,
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
    grain: timedelta = MINUTE,
) -> DataFrame:
    """``(keys..., time)``: the greatest time of each series in each minute."""
    slot = helper_name(df.columns, "slot")
    return (
        df.where(keys_present(keys, time_col))
        .groupBy(*[col(k) for k in keys], slot_start(time_col, grain).alias(slot))
        .agg(F.max(col(time_col)).alias(time_col))
        .drop(slot)
    )


def join_latest_times(
    df: DataFrame,
    latest: DataFrame,
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
) -> DataFrame:
    """Rows of ``df`` whose (keys, time) occurs in ``latest``; columns and multiplicity kept.

    ``latest`` has one row per (keys, time), so a semi-join never multiplies rows.
    """
    on = [*keys, time_col]
    joined = df.join(latest.select(*[col(c) for c in on]), on=on, how="left_semi")
    return joined.select(*[col(c) for c in df.columns])


def thinning_dropped_series(
    df: DataFrame,
    keys: Sequence[str] = ("host",),
    series: Sequence[str] = ("cpu",),
    time_col: str = "time",
    grain: timedelta = MINUTE,
) -> DataFrame:
    """Rows that are the latest of their own (keys, series, minute) yet older than the
    latest of their (keys, minute): the samples host-level thinning drops.

    Both maxima are windows over the same (keys, minute) partitioning, so this
    costs one shuffle.
    """
    slot = helper_name(df.columns, "slot")
    host_max = helper_name([*df.columns, slot], "host_max")
    series_max = helper_name([*df.columns, slot, host_max], "series_max")
    # One slot column shared by both windows: the (keys, slot) partitioning of
    # the first then also serves the second, finer one, with no second shuffle.
    by_host = Window.partitionBy(*[col(k) for k in keys], F.col(slot))
    by_series = Window.partitionBy(*[col(k) for k in keys], F.col(slot), *[col(s) for s in series])
    return (
        df.where(keys_present([*keys, *series], time_col))
        .withColumn(slot, slot_start(time_col, grain))
        .withColumn(host_max, F.max(col(time_col)).over(by_host))
        .withColumn(series_max, F.max(col(time_col)).over(by_series))
        .where((col(time_col) == F.col(series_max)) & (col(time_col) < F.col(host_max)))
        .drop(slot, host_max, series_max)
    )

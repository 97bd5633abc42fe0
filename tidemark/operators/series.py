"""What the values of single series tell: spans of one state, counter rates, and when a disk is full.

A series can hold a large share of all rows, so states and counters are first
worked through day by day, each day of a series in a task of its own. Only a few
rows per day are then put in order over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import col, epoch_micros, ntz_literal, slot_start
from tidemark.operators.downsample import TEN_MINUTES
from tidemark.operators.schema import helper_name
from tidemark.operators.thinning import keys_present

DAY = timedelta(days=1)
MICROS_PER_DAY = 86_400_000_000


def _runs(rows: DataFrame, within: Sequence[str], value: str, start: str, checks: Column, run: str) -> DataFrame:
    """Join neighbouring ``rows`` of equal ``value``, in the order of ``start``, among those equal in ``within``."""
    order = Window.partitionBy(*[col(c) for c in within]).orderBy(col(start))
    changed = ~F.lag(col(value)).over(order).eqNullSafe(col(value))
    return (
        rows.withColumn(run, changed.cast("long")).withColumn(run, F.sum(run).over(order))
        .groupBy(*[col(c) for c in within], F.col(run))
        .agg(F.min(col(start)).alias(start), F.first(col(value)).alias(value), checks.alias("checks"))
        .drop(run)
    )


def state_intervals(
    df: DataFrame, series: Sequence[str] = ("host", "service"), state: str = "state", time_col: str = "time"
) -> DataFrame:
    """``(series..., start_time, state, end_time, checks)``: the spans in which a series stayed in one state.

    States count as equal whatever their case and the blanks around them. Where
    checks of one time differ, the last state in binary order holds. ``end_time`` is the
    next span's start, null for the last span, and ``checks`` counts distinct
    times. Rows with a null in any of the columns are left out.
    """
    names = [*series, state, time_col]
    day, run = helper_name(names, "day"), helper_name(names, "run")
    rows = df.where(keys_present([*series, state], time_col)).select(
        *[col(c) for c in series], F.lower(F.trim(col(state))).alias("state"), col(time_col).alias("start_time"))
    by_day = [*series, day]
    checked = (
        rows.withColumn(day, slot_start("start_time", DAY)).repartition(*[col(c) for c in by_day])
        .groupBy(*[col(c) for c in by_day], "start_time").agg(F.max("state").alias("state"))
    )
    daily = _runs(checked, by_day, "state", "start_time", F.count("*"), run).drop(day)
    spans = _runs(daily, series, "state", "start_time", F.sum("checks"), run)
    following = Window.partitionBy(*[col(c) for c in series]).orderBy("start_time")
    return spans.select(*[col(c) for c in series], "start_time", "state", F.lead("start_time").over(following).alias("end_time"), "checks")


def counter_rates(
    df: DataFrame, counters: Sequence[str], interval: timedelta = TEN_MINUTES, keys: Sequence[str] = ("host",), time_col: str = "time"
) -> DataFrame:
    """``(keys..., time, <counter>_per_second...)``: mean growth of ever-growing counters per bin.

    Every value is set against the one before it, however long ago, and counts in the
    bin of the later one. A value below the one before it means that the counter
    began anew: that step has no rate. At equal times the greatest value counts.
    Bins without any rate are left out.
    """
    names = [*keys, time_col, *counters]
    day, at = helper_name(names, "day"), helper_name(names, "at")
    known = {c: helper_name(names, f"known_{i}") for i, c in enumerate(counters)}
    earlier = {c: helper_name(names, f"earlier_{i}") for i, c in enumerate(counters)}
    by_day = [*keys, day]
    points = (
        df.where(keys_present(keys, time_col)).select(*[col(c) for c in names])
        .withColumn(day, slot_start(time_col, DAY)).repartition(*[col(c) for c in by_day])
        .groupBy(*[col(c) for c in by_day], col(time_col)).agg(*[F.max(col(c)).alias(c) for c in counters])
        .withColumn(at, epoch_micros(time_col))
        .select("*", *[F.when(col(c).isNotNull(), F.struct(F.col(at).alias("at"), col(c).alias("value"))).alias(known[c]) for c in counters])
    )
    # The last values of the days before a day: one row per key and day is all that is ordered over the whole series.
    days = Window.partitionBy(*[col(k) for k in keys]).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        points.groupBy(*[col(c) for c in by_day]).agg(*[F.max(known[c]).alias(known[c]) for c in counters])
        .select(*[col(c) for c in by_day], *[F.last(known[c], ignorenulls=True).over(days).alias(earlier[c]) for c in counters])
    )
    in_day = Window.partitionBy(*[col(c) for c in by_day]).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    steps = points.join(carried, by_day).select(
        *[col(k) for k in keys], col(time_col), at, *known.values(),
        *[F.coalesce(F.last(known[c], ignorenulls=True).over(in_day), earlier[c]).alias(earlier[c]) for c in counters])

    def rate(c: str) -> Column:
        now, before = F.col(known[c]), F.col(earlier[c])
        return F.when(now["value"] >= before["value"], (now["value"] - before["value"]) / ((now["at"] - before["at"]) / 1e6))

    rates = steps.select(*[col(k) for k in keys], col(time_col), *[rate(c).cast("double").alias(f"{c}_per_second") for c in counters])
    found = [f"{c}_per_second" for c in counters]
    return (
        rates.dropna("all", subset=[f"`{c}`" for c in found])
        .groupBy(*[col(k) for k in keys], slot_start(time_col, interval).alias(time_col)).agg(*[F.avg(col(c)).alias(c) for c in found])
    )


def full_forecast(
    df: DataFrame, now: datetime, used: str = "used", total: str = "total", series: Sequence[str] = ("host", "path"), time_col: str = "time"
) -> DataFrame:
    """``(series..., samples, last_time, bytes_per_day, days_left)``: when a straight line through ``used`` meets ``total``.

    ``days_left`` counts from the last sample and is 0 if the line is there
    already. It is null if the line doesn't rise or no total is known. Series with fewer than two distinct times are left out.
    Times are whole microseconds from ``now``, which keeps the sums small and so exact.
    """
    micros = (epoch_micros(time_col) - epoch_micros(ntz_literal(now))).cast("double")
    rows = df.where(keys_present([*series, used], time_col)).select(
        *[col(c) for c in series], col(time_col).alias("last_time"), micros.alias("x"),
        col(used).cast("double").alias("y"), col(total).cast("double").alias("full"))
    lines = rows.groupBy(*[col(c) for c in series]).agg(
        F.count("*").alias("samples"), F.max("last_time").alias("last_time"), F.min("x").alias("first"), F.max("x").alias("last"),
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.min("y").alias("least"), F.max("y").alias("most"),
        F.regr_slope("y", "x").alias("slope"), F.max("full").alias("full"),
    ).where("first < last")
    level = F.col("least") == F.col("most")
    slope = F.when(level, 0.0).otherwise(F.col("slope"))
    reached = F.when(level, F.col("least")).otherwise(F.col("y") + F.col("slope") * (F.col("last") - F.col("x")))
    lines = lines.withColumn("bytes_per_day", slope * MICROS_PER_DAY).withColumn("reached", reached)
    return lines.select(
        *[col(c) for c in series], "samples", "last_time", "bytes_per_day",
        F.when(F.col("reached") >= F.col("full"), 0.0)
        .when(F.col("bytes_per_day") > 0, (F.col("full") - F.col("reached")) / F.col("bytes_per_day")).alias("days_left"),
    )

"""Which rollup bins rows fall in, and those bins computed anew.

Samples can arrive hours or days after the bins around them were stored. Only
the bins they fall in have to be redone, from all rows known by then.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import col, ntz_literal, slot_start
from tidemark.operators.downsample import RETENTION, TEN_MINUTES, downsample, retention_filter
from tidemark.operators.schema import helper_name
from tidemark.operators.thinning import keys_present, last_per_minute


def bins_of(
    rows: DataFrame,
    now: datetime,
    interval: timedelta = TEN_MINUTES,
    retention: timedelta = RETENTION,
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
) -> DataFrame:
    """``(keys..., time)``: every bin that retained ``rows`` fall in, once; ``time`` is the bin's start."""
    kept = retention_filter(rows, now, retention, time_col).where(keys_present(keys, time_col))
    return kept.select(*[col(k) for k in keys], slot_start(time_col, interval).alias(time_col)).distinct()


def redo_bins(
    rows: DataFrame,
    bins: DataFrame,
    now: datetime,
    interval: timedelta = TEN_MINUTES,
    retention: timedelta = RETENTION,
    agg: str = "mean",
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
) -> DataFrame:
    """The rollup of ``rows`` for the listed ``bins`` only; bins left incomplete are missing from it.

    The bin is one of the keys all the way, so the rows are shuffled once: the
    join with the bins, thinning and the means all use that partitioning. The
    time span of the bins reaches the scan as a filter.
    """
    first, last = bins.agg(F.min(col(time_col)), F.max(col(time_col))).first()
    kept = retention_filter(rows, now, retention, time_col).where(keys_present(keys, time_col))
    if first is not None:
        kept = kept.where((col(time_col) >= ntz_literal(first)) & (col(time_col) < ntz_literal(last + interval)))
    start = helper_name(rows.columns, "bin")
    on = [*keys, start]
    touched = kept.withColumn(start, slot_start(time_col, interval)).join(
        bins.withColumnRenamed(time_col, start), on, "left_semi")
    return downsample(last_per_minute(touched, on, time_col), interval, agg, on, time_col).drop(start)

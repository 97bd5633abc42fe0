"""A rollup that emits each bin once, when the event-time watermark passes its end.

Three chained stateful aggregations in append mode: per series and exact
time (sums and counts of each field, so tied rows add up), per series and
minute (the values at the minute's latest time), per series and bin (means).
Rows later than the watermark are dropped by Spark. The watermark needs a
TIMESTAMP, so the UTC TIMESTAMP_NTZ time is turned into the instant it names.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import col, from_event_time, to_event_time
from tidemark.operators.downsample import clean_value
from tidemark.operators.schema import field_plan
from tidemark.operators.thinning import keys_present


def _interval(td: timedelta) -> str:
    return f"{int(td.total_seconds() * 1_000_000)} microseconds"


def watermarked_rollup(
    stream: DataFrame,
    delay: timedelta = timedelta(days=3),
    interval: timedelta = timedelta(minutes=10),
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
) -> DataFrame:
    """Streaming means of every numeric field per key and bin over thinned rows; append mode."""
    plan = field_plan(stream.schema, time_col, keys)
    fields = plan.numeric
    types = {f.name: f.dataType for f in stream.schema.fields}
    et = "_event_time"
    s = {f: f"_sum_{i}" for i, f in enumerate(fields)}
    n = {f: f"_cnt_{i}" for i, f in enumerate(fields)}
    kcols = [col(k) for k in keys]
    per_time = (
        stream.where(keys_present(keys, time_col))
        .withColumn(et, to_event_time(time_col))
        .withWatermark(et, _interval(delay))
        .groupBy(*kcols, F.col(et))
        .agg(
            *[F.sum(clean_value(f, types[f])).alias(s[f]) for f in fields],
            *[F.count(clean_value(f, types[f])).alias(n[f]) for f in fields],
        )
    )
    per_minute = per_time.groupBy(*kcols, F.window(F.col(et), "1 minute").alias("_minute")).agg(
        F.max_by(F.struct(*[F.col(c) for c in (*s.values(), *n.values())]), F.col(et)).alias("_last")
    )
    per_bin = per_minute.groupBy(
        *kcols, F.window(F.window_time("_minute"), _interval(interval)).alias("_bin")
    ).agg(*[(F.sum(f"_last.{s[f]}") / F.sum(f"_last.{n[f]}")).alias(f) for f in fields])
    return per_bin.select(*kcols, from_event_time(F.col("_bin.start")).alias(time_col), *[col(f) for f in fields])

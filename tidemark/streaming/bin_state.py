"""Streaming rollup with the minutes of each series kept in Spark's state store.

Each (series key, day) holds, for every minute seen so far, the minute's latest
time and the per-field sums and counts of the rows at that time. A new row for a
minute replaces that minute's entry when it is later, adds to it when it ties,
and is ignored when it is earlier: exactly the thinning rule, applied
incrementally. The means of a bin follow from its minutes.

So a micro-batch touches only the state of the days its rows fall in (a
key-value lookup in the state store), whatever the table size, and emits the
bins it changed (update mode). The per-key logic needs "latest time wins, ties
add up", which no built-in streaming aggregate expresses, so it runs as an
Arrow-batched ``applyInPandasWithState`` function over small, bounded state:
at most one entry per minute of a day. A call has a fixed cost, so one call
handles all bins of a day at once.

Rows may arrive as late as the retention window reaches back. For the watermark
no row counts as later than ``now``, so a clock that runs ahead drops nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemark.functions.timecols import col, epoch_micros, micros_to_ntz, ntz_literal, retention_cutoff, to_event_time, width_micros
from tidemark.operators.downsample import clean_value
from tidemark.operators.thinning import keys_present

MINUTE_US, DAY_US = 60_000_000, 86_400_000_000

#: Arrays as bytes: the latest time of each minute, and per minute and field the sum and count at that time.
STATE_SCHEMA = StructType([StructField(name, BinaryType()) for name in ("latest", "sums", "counts")])


def _updater(keys: Sequence[str], fields: Sequence[str], width_us: int, span_us: int, lateness_ms: int):
    # Inside, so that it goes to the tasks with the function that calls it.
    def latest_per_minute(times: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One entry per minute, in order: its latest time, and the sums and counts of all entries at that time."""
        if not len(times):
            return times, sums, counts
        order = np.argsort(times, kind="stable")
        times = times[order]
        ends = np.append(np.flatnonzero(np.diff(times // MINUTE_US)), len(times) - 1)
        latest = times[ends]
        kept = times == np.repeat(latest, np.diff(ends, prepend=-1))
        starts = np.searchsorted(times[kept], latest)
        return latest, np.add.reduceat(sums[order[kept]], starts), np.add.reduceat(counts[order[kept]], starts)

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        packed = state.get if state.exists else (b"", b"", b"")
        latest = np.frombuffer(packed[0], dtype=np.int64)
        shape = (len(latest), len(fields))
        sums, counts = np.frombuffer(packed[1]).reshape(shape), np.frombuffer(packed[2], dtype=np.int64).reshape(shape)
        changed = np.empty(0, dtype=np.int64)
        for pdf in batches:
            times, values = pdf["_t"].to_numpy(dtype=np.int64), pdf[list(fields)].to_numpy(dtype=float)
            there = ~np.isnan(values)
            changed = np.union1d(changed, times - times % width_us)
            latest, sums, counts = latest_per_minute(
                np.append(latest, times),
                np.concatenate([sums, np.where(there, values, 0.0)]),
                np.concatenate([counts, there.astype(np.int64)]),
            )
        state.update((latest.tobytes(), sums.tobytes(), counts.tobytes()))
        state.setTimeoutTimestamp((int(key[-1]) + span_us) // 1000 + lateness_ms)
        starts = np.searchsorted(latest, changed)
        ends = np.searchsorted(latest, changed + width_us)
        total = lambda of: np.array([of[a:b].sum(axis=0) for a, b in zip(starts, ends)]).reshape(len(changed), len(fields))
        n = total(counts)
        means = np.divide(total(sums), n, out=np.full(n.shape, np.nan), where=n > 0)
        out = {k: [v] * len(changed) for k, v in zip(keys, key)} | {"_bin": changed}
        yield pd.DataFrame(out | {f: means[:, i] for i, f in enumerate(fields)})

    return update


def stateful_bin_means(
    stream: DataFrame,
    fields: Sequence[str],
    now: datetime,
    retention: timedelta = timedelta(days=29),
    interval: timedelta = timedelta(minutes=10),
    lateness: timedelta | None = None,
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
) -> DataFrame:
    """Streaming ``keys..., time, <mean of each field>`` of every bin a micro-batch changed.

    Means are over each minute's latest rows (ties included) inside the
    retention window; a mean is null while its bin has no value for it. Use
    with output mode ``update`` and upsert the rows by (keys, time).
    """
    lateness = lateness or retention + interval
    width_us = width_micros(interval)
    if width_us % MINUTE_US != 0:
        raise ValueError("streaming bins must be whole minutes")
    # The bins of about a day share one state.
    span_us = width_us * max(1, DAY_US // width_us)
    types = {f.name: f.dataType for f in stream.schema.fields}
    t_us = epoch_micros(time_col)
    rows = (
        stream.where(keys_present(keys, time_col) & (col(time_col) > retention_cutoff(now, retention)))
        .select(
            *[col(k) for k in keys],
            t_us.alias("_t"),
            (t_us - F.pmod(t_us, F.lit(span_us))).alias("_span"),
            *[clean_value(f, types[f]).alias(f) for f in fields],
        )
        .withColumn("_event_time", F.least(F.timestamp_micros(F.col("_t")), to_event_time(ntz_literal(now))))
        .withWatermark("_event_time", f"{int(lateness.total_seconds())} seconds")
    )
    out_schema = StructType(
        [*[StructField(k, StringType()) for k in keys], StructField("_bin", LongType())]
        + [StructField(f, DoubleType()) for f in fields]
    )
    lateness_ms = int(lateness.total_seconds() * 1000)
    means = rows.groupBy(*[col(k) for k in keys], F.col("_span")).applyInPandasWithState(
        _updater(keys, fields, width_us, span_us, lateness_ms),
        out_schema,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return means.select(*[col(k) for k in keys], micros_to_ntz(F.col("_bin")).alias(time_col), *[col(f) for f in fields])

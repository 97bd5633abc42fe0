"""Randomized checks against a plain-Python brute force, over any partitioning of the input."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tests.conftest import as_multiset, norm_rows
from tidemark.plans.measurement import downsample_measurement
from tidemark.operators.thinning import last_per_minute

NOW = datetime(2024, 1, 31, 12)
CUTOFF = NOW - timedelta(days=29)
SCHEMA = StructType(
    [
        StructField("time", TimestampNTZType()),
        StructField("host", StringType()),
        StructField("v", DoubleType()),
        StructField("n", LongType()),
    ]
)
BASE = datetime(2024, 1, 2, 11, 50)
# The window straddles the retention cutoff (2024-01-02 12:00:00).

rows_strategy = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=40 * 60_000_000 - 1).map(lambda us: BASE + timedelta(microseconds=us)),
        st.sampled_from(["a", "A", "a ", "b,=c", None]),
        st.sampled_from([1.0, -2.5, 3.25, None, float("nan")]),
        st.sampled_from([1, 7, None]),
    ),
    max_size=60,
).map(lambda rows: rows + rows[: len(rows) // 5])  # some exact repeats


def brute_thin(rows):
    latest = {}
    for t, h, _, _ in rows:
        if h is None:
            continue
        k = (h, t.replace(second=0, microsecond=0))
        latest[k] = max(latest.get(k, t), t)
    return [r for r in rows if r[1] is not None and r[0] == latest[(r[1], r[0].replace(second=0, microsecond=0))]]


def brute_rollup(rows):
    bins = defaultdict(lambda: ([], []))
    for t, h, v, n in brute_thin(rows):
        if t <= CUTOFF:
            continue
        start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0)
        vs, ns = bins[(h, start)]
        if v is not None and not math.isnan(v):
            vs.append(v)
        if n is not None:
            ns.append(float(n))
    out = []
    for (h, start), (vs, ns) in bins.items():
        if vs and ns:
            out.append((h, start, sum(vs) / len(vs), sum(ns) / len(ns)))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5))
def test_thinning_and_rollup_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    assert as_multiset(norm_rows(last_per_minute(df).collect())) == as_multiset(norm_rows(brute_thin(rows)))
    got = downsample_measurement(df, NOW).collect()
    assert as_multiset(norm_rows(got)) == as_multiset(norm_rows(brute_rollup(rows)))

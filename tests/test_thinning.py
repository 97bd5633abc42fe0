"""Thinning and rollups on small hand-built rows, including odd ones."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tests.conftest import as_multiset, norm_rows
from tidemark.operators.downsample import downsample, retention_filter
from tidemark.operators.thinning import (
    join_latest_times,
    last_per_minute,
    latest_time_per_minute,
    thinning_dropped_series,
)
from tidemark.plans.measurement import downsample_measurement

NOW = datetime(2024, 1, 31, 12, 0, 0)
SCHEMA = StructType(
    [
        StructField("time", TimestampNTZType()),
        StructField("host", StringType()),
        StructField("core", StringType()),
        StructField("usage", DoubleType()),
        StructField("procs", LongType()),
    ]
)


def t(hms: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-02 {hms}")


HAND_ROWS = [
    (t("12:00:00"), "a", "c0", 99.0, 9),          # at the cutoff: dropped by retention
    (t("12:01:10"), "a", "c0", 100.0, 100),       # not last in its minute
    (t("12:01:50"), "a", "c0", 10.0, 1),          # tie, kept
    (t("12:01:50"), "a", "c1", 20.0, 2),          # tie, kept
    (t("12:09:59.999999"), "a", "c0", 60.0, None),  # still in the 12:00 bin
    (t("12:10:00"), "a", "c0", 7.0, 4),           # opens the 12:10 bin
    (t("12:35:00"), "a", "c0", 5.0, None),        # bin without a procs mean
    (t("12:01:20"), "b", "c0", 1.0, 1),
    (t("12:02:20"), "b", "c0", float("nan"), 2),  # NaN is skipped
    (t("12:03:00"), None, "c0", 50.0, 5),         # null host
]


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(HAND_ROWS, SCHEMA)


def test_hand_case_counts(hand):
    thinned = last_per_minute(hand)
    assert thinned.count() == 8
    assert retention_filter(thinned, NOW).count() == 7


def test_hand_case_rollup(hand):
    out = downsample_measurement(hand, NOW)
    got = as_multiset(norm_rows(out.collect()))
    assert got == as_multiset(
        norm_rows(
            [
                ("a", t("12:00:00"), 30.0, 1.5),
                ("a", t("12:10:00"), 7.0, 4.0),
                ("b", t("12:00:00"), 1.0, 1.5),
            ]
        )
    )
    assert out.columns == ["host", "time", "usage", "procs"]


def test_ties_and_repeats_are_kept(spark):
    rows = [
        (t("10:00:30"), "h", "c0", 1.0, 1),
        (t("10:00:30"), "h", "c0", 1.0, 1),  # exact repeat
        (t("10:00:30"), "h", "c1", 2.0, 1),
        (t("10:00:10"), "h", "c2", 3.0, 1),  # core whose last sample is earlier
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = last_per_minute(df).collect()
    assert len(kept) == 3
    assert {r.core for r in kept} == {"c0", "c1"}
    dropped = thinning_dropped_series(df, series=("core",)).collect()
    assert [r.core for r in dropped] == ["c2"]


def test_hosts_compare_as_exact_text(spark):
    rows = [
        (t("10:00:30"), "web 1,a=b", "c0", 1.0, 1),
        (t("10:00:40"), "web 1,a=b ", "c0", 2.0, 1),  # trailing blank: another host
        (t("10:00:50"), "WEB 1,A=B", "c0", 3.0, 1),  # upper case: another host
        (t("10:00:20"), "wëb", "c0", 4.0, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert last_per_minute(df).count() == 4


def test_semi_join_equals_window(spark, hand):
    a = join_latest_times(hand, latest_time_per_minute(hand))
    b = last_per_minute(hand)
    assert a.columns == hand.columns
    assert as_multiset(norm_rows(a.collect())) == as_multiset(norm_rows(b.collect()))


def test_thinning_is_idempotent_and_commutes_with_retention(hand):
    once = last_per_minute(hand)
    twice = last_per_minute(once)
    assert as_multiset(norm_rows(once.collect())) == as_multiset(norm_rows(twice.collect()))
    for cut in [t("12:01:30"), t("12:01:50"), t("12:09:00")]:
        a = last_per_minute(retention_filter(hand, cut, timedelta(0)))
        b = retention_filter(last_per_minute(hand), cut, timedelta(0))
        assert as_multiset(norm_rows(a.collect())) == as_multiset(norm_rows(b.collect()))


def test_minute_is_independent_of_session_zone(spark):
    # 2024-03-10 02:30:15 does not exist in New York; it must still floor to 02:30:00.
    rows = [(datetime(2024, 3, 10, 2, 30, 15), "a", "c0", 1.0, 1), (datetime(2024, 3, 10, 2, 30, 45), "a", "c0", 2.0, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = last_per_minute(df).collect()
    assert [r.usage for r in kept] == [2.0]
    bins = downsample(df, timedelta(minutes=10)).collect()
    assert bins[0].time == datetime(2024, 3, 10, 2, 30, 0)


def test_all_null_field_empties_rollup(spark):
    rows = [(t("10:00:30"), "h", "c0", 1.0, None), (t("10:11:30"), "h", "c0", 2.0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert downsample(df).count() == 0
    assert downsample(df, drop_incomplete=False).count() == 2


def test_odd_column_names(spark):
    schema = StructType(
        [
            StructField("time", TimestampNTZType()),
            StructField("host", StringType()),
            StructField("a.b", DoubleType()),
            StructField("% x", DoubleType()),
        ]
    )
    rows = [(t("10:00:30"), "h", 1.0, 2.0), (t("10:00:30"), "h", 3.0, None)]
    out = downsample(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1
    assert out[0]["a.b"] == 2.0 and out[0]["% x"] == 2.0


def test_boolean_beside_numeric_is_averaged_but_never_drops(spark):
    from pyspark.sql.types import BooleanType

    schema = StructType(
        [
            StructField("time", TimestampNTZType()),
            StructField("host", StringType()),
            StructField("v", DoubleType()),
            StructField("ok", BooleanType()),
        ]
    )
    rows = [(t("10:00:30"), "h", 1.0, True), (t("10:01:30"), "h", 3.0, False), (t("10:12:00"), "h", 5.0, None)]
    out = {r.time: r for r in downsample(spark.createDataFrame(rows, schema)).collect()}
    assert out[t("10:00:00")].ok == 0.5
    assert out[t("10:10:00")].ok is None and out[t("10:10:00")].v == 5.0


def test_max_skips_nan(spark):
    rows = [(t("10:00:30"), "h", "c0", float("nan"), 1), (t("10:00:30"), "h", "c1", 3.0, 7)]
    out = downsample(spark.createDataFrame(rows, SCHEMA), agg="max").collect()
    assert out[0].usage == 3.0 and out[0].procs == 7.0
    with pytest.raises(ValueError):
        downsample(spark.createDataFrame(rows, SCHEMA), agg="median")


def test_odd_tables_roll_up(spark):
    from tests.conftest import data_dir

    cpu = spark.read.parquet(f"{data_dir('odd')}/cpu.parquet")
    out = downsample_measurement(cpu, datetime(2026, 12, 20, 6))
    for r in out.collect():
        assert r.host is not None
        assert all(v is not None and not math.isnan(v) for v in r[2:])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu", "America/St_Johns", "Pacific/Chatham"])
def test_time_functions_ignore_session_zone(spark, zone):
    from tidemark.functions.timecols import epoch_micros, from_event_time, time_bin, to_event_time, truncate_minute

    times = [
        datetime(2024, 3, 10, 2, 30, 15, 123456),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(1986, 1, 1, 0, 10, 0),
        datetime(2026, 11, 1, 1, 59, 59, 999999),
    ]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = df.select(
            epoch_micros("t").alias("us"),
            truncate_minute("t").alias("m"),
            time_bin("t", timedelta(minutes=7)).alias("b7"),
            from_event_time(to_event_time("t")).alias("back"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for t, r in zip(times, rows):
        us = (t - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        assert r.us == us
        assert r.m == t.replace(second=0, microsecond=0)
        assert r.b7 == datetime(1970, 1, 1) + timedelta(microseconds=us - us % 420_000_000)
        assert r.back == t

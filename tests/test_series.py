"""Spans of states, counter rates and disk forecasts on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tidemark.operators.series import counter_rates, full_forecast, state_intervals

START = datetime(2026, 12, 1, 23, 50)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def test_states_join_over_midnight_and_repeats(spark):
    rows = [
        ("a", "db", at(0), "Active "), ("a", "db", at(5), "ACTIVE"), ("a", "db", at(5), "active"),
        ("a", "db", at(15), " active"), ("a", "db", at(3000), "failed"), ("a", "db", at(3000), "active"),
        ("a", "db", at(3001), "active"), ("a", "web", at(1), ""), ("a", None, at(2), "active"), (None, "db", at(2), "failed"), ("a", "db", at(7), None),
    ]
    df = spark.createDataFrame(rows, "host string, service string, time timestamp_ntz, state string")
    for given in (df, df.union(df)):
        assert sorted(tuple(r) for r in state_intervals(given).collect()) == [
            ("a", "db", at(0), "active", at(3000), 3), ("a", "db", at(3000), "failed", at(3001), 1),
            ("a", "db", at(3001), "active", None, 1), ("a", "web", at(1), "", None, 1)]
    assert state_intervals(df.limit(0)).collect() == []


def test_rates_bridge_gaps_days_and_resets(spark):
    rows = [
        ("a", at(0), 100, None), ("a", at(1), 160, 5), ("a", at(1), 150, 5), ("a", at(2), None, 65),
        ("a", at(2881), 160 + 2880 * 60, None),  # two days later, and the value before is not in the row before
        ("a", at(2882), 7, None), ("a", at(2883), 67, 65), (None, at(1), 1, 1), ("b", at(0), 1, 1),
    ]
    df = spark.createDataFrame(rows, "host string, time timestamp_ntz, `n.x` long, m long")
    for given in (df, df.union(df)):
        found = {(r[0], r[1]): (r[2], r[3]) for r in counter_rates(given, ["n.x", "m"]).collect()}
        # The counter that fell to 7 was reset: that step has no rate.
        assert found == {("a", START): (1.0, 1.0), ("a", at(2880)): (1.0, 0.0)}


def test_one_shuffle_carries_the_raw_counters(spark):
    df = spark.createDataFrame([("a", at(0), 1)], "host string, time timestamp_ntz, n long")
    plan = counter_rates(df, ["n"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") <= 2  # one for each use of the points; equal shuffles run once


def test_forecast_of_rising_level_and_full_disks(spark):
    day = lambda n: START + timedelta(days=n)
    rows = [
        *[("a", "/", day(n), 10 * n, 100) for n in range(4)], *[("a", "/flat", day(n), 5, 9) for n in range(2)],
        *[("a", "/full", day(n), 9, 9) for n in range(2)], *[("a", "/shrinks", day(n), 9 - n, 10) for n in range(2)],
        *[("a", "/unknown", day(n), n, None) for n in range(2)], ("a", "/once", day(0), 1, 2), ("a", "/once", day(0), 2, 2),
    ]
    df = spark.createDataFrame(rows, "host string, path string, time timestamp_ntz, used long, total long")
    found = {r.path: (r.samples, r.last_time, pytest.approx(r.bytes_per_day), r.days_left) for r in full_forecast(df, day(9)).collect()}
    assert found == {
        "/": (4, day(3), 10, pytest.approx(7)), "/flat": (2, day(1), 0, None), "/full": (2, day(1), 0, 0),
        "/shrinks": (2, day(1), -1, None), "/unknown": (2, day(1), 1, None)}

"""Late bins, archives and audits. All rows are made up for the tests unless they come from the test tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.conftest import as_multiset, norm_rows
from tidemark.functions.timecols import col
from tidemark.plans.measurement import downsample_measurement
from tidemark.plans.settings import RunSettings
from tidemark.plans.upkeep import audit_rollup, refresh_rollup
from tidemark.sinks.archive import SampleArchive
from tidemark.sinks.store import RollupStore
from tidemark.sources.bucket import Bucket

NOW = datetime(2026, 12, 20, 6)
SETTINGS = RunSettings(now=NOW)
SCHEMA = "host string, time timestamp_ntz, run int, v double, w double"


def at(day: int, minute: float) -> datetime:
    return datetime(2026, 12, day) + timedelta(minutes=minute)


def held(df) -> list:
    return as_multiset(norm_rows(df.collect()))


def test_late_rows_change_their_bins_only(spark, tmp_path):
    first = [("a", at(1, 0), 1, 1.0, 1.0), ("a", at(1, 10), 1, 2.0, 2.0), ("b", at(1, 0), 1, 3.0, 3.0), ("c", at(2, 0), 1, 4.0, 4.0)]
    late = [
        ("a", at(1, 1), 2, 5.0, 5.0),  # joins a stored bin
        ("b", at(1, 0.5), 2, 9.0, None),  # supersedes the only whole row of its bin
        ("d", at(1, 3), 2, 6.0, 6.0),  # a new host
        ("c", datetime(2026, 11, 1), 2, 7.0, 7.0), (None, at(1, 3), 2, 8.0, 8.0),  # expired, and without host
    ]
    rows = spark.createDataFrame([*first, *late], SCHEMA)
    store = RollupStore(spark, str(tmp_path))
    refresh_rollup(store, "t", rows.where("run = 1"), col("run") == 1, SETTINGS)
    # A value only the store has shows whether a bin was redone.
    store.upsert("t", store.read("t").where("host in ('a', 'c')").withColumn("w", F.lit(-1.0)))
    for _ in range(2):
        refresh_rollup(store, "t", rows, col("run") == 2, SETTINGS)
        assert sorted((r.host, r.time, r.v, r.w) for r in store.read("t").collect()) == [
            ("a", at(1, 0), 3.0, 3.0), ("a", at(1, 10), 2.0, -1.0), ("c", at(2, 0), 4.0, -1.0), ("d", at(1, 0), 6.0, 6.0)]
    refresh_rollup(store, "t", rows, col("run") == 3, SETTINGS)
    assert store.read("t").count() == 4


def test_redone_bins_take_one_shuffle_of_the_rows(spark, sf0001):
    from tidemark.operators.late_rows import bins_of, redo_bins

    cpu = Bucket(spark, sf0001).scan_measurement("cpu")
    bins = bins_of(cpu.where("cpu = 'cpu0'"), NOW)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = redo_bins(cpu, bins, NOW)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    raw_side = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(raw_side) == 2  # one of the rows, one of the bins


def test_archive_replaces_minutes_and_survives_repeats(spark, tmp_path):
    schema = "time timestamp_ntz, host string, v double"
    df = lambda *rows: spark.createDataFrame(list(rows), schema)
    archive = SampleArchive(spark, str(tmp_path))
    archive.merge("t", df((at(1, 0), "a", 1.0), (at(1, 0.5), "a", 2.0), (at(1, 0.5), "a", 2.0), (at(1, 1), "a", 3.0), (at(2, 0), "a", 4.0)))
    later = df((at(1, 0.7), "a", 5.0), (at(1, 0.7), "a", 6.0), (at(1, 0), "A", 7.0), (at(1, 0), None, 8.0))
    for _ in range(2):
        archive.merge("t", later)
        assert held(archive.read("t").select("time", "host", "v")) == held(df(
            (at(1, 0.7), "a", 5.0), (at(1, 0.7), "a", 6.0), (at(1, 1), "a", 3.0), (at(2, 0), "a", 4.0), (at(1, 0), "A", 7.0)))
    files = list(tmp_path.rglob("*.parquet"))
    assert files and all(".gz." in f.name for f in files)


def test_audit_after_a_write_finds_unbacked_bins_only(spark, sf0001, tmp_path):
    bucket = Bucket(spark, sf0001)
    store = RollupStore(spark, str(tmp_path))
    store.replace("t", bucket.read("cpu_mean_downsampled"))
    cpu = bucket.scan_measurement("cpu")
    before = {r.finding for r in audit_rollup(cpu, store.read("t"), SETTINGS).collect()}
    assert "missing" in before
    store.upsert("t", downsample_measurement(cpu, NOW))
    assert {r.finding for r in audit_rollup(cpu, store.read("t"), SETTINGS).collect()} <= {"unbacked"}

"""A whole-bucket run over a small bucket built here: statuses, failures, reruns and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset, norm_rows
from tidemark.plans.bucket_run import BucketRun, RunStopped
from tidemark.plans.settings import RunSettings
from tidemark.sinks.store import RollupStore
from tidemark.sources.bucket import Bucket

NOW = datetime(2024, 1, 31, 12, 0, 0)


@pytest.fixture(scope="module")
def bucket_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("bucket")
    base = datetime(2024, 1, 20, 8, 0, 0)
    rows = [(base + timedelta(seconds=20 * i), f"h{i % 3}", float(i % 7), i) for i in range(300)]
    cpu = spark.createDataFrame(rows, "time timestamp_ntz, host string, usage double, procs bigint")
    cpu.write.parquet(f"{root}/cpu.parquet")
    cpu.select("time", "host", F.col("usage").cast("string").alias("message"), (F.col("procs") % 2 == 0).alias("alarm")) \
        .write.parquet(f"{root}/status.parquet")
    cpu.select((F.col("time") - F.expr("INTERVAL 20 DAYS")).alias("time"), "host", "usage").write.parquet(f"{root}/stale.parquet")
    cpu.select("time", "usage").write.parquet(f"{root}/no_host.parquet")
    stored = spark.createDataFrame(
        [("h0", datetime(2023, 12, 1, 0, 0), 1.0, 1.0), ("h1", datetime(2024, 1, 20, 8, 0), -1.0, -1.0)],
        "host string, time timestamp_ntz, usage double, procs double",
    )
    stored.write.parquet(f"{root}/cpu_mean_downsampled.parquet")
    listing = [
        ("public", "iox", "cpu", "BASE TABLE"),
        ("public", "iox", "status", "BASE TABLE"),
        ("public", "iox", "stale", "BASE TABLE"),
        ("public", "iox", "no_host", "BASE TABLE"),
        ("public", "iox", "missing", "BASE TABLE"),
        ("public", "iox", "win_process", "BASE TABLE"),
        ("public", "iox", "cpu_mean_downsampled", "BASE TABLE"),
        ("public", "IOX", "cpu", "BASE TABLE"),
        ("public", "system", "queries", "BASE TABLE"),
    ]
    spark.createDataFrame(listing, "table_catalog string, db_schema_name string, table_name string, table_type string") \
        .write.parquet(f"{root}/table_listing.parquet")
    return str(root)


def make_run(spark, bucket_dir, tmp_path) -> BucketRun:
    b = Bucket(spark, bucket_dir, "Lab")
    store = RollupStore(spark, str(tmp_path / "store"))
    store.replace("cpu_mean_downsampled", b.read("cpu_mean_downsampled"))
    return BucketRun(spark, b, store, str(tmp_path / "snapshots"), RunSettings(bucket="Lab", now=NOW))


def test_statuses(spark, bucket_dir, tmp_path):
    run = make_run(spark, bucket_dir, tmp_path)
    got = {r.measurement: r for r in run.run().collect()}
    assert set(got) == {"cpu", "status", "stale", "no_host", "missing"}
    assert got["cpu"].status == "written" and got["cpu"].thinned_rows == 300
    assert got["cpu"].retained_rows == 300 and got["cpu"].error is None
    assert got["status"].status == "passthrough" and got["status"].written_rows == 300
    assert got["stale"].status == "empty" and got["stale"].written_rows is None
    for name in ("no_host", "missing"):
        assert got[name].status == "failed" and got[name].thinned_rows is None and got[name].error
    stored = run.store.read("cpu_mean_downsampled")
    assert stored.where("host = 'h0' AND time = '2023-12-01 00:00:00'").count() == 1
    assert stored.where("host = 'h1' AND time = '2024-01-20 08:00:00' AND usage < 0").count() == 0
    assert run.store.exists("status_mean_downsampled") and not run.store.exists("stale_mean_downsampled")
    assert spark.read.parquet(str(tmp_path / "snapshots" / "Lab" / "stale")).count() == 300
    reports = {r.measurement: r for r in run.reports().collect()}
    assert set(reports) == {"cpu", "status", "stale"}
    assert reports["cpu"].key == "lab-cpu-parquet-filesize-report" and reports["cpu"].bytes > 0


def test_restart_equals_one_run(spark, bucket_dir, tmp_path):
    once = make_run(spark, bucket_dir, tmp_path / "once")
    once.run()
    again = make_run(spark, bucket_dir, tmp_path / "again")
    for _ in range(10):
        try:
            again.run(stop_after=1)
            break
        except RunStopped:
            continue
    for table in ("cpu_mean_downsampled", "status_mean_downsampled"):
        a = as_multiset(norm_rows(once.store.read(table).collect()))
        b = as_multiset(norm_rows(again.store.read(table).collect()))
        assert a == b
    before = as_multiset(norm_rows(again.store.read("cpu_mean_downsampled").collect()))
    again.run()  # the finished run started once more changes nothing
    assert as_multiset(norm_rows(again.store.read("cpu_mean_downsampled").collect())) == before


def test_tables_without_fields_can_be_skipped(spark, bucket_dir, tmp_path):
    b = Bucket(spark, bucket_dir, "Lab")
    run = BucketRun(
        spark, b, RollupStore(spark, str(tmp_path / "store")), str(tmp_path / "snapshots"),
        RunSettings(bucket="Lab", now=NOW, on_no_numeric="skip"),
    )
    got = {r.measurement: r.status for r in run.run().collect()}
    assert got["status"] == "skipped" and got["cpu"] == "written"
    assert not run.store.exists("status_mean_downsampled")


def test_failed_tables_can_be_retried(spark, bucket_dir, tmp_path):
    run = make_run(spark, bucket_dir, tmp_path)
    real = run.roll_up
    calls = []

    def flaky(table):
        calls.append(table)
        if table == "cpu" and calls.count("cpu") == 1:
            from tidemark.plans.bucket_run import TableStatus

            return TableStatus(table, "failed", error="executor lost (made up for the test)")
        return real(table)

    run.roll_up = flaky
    first = {r.measurement: r.status for r in run.run().collect()}
    assert first["cpu"] == "failed"
    again = {r.measurement: r.status for r in run.run(retry_failed=False).collect()}
    assert again["cpu"] == "failed" and calls.count("cpu") == 1  # asked to, a restart keeps the outcome
    second = {r.measurement: r.status for r in run.run().collect()}
    assert second["cpu"] == "written" and calls.count("cpu") == 2
    assert calls.count("status") == 1  # finished tables are not redone

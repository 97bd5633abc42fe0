"""Writes that stop part-way, empty writes, late streams and unreadable tables (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tidemark.plans.bucket_run import BucketRun
from tidemark.plans.settings import RunSettings
from tidemark.sinks.store import RollupStore
from tidemark.sources.bucket import Bucket
from tidemark.streaming.jobs import run_stream_rollup, run_stream_thinning

SCHEMA = "host string, time timestamp_ntz, v double"
NOW = datetime(2026, 12, 20, 6)


def rows(spark, *items):
    return spark.createDataFrame([(h, datetime(2026, 12, d), v) for h, d, v in items], SCHEMA)


def held(store, table="t"):
    return sorted((r.host, r.time.day, r.v) for r in store.read(table).collect())


@pytest.mark.parametrize("same_store", [False, True])
def test_a_stopped_swap_is_repeated(spark, tmp_path, monkeypatch, same_store):
    store = RollupStore(spark, str(tmp_path))
    store.replace("t", rows(spark, ("a", 1, 1.0), ("b", 1, 2.0), ("a", 2, 3.0)))

    def stopped(self, table, staging):
        # As far as a stop can get: the date is gone, its new rows are not there yet.
        import shutil

        shutil.rmtree(f"{self.path(table)}/bin_date=2026-12-01")
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(RollupStore, "_publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.upsert("t", rows(spark, ("a", 1, 9.0)))
    after = store if same_store else RollupStore(spark, str(tmp_path))
    assert held(after) == [("a", 1, 9.0), ("a", 2, 3.0), ("b", 1, 2.0)]
    after.upsert("t", rows(spark, ("a", 1, 8.0)))
    assert held(after) == [("a", 1, 8.0), ("a", 2, 3.0), ("b", 1, 2.0)]


def test_empty_writes_and_emptied_dates(spark, tmp_path):
    store = RollupStore(spark, str(tmp_path))
    store.upsert("t", spark.createDataFrame([], SCHEMA))
    assert store.exists("t") and held(store) == []
    store.upsert("t", rows(spark, ("a", 1, 1.0), ("a", 2, 2.0)))
    store.upsert("t", spark.createDataFrame([], SCHEMA))
    assert held(store) == [("a", 1, 1.0), ("a", 2, 2.0)]
    store.delete_keys("t", rows(spark, ("a", 1, 0.0)))
    assert held(store) == [("a", 2, 2.0)]
    store.upsert("t", rows(spark, ("b", 1, 5.0)))
    assert held(store) == [("a", 2, 2.0), ("b", 1, 5.0)]


def test_streams_read_folder_tables_and_late_rows(spark, tmp_path):
    # The newest rows come first, one of them from a clock that runs ahead; the last file is 20 days late.
    files = [[("a", 19, 1.0), ("a", 28, 7.0)], [("b", 18, 2.0)], [("a", 1, 3.0), ("b", 1, None)]]
    for items in files:
        rows(spark, *items).coalesce(1).write.mode("append").parquet(str(tmp_path / "in/cpu.parquet"))
    settings = RunSettings(now=NOW)
    schema = rows(spark, ("a", 1, 1.0)).schema
    log = run_stream_thinning(spark, str(tmp_path / "in"), "cpu.parque[t]", schema, str(tmp_path / "thin"), settings)
    assert log.read(schema).count() == 5
    sink = run_stream_rollup(spark, str(tmp_path / "in"), "cpu.parque[t]", schema, str(tmp_path / "roll"), settings)
    found = sorted((r.host, r.time.day, r.v) for r in sink.read().select("host", "time", "v").collect())
    assert found == [("a", 1, 3.0), ("a", 19, 1.0), ("a", 28, 7.0), ("b", 18, 2.0)]


def test_a_bucket_run_survives_unreadable_tables(spark, tmp_path):
    root = tmp_path / "bucket"
    good = rows(spark, ("a", 15, 1.0))
    good.write.parquet(str(root / "good.parquet"))
    good.withColumn("v", F.lit(None).cast("double")).write.parquet(str(root / "hollow.parquet"))
    (root / "corrupt.parquet").write_bytes(b"not a table")
    good.write.parquet(str(root / "clash.parquet"))
    good.withColumn("v", F.lit("x")).write.mode("append").parquet(str(root / "clash.parquet"))
    names = ("good", "hollow", "corrupt", "clash")
    listing = spark.createDataFrame([("c", "iox", n, "BASE TABLE") for n in names],
                                    "table_catalog string, db_schema_name string, table_name string, table_type string")
    listing.write.parquet(str(root / "table_listing.parquet"))
    run = BucketRun(spark, Bucket(spark, str(root), "Lab"), RollupStore(spark, str(tmp_path / "store")),
                    str(tmp_path / "snapshots"), RunSettings(bucket="Lab", now=NOW))
    got = {r.measurement: (r.status, r.written_rows) for r in run.run().collect()}
    assert got == {"good": ("written", 1), "hollow": ("written", 0), "corrupt": ("failed", None), "clash": ("failed", None)}


def test_a_bucket_run_repeats_a_stopped_swap(spark, tmp_path, monkeypatch):
    root = tmp_path / "bucket"
    rows(spark, ("a", 15, 1.0)).write.parquet(str(root / "t.parquet"))
    spark.createDataFrame([("c", "iox", "t", "BASE TABLE")], "table_catalog string, db_schema_name string, table_name string, table_type string"
                          ).write.parquet(str(root / "table_listing.parquet"))
    store = RollupStore(spark, str(tmp_path / "store"))
    store.replace("t_mean_downsampled", rows(spark, ("b", 15, 2.0)))
    run = BucketRun(spark, Bucket(spark, str(root), "Lab"), store, str(tmp_path / "snapshots"), RunSettings(bucket="Lab", now=NOW))

    def stopped(self, table, staging):
        import shutil

        shutil.rmtree(f"{self.path(table)}/bin_date=2026-12-15")
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(RollupStore, "_publish", stopped)
        assert run.run().first().status == "failed"
    assert run.run().first().status == "written"
    assert held(store, "t_mean_downsampled") == [("a", 15, 1.0), ("b", 15, 2.0)]


def test_instants_are_read_as_utc(spark, tmp_path):
    stamped = spark.createDataFrame([("a", 1_797_000_000)], "host string, s long").select("host", F.timestamp_seconds("s").alias("time"))
    stamped.write.parquet(str(tmp_path / "cpu.parquet"))
    time = Bucket(spark, str(tmp_path)).scan_measurement("cpu").first().time
    assert time == datetime(1970, 1, 1) + timedelta(seconds=1_797_000_000)


def test_an_unreadable_log_is_no_empty_log(spark, tmp_path):
    from tidemark.streaming.state import ThinnedLog

    log = ThinnedLog(spark, str(tmp_path / "log"))
    schema = rows(spark).schema
    assert log.read(schema).count() == 0
    log.append(rows(spark, ("a", 1, 1.0)), 0)
    assert log.read(schema).count() == 1
    for file in (tmp_path / "log").rglob("*.parquet"):
        file.write_bytes(b"broken for the test")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        log.read(schema).count()

"""Streaming thinning and rollups: several files, late rows, and a restart part-way."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from tests.conftest import as_multiset, norm_rows
from tidemark.operators.downsample import downsample
from tidemark.operators.thinning import last_per_minute
from tidemark.plans.measurement import downsample_measurement
from tidemark.plans.settings import RunSettings
from tidemark.sinks.store import RollupStore
from tidemark.streaming import jobs
from tidemark.streaming.jobs import run_stream_rollup, run_stream_thinning

NOW = datetime(2024, 1, 31, 12, 0, 0)
SCHEMA = StructType(
    [
        StructField("time", TimestampNTZType()),
        StructField("host", StringType()),
        StructField("cpu", StringType()),
        StructField("u", DoubleType()),
        StructField("s", DoubleType()),
    ]
)


def sample_rows(seed: int = 7, n: int = 400):
    rnd = random.Random(seed)
    base = datetime(2024, 1, 29, 23, 40, 0)
    rows = []
    for i in range(n):
        t = base + timedelta(seconds=rnd.choice([0, 10, 20, 30, 50]) + 60 * rnd.randrange(40))
        host = rnd.choice(["a", "b", "a ", None])
        u = rnd.choice([1.0, 2.5, None, float("nan"), 7.0])
        s = rnd.choice([0.5, 3.0, None])
        rows.append((t, host, f"cpu{rnd.randrange(3)}", u, s))
        if rnd.random() < 0.05:
            rows.append(rows[-1])  # repeated row
    # A late row far back in time and one that revises an early minute.
    rows.append((base - timedelta(days=2), "a", "cpu0", 9.0, 9.0))
    rows.append((base + timedelta(seconds=59), "a", "cpu1", 4.0, 4.0))
    return rows


ARROW_SCHEMA = pa.schema(
    [("time", pa.timestamp("us")), ("host", pa.string()), ("cpu", pa.string()), ("u", pa.float64()), ("s", pa.float64())]
)


def write_files(folder, rows, parts: int, prefix: str = "part"):
    """Land ``rows`` as ``parts`` single Parquet files, in order."""
    os.makedirs(folder, exist_ok=True)
    chunk = (len(rows) + parts - 1) // parts
    for i in range(parts):
        part = rows[i * chunk : (i + 1) * chunk]
        cols = list(zip(*part)) if part else [[] for _ in ARROW_SCHEMA]
        table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(cols, ARROW_SCHEMA)], schema=ARROW_SCHEMA)
        pq.write_table(table, f"{folder}/{prefix}-{i:03d}.parquet")


@pytest.fixture(scope="module")
def rows():
    return sample_rows()


def test_stream_equals_batch_with_restart(spark, tmp_path, rows):
    folder = str(tmp_path / "landing")
    settings = RunSettings(now=NOW)
    work = str(tmp_path / "work")
    # The first start sees three files; four more land before the restart.
    write_files(folder, rows[:200], 3, "a")
    run_stream_thinning(spark, folder, "*.parquet", SCHEMA, f"{work}/thin", settings)
    run_stream_rollup(spark, folder, "*.parquet", SCHEMA, f"{work}/rollup", settings)
    write_files(folder, rows[200:], 4, "b")
    thinned = run_stream_thinning(spark, folder, "*.parquet", SCHEMA, f"{work}/thin", settings)
    sink = run_stream_rollup(spark, folder, "*.parquet", SCHEMA, f"{work}/rollup", settings)

    batch = spark.createDataFrame(rows, SCHEMA)
    want_thin = as_multiset(norm_rows(last_per_minute(batch).collect()))
    got_thin = as_multiset(norm_rows(thinned.read(SCHEMA).collect()))
    assert got_thin == want_thin
    want = as_multiset(norm_rows(downsample_measurement(batch, NOW).collect()))
    got = as_multiset(norm_rows(sink.read().select("host", "time", "u", "s").collect()))
    assert got == want


def test_replayed_batch_changes_nothing(spark, tmp_path, rows):
    from tidemark.streaming.state import ThinnedLog

    log = ThinnedLog(spark, str(tmp_path / "log"))
    log.append(spark.createDataFrame(rows[:150], SCHEMA), 0)
    log.append(spark.createDataFrame(rows[150:], SCHEMA), 1)
    once = as_multiset(norm_rows(log.read(SCHEMA).collect()))
    assert once == as_multiset(norm_rows(last_per_minute(spark.createDataFrame(rows, SCHEMA)).collect()))
    log.append(spark.createDataFrame(rows[150:], SCHEMA), 1)  # the same batch again after a failure
    assert as_multiset(norm_rows(log.read(SCHEMA).collect())) == once


def test_compacted_log_reads_the_same(spark, tmp_path, rows):
    from tidemark.streaming.state import ThinnedLog

    log = ThinnedLog(spark, str(tmp_path / "log"))
    for i, start in enumerate(range(0, len(rows), 80)):
        log.append(spark.createDataFrame(rows[start : start + 80], SCHEMA), i)
        if i == 2:
            log.compact(SCHEMA, 2)
    want = as_multiset(norm_rows(last_per_minute(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert as_multiset(norm_rows(log.read(SCHEMA).collect())) == want
    log.compact(SCHEMA, i)
    assert as_multiset(norm_rows(log.read(SCHEMA).collect())) == want


def test_published_rollup_restores_stored_bins(spark, tmp_path):
    t0 = datetime(2024, 1, 30, 10, 0, 0)
    stored = spark.createDataFrame([("a", t0, 100.0, 100.0)], "host string, time timestamp_ntz, u double, s double")
    store = RollupStore(spark, str(tmp_path / "store"))
    store.replace("r", stored)
    store.replace("base", stored)
    folder = str(tmp_path / "landing")
    # Batch 1 completes the bin; batch 2 supersedes its only row with one lacking s.
    write_files(folder, [(t0 + timedelta(seconds=10), "a", "cpu0", 1.0, 2.0)], 1, "a")
    write_files(folder, [(t0 + timedelta(seconds=30), "a", "cpu0", 1.0, None)], 1, "b")
    run_stream_rollup(
        spark, folder, "*.parquet", SCHEMA, str(tmp_path / "work"), RunSettings(now=NOW), store, "r", "base"
    )
    got = store.read("r").collect()
    assert [(r.host, r.time, r.u, r.s) for r in got] == [("a", t0, 100.0, 100.0)]


def test_watermark_rollup_matches_batch_for_closed_bins(spark, tmp_path, rows):
    from tidemark.streaming.sources import measurement_stream
    from tidemark.streaming.watermark import watermarked_rollup

    ordered = sorted([r for r in rows if r[0] >= datetime(2024, 1, 29)], key=lambda r: r[0])
    folder = str(tmp_path / "landing")
    write_files(folder, ordered, 1)
    stream = measurement_stream(spark, folder, SCHEMA, "*.parquet")
    out = watermarked_rollup(stream, timedelta(minutes=5))
    q = (
        out.writeStream.format("parquet").outputMode("append")
        .option("path", str(tmp_path / "bins")).option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = spark.read.schema(out.schema).parquet(str(tmp_path / "bins"))
    batch = downsample(last_per_minute(spark.createDataFrame(ordered, SCHEMA)), drop_incomplete=False)
    # Every emitted bin equals the batch value; bins still open at the end are not emitted yet.
    want = {(r.host, r.time): r for r in batch.collect()}
    emitted = got.collect()
    assert emitted
    for r in emitted:
        w = want[(r.host, r.time)]
        assert norm_rows([tuple(r)]) == norm_rows([tuple(w)])


def test_bins_wider_than_an_hour(spark, tmp_path, rows):
    folder = str(tmp_path / "landing")
    settings = RunSettings(now=NOW, interval=timedelta(minutes=90))
    write_files(folder, rows, 5)
    sink = run_stream_rollup(spark, folder, "*.parquet", SCHEMA, str(tmp_path / "work"), settings)
    batch = spark.createDataFrame(rows, SCHEMA)
    want = as_multiset(norm_rows(downsample_measurement(batch, NOW, interval=timedelta(minutes=90)).collect()))
    got = as_multiset(norm_rows(sink.read().select("host", "time", "u", "s").collect()))
    assert got == want


@pytest.mark.parametrize(
    "job",
    [jobs.stream_last_per_minute, jobs.stream_downsample_measurement, jobs.stream_rollup_upsert, jobs.stream_downsample_watermark],
)
def test_small_files_share_a_batch(spark, tmp_path, rows, monkeypatch, job):
    write_files(str(tmp_path / "bucket" / "cpu.parquet"), rows, 3)
    monkeypatch.setattr(jobs, "run_dir", lambda spark, job: str(tmp_path / "work"))
    monkeypatch.setattr(RunSettings, "from_session", lambda spark: RunSettings(now=NOW))
    job(spark, str(tmp_path / "bucket"))
    taken = [name for name in os.listdir(tmp_path / "work" / "checkpoint" / "sources" / "0") if name.isdigit()]
    assert taken == ["0"]


def test_later_batch_leaves_logged_bins_alone(spark, tmp_path, rows):
    folder, work = str(tmp_path / "landing"), str(tmp_path / "work")
    write_files(folder, rows[:200], 1, "a")
    run_stream_rollup(spark, folder, "*.parquet", SCHEMA, work, RunSettings(now=NOW))
    bins = lambda: {(path, path.stat().st_mtime_ns) for path in (tmp_path / "work" / "state" / "bins").rglob("*.parquet")}
    first = bins()
    write_files(folder, rows[200:], 1, "b")
    run_stream_rollup(spark, folder, "*.parquet", SCHEMA, work, RunSettings(now=NOW))
    assert first and first < bins()

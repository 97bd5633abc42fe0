"""Jobs without reference SQL, checked against exact or brute-force versions on the test tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.conftest import norm_rows
from tidemark.plans import jobs

NOW = datetime(2026, 12, 20, 6)
CUTOFF = NOW - timedelta(days=29)


def test_limited_scan(spark, sf001):
    rows = jobs.limited_scan(spark, sf001, n=1000).collect()
    assert len(rows) == 1000
    whole = Counter(norm_rows(spark.read.parquet(f"{sf001}/cpu.parquet").collect()))
    got = Counter(norm_rows(rows))
    assert all(whole[r] >= c for r, c in got.items())
    n = spark.read.parquet(f"{sf001}/cpu.parquet").count()
    assert jobs.limited_scan(spark, sf001).count() == min(100_000, n)


def test_series_cardinality_within_five_percent(spark, sf001):
    got = {(r.measurement, r.day): r.hosts for r in jobs.approx_series_cardinality(spark, sf001).collect()}
    for table in ("cpu", "mem", "syslog"):
        exact = Counter()
        days = set()
        hosts_by_day = {}
        for r in spark.read.parquet(f"{sf001}/{table}.parquet").select("time", "host").collect():
            days.add(r.time.date())
            if r.host is not None:
                hosts_by_day.setdefault(r.time.date(), set()).add(r.host)
        for day in days:
            exact = len(hosts_by_day.get(day, ()))
            est = got[(table, day)]
            assert abs(est - exact) <= 0.05 * exact, (table, day, est, exact)


def test_percentiles_by_rank(spark, sf001):
    got = {r.host: r for r in jobs.approx_host_usage_percentiles(spark, sf001).collect()}
    values = {}
    for r in jobs.order_by_time(spark, sf001).select("host", "usage_user").collect():
        if r.usage_user is not None and not math.isnan(r.usage_user):
            values.setdefault(r.host, []).append(r.usage_user)
    assert set(got) == set(values)
    for host, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[host]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_write_passthrough_one_row_per_key(spark, sf001):
    stored = jobs.write_passthrough(spark, sf001).collect()
    source = jobs.non_numeric_passthrough_job(spark, sf001).collect()
    by_key = {}
    for r in norm_rows(source):
        by_key.setdefault((r[1], r[0]), set()).add(r)
    got = norm_rows(stored)
    assert len(got) == len(by_key) == len({(r[1], r[0]) for r in got})
    for r in got:
        assert r in by_key[(r[1], r[0])]


def test_bucket_statuses_on_test_tables(spark, sf001):
    got = {r.measurement: r for r in jobs.downsample_bucket(spark, sf001).collect()}
    assert {k: v.status for k, v in got.items()} == {
        "cpu": "written", "mem": "written", "disk": "written", "win_cpu": "written", "syslog": "written",
        "service_status": "passthrough", "kernel": "empty",
        "mem_Downsampled": "failed", "net": "failed", "diskio": "failed",
    }
    counts = {r.measurement: r for r in jobs.row_count(spark, sf001).collect()}
    for name, c in counts.items():
        assert got[name].thinned_rows == c.thinned_rows
        assert got[name].retained_rows == c.retained_rows
    assert got["cpu"].written_rows == jobs.downsample_measurement(spark, sf001).count()


def test_bucket_export_lines(spark, sf0001):
    lines = jobs.export_line_protocol_bucket(spark, sf0001).collect()
    names = {r.measurement for r in lines}
    assert "cpu_mean_downsampled" in names and "service_status_mean_downsampled" in names
    for r in lines:
        assert r.line.startswith(r.measurement.replace(",", "\\,").replace(" ", "\\ "))
        assert re.search(r" -?\d+$", r.line)
    svc = [r.line for r in lines if r.measurement == "service_status_mean_downsampled"]
    assert all("service=\"" in x for x in svc)


def test_reports_match_snapshot_files(spark, sf0001):
    rows = jobs.snapshot_report(spark, sf0001).collect()
    assert {r.measurement for r in rows} == {"cpu", "mem", "disk", "win_cpu", "syslog", "service_status", "kernel"}
    for r in rows:
        assert r.bucket == "Lab_Metrics"
        assert r.key == f"lab_metrics-{r.measurement.replace('_', '-').lower()}-parquet-filesize-report"
        assert f"{r.bytes:,}" in r.markdown and r.markdown.startswith(f"# {r.measurement}")
    fmt = {r.measurement: r for r in jobs.format_bytes_job(spark, sf0001).collect()}
    assert all(f.bytes_text == f"{f.bytes:,}" for f in fmt.values())
    text = {r.measurement: r.destination for r in jobs.render_text(spark, sf0001).collect()}
    assert text == {m: f"{m}_mean_downsampled" for m in fmt}


def test_snapshot_is_thinned_and_sorted(spark, sf0001):
    snap = jobs.snapshot_measurement(spark, sf0001)
    path = snap.inputFiles()
    files = sorted(path)
    hosts_times = []
    for f in files:
        local = f.removeprefix("file://")
        assert pq.ParquetFile(local).metadata.row_group(0).column(0).compression == "GZIP"
        t = pq.read_table(local, columns=["host", "time"]).to_pylist()
        hosts_times += [(r["host"].encode(), r["time"]) for r in t]
    assert hosts_times == sorted(hosts_times)
    want = Counter(norm_rows(jobs.last_per_minute(spark, sf0001).collect()))
    assert Counter(norm_rows(snap.collect())) == want


def test_numeric_fields_and_schema_report(spark, sf001):
    fields = {(r.measurement, r.field): (r.data_type, r.position) for r in jobs.numeric_fields(spark, sf001).collect()}
    assert fields[("disk", "total")] == ("decimal(20,0)", 7)
    assert fields[("win_cpu", "Percent_DPC_Time")] == ("double", 10)
    assert not any(m == "service_status" for m, _ in fields)
    rep = {r.measurement: r for r in jobs.measurement_schema_report(spark, sf001).collect()}
    assert rep["service_status"].averaged == [] and rep["service_status"].valid
    assert rep["net"].exists is False and rep["net"].columns == []
    assert rep["syslog"].dropped == ["appname", "facility", "severity", "procid", "message"]


def test_queries_leave_scratch_inside_checkpoint_dir(spark, sf0001):
    ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    jobs.quarantine_null_hosts(spark, sf0001)
    assert os.path.isdir(os.path.join(ckpt, "tidemark-runs"))


def test_compression_report(spark, sf0001):
    rows = {r.measurement: r for r in jobs.snapshot_compression_report(spark, sf0001).collect()}
    cpu = rows["cpu"]
    assert cpu.source_bytes == os.path.getsize(f"{sf0001}/cpu.parquet")
    assert cpu.source_rows == spark.read.parquet(f"{sf0001}/cpu.parquet").count()
    assert cpu.snapshot_rows == jobs.last_per_minute(spark, sf0001).count()
    assert cpu.snapshot_bytes > 0 and math.isclose(cpu.ratio, cpu.source_bytes / cpu.snapshot_bytes)


def test_reports_on_a_bucket_without_tables(spark, tmp_path):
    listing = [("public", "iox", "gone", "BASE TABLE")]
    spark.createDataFrame(listing, "table_catalog string, db_schema_name string, table_name string, table_type string") \
        .write.parquet(str(tmp_path / "table_listing.parquet"))
    d = str(tmp_path)
    for job in (
        jobs.row_count, jobs.repeated_points_report, jobs.approx_series_cardinality, jobs.series_inventory,
        jobs.snapshot_report, jobs.snapshot_compression_report, jobs.numeric_fields, jobs.dropped_bins_report,
    ):
        assert job(spark, d).count() == 0, job.__name__
    statuses = jobs.downsample_bucket(spark, d).collect()
    assert [(r.measurement, r.status) for r in statuses] == [("gone", "failed")]

"""Snapshots, the rollup store and text points, each checked by round trip."""

from __future__ import annotations

import glob
import math
import os
import re
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tests.conftest import as_multiset, norm_rows
from tidemark.sinks.snapshot import snapshot_report, write_snapshot
from tidemark.sinks.store import RollupStore

ROLLUP = StructType(
    [
        StructField("host", StringType()),
        StructField("time", TimestampNTZType()),
        StructField("v", DoubleType()),
    ]
)


def d(s: str) -> datetime:
    return datetime.fromisoformat(s)


def test_upsert_replaces_touched_keys_only(spark, tmp_path):
    store = RollupStore(spark, str(tmp_path / "store"))
    old = [("a", d("2024-01-01 10:00:00"), 1.0), ("a", d("2024-01-02 10:00:00"), 2.0), ("b", d("2024-01-02 10:10:00"), 3.0)]
    store.replace("t", spark.createDataFrame(old, ROLLUP))
    new = [("a", d("2024-01-02 10:00:00"), 20.0), ("c", d("2024-01-03 00:00:00"), 4.0)]
    store.upsert("t", spark.createDataFrame(new, ROLLUP))
    want = [old[0], new[0], old[2], new[1]]
    assert as_multiset(norm_rows(store.read("t").collect())) == as_multiset(norm_rows(want))
    store.upsert("t", spark.createDataFrame(new, ROLLUP))  # idempotent
    assert as_multiset(norm_rows(store.read("t").collect())) == as_multiset(norm_rows(want))
    assert store.read("t").columns == ["host", "time", "v"]


def test_upsert_collapses_repeated_keys(spark, tmp_path):
    store = RollupStore(spark, str(tmp_path / "store"))
    rows = [("a", d("2024-01-01 10:00:00"), 1.0), ("a", d("2024-01-01 10:00:00"), 2.0), ("a", d("2024-01-01 10:00:00"), 2.0)]
    store.upsert("t", spark.createDataFrame(rows, ROLLUP), one_per_key=False)
    store.upsert("t", spark.createDataFrame(rows, ROLLUP), one_per_key=False)
    got = store.read("t").collect()
    assert len(got) == 1 and got[0].v in (1.0, 2.0)


def test_delete_keys(spark, tmp_path):
    store = RollupStore(spark, str(tmp_path / "store"))
    rows = [("a", d("2024-01-01 10:00:00"), 1.0), ("b", d("2024-01-01 10:00:00"), 2.0)]
    store.replace("t", spark.createDataFrame(rows, ROLLUP))
    store.delete_keys("t", spark.createDataFrame(rows[:1], ROLLUP))
    assert [r.host for r in store.read("t").collect()] == ["b"]


def test_snapshot_round_trip(spark, tmp_path):
    schema = StructType([StructField("time", TimestampNTZType()), StructField("host", StringType()), StructField("v", DoubleType())])
    rows = [(d("2024-01-01 10:00:05"), h, float(i)) for i, h in enumerate(["b", "B", "a", "a ", "b"])]
    path = str(tmp_path / "snap" / "Bucket" / "t")
    back = write_snapshot(spark.createDataFrame(rows, schema).repartition(3), path)
    assert as_multiset(norm_rows(back.collect())) == as_multiset(norm_rows(rows))
    files = sorted(glob.glob(os.path.join(path, "*.parquet")))
    assert files
    hosts = []
    for f in files:
        meta = pq.ParquetFile(f).metadata
        if meta.num_row_groups:
            assert meta.row_group(0).column(0).compression == "GZIP"
        hosts += pq.read_table(f).column("host").to_pylist()
    assert hosts == sorted(hosts, key=lambda s: s.encode())
    rep = snapshot_report(spark, "Ops", "win_cpu", path).collect()[0]
    assert rep.bytes == sum(os.path.getsize(f) for f in files)
    assert rep.key == "ops-win-cpu-parquet-filesize-report"
    assert rep.columns == ["time", "host", "v"]
    assert rep.markdown.startswith("# win_cpu\n")
    assert f"{rep.bytes:,}" in rep.markdown


def parse_line(line: str):
    """Split one point back into name, tags, fields and time (test-side parser)."""
    def split(s, sep):
        out, cur, esc, quoted = [], "", False, False
        for ch in s:
            if esc:
                cur += ch
                esc = False
            elif ch == "\\":
                cur += ch
                esc = True
            elif ch == '"':
                quoted = not quoted
                cur += ch
            elif ch == sep and not quoted:
                out.append(cur)
                cur = ""
            else:
                cur += ch
        out.append(cur)
        return out

    def unescape(s):
        return re.sub(r"\\(.)", r"\1", s)

    head, fields, ts = split(line, " ")
    name, *tags = split(head, ",")
    tag_map = dict((unescape(k), unescape(v)) for k, v in (split(t, "=") for t in tags))
    out = {}
    for kv in split(fields, ","):
        k, v = split(kv, "=")
        k = unescape(k)
        if v.startswith('"'):
            out[k] = unescape(v[1:-1])
        elif v.endswith("i"):
            out[k] = int(v[:-1])
        elif v in ("true", "false"):
            out[k] = v == "true"
        else:
            out[k] = float(v)
    return unescape(name), tag_map, out, int(ts)


def test_export_lines_parse_back_to_stored_rows(spark, sf0001):
    from tidemark.plans import jobs

    stored = {(r.host, r.time): r for r in spark.read.parquet(f"{sf0001}/cpu_mean_downsampled.parquet").collect()}
    lines = [r.line for r in jobs.export_line_protocol(spark, sf0001).collect()]
    assert len(lines) == len(stored)
    for line in lines:
        name, tags, fields, ts = parse_line(line)
        assert name == "cpu_mean_downsampled"
        micros = ts // 1000
        t = datetime(1970, 1, 1) + __import__("datetime").timedelta(microseconds=micros)
        row = stored[(tags["host"], t)]
        for k, v in fields.items():
            assert math.isclose(v, row[k], rel_tol=0, abs_tol=0)


def test_upsert_with_a_new_field(spark, tmp_path):
    store = RollupStore(spark, str(tmp_path / "store"))
    store.replace("t", spark.createDataFrame([("a", d("2024-01-01 10:00:00"), 1.0)], ROLLUP))
    wider = spark.createDataFrame(
        [("a", d("2024-01-02 10:00:00"), 2.0, 5.0)], "host string, time timestamp_ntz, v double, w double"
    )
    store.upsert("t", wider)
    got = {r.time: (r.v, r.w) for r in store.read("t").collect()}
    assert got == {d("2024-01-01 10:00:00"): (1.0, None), d("2024-01-02 10:00:00"): (2.0, 5.0)}

"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import as_multiset, data_dir, norm_rows
from tidemark.plans import insights, jobs, upkeep
from tidemark.plans.sql import reference_sql
from tidemark.streaming import jobs as stream_jobs

TABLES = (
    "cpu", "mem", "disk", "win_cpu", "syslog", "service_status", "kernel",
    "cpu_mean_downsampled", "table_listing", "ping", "cpu_feed",
)
ORDERED = {"order_by_host_time": ("host", "time"), "order_by_time": ("time",), "downsample_max": ("time",)}
#: Jobs whose numbers are too large for a fixed count of decimal places, with the number of leading key columns.
LARGE = {"disk_full_forecast": 2}


def job(name: str):
    for module in (jobs, upkeep, insights, stream_jobs):
        fn = getattr(module, f"{name}_job", None) or getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def duck(bucket_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(bucket_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, name, scale):
    bucket_dir = data_dir(scale)
    sql = reference_sql()[name]
    cols, expected = duck(bucket_dir, sql)
    df = job(name)(spark, bucket_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = df.collect()
    if name in LARGE:
        close = lambda v: pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
        by_key = lambda rows: sorted((tuple(r) for r in rows), key=lambda r: r[: LARGE[name]])
        assert by_key(got) == [tuple(close(v) for v in r) for r in by_key(expected)]
        return
    assert as_multiset(norm_rows(got)) == as_multiset(norm_rows(expected))
    if name in ORDERED:
        keys = [df.columns.index(k) for k in ORDERED[name]]
        seq = [tuple(r[i] for i in keys) for r in got]
        assert seq == sorted(seq)

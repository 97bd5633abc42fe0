"""Tables without hosts, with times in nanoseconds and with unusual field names. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import norm_rows
from tidemark.plans import jobs

TIME = datetime(2026, 12, 15, 1, 2, 3)


@pytest.fixture
def bucket(spark, tmp_path):
    good = spark.createDataFrame([("a", TIME, 1.0, 2.0)], "host string, time timestamp_ntz, v double, `w.x` double")
    good.write.parquet(f"{tmp_path}/good.parquet")
    good.drop("host").union(good.drop("host")).write.parquet(f"{tmp_path}/hostless.parquet")
    listing = spark.createDataFrame([("c", "iox", n, "BASE TABLE") for n in ("good", "hostless", "absent")],
                                    "table_catalog string, db_schema_name string, table_name string, table_type string")
    listing.write.parquet(f"{tmp_path}/table_listing.parquet")
    return str(tmp_path)


def test_reports_count_no_series_in_tables_without_hosts(spark, bucket):
    assert sorted(map(tuple, jobs.row_count(spark, bucket).collect())) == [("good", 1, 1, 1), ("hostless", 2, 0, 0)]
    assert sorted(map(tuple, jobs.skip_empty(spark, bucket).collect())) == [("good", 1, False), ("hostless", 0, True)]


@pytest.mark.parametrize("report", ["snapshot_report", "format_bytes_job", "render_text", "snapshot_compression_report"])
def test_every_table_is_in_the_reports(spark, bucket, report):
    found = getattr(jobs, report)(spark, bucket)
    assert sorted(r.measurement for r in found.collect()) == ["good", "hostless"]


@pytest.mark.parametrize("report", ["dropped_bins_report", "series_inventory", "approx_series_cardinality"])
def test_reports_of_series_leave_them_out(spark, bucket, report):
    assert {r.measurement for r in getattr(jobs, report)(spark, bucket).collect()} <= {"good"}


def test_maxima_of_fields_with_dots(spark, bucket):
    found = jobs.downsample_bucket_max(spark, bucket).collect()
    assert sorted((r.measurement, r.field, r.value) for r in found) == [("good", "v", 1.0), ("good", "w.x", 2.0)]


def test_nanosecond_files_are_read_as_they_are(spark, tmp_path, sf0001):
    table = pq.read_table(f"{sf0001}/ping.parquet")
    place = table.schema.get_field_index("time")
    (tmp_path / "ping.parquet").mkdir()
    half = len(table) // 2
    stamped = table.set_column(place, "time", table["time"].cast(pa.timestamp("ns")))
    pq.write_table(stamped.slice(0, half), f"{tmp_path}/ping.parquet/a.parquet", version="2.6")
    pq.write_table(stamped.slice(half), f"{tmp_path}/ping.parquet/b.parquet", version="2.6")
    found, expected = (jobs.downsample_nanosecond_times(spark, d) for d in (str(tmp_path), sf0001))
    assert sorted(norm_rows(found.collect())) == sorted(norm_rows(expected.collect())) != []

"""Catalog filters and report helpers on listing rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.naming import format_bytes, name_matches, report_key
from tidemark.sources.catalog import discover_measurements, exclude_tables, filter_schema, rename_column

LISTING = [
    ("public", "iox", "cpu", "BASE TABLE"),
    ("public", "iox", "cpu_mean_downsampled", "BASE TABLE"),
    ("public", "iox", "mem_Downsampled", "BASE TABLE"),
    ("public", "iox", "win_process", "BASE TABLE"),
    ("public", "iox", "xwin_proc", "BASE TABLE"),
    ("public", "iox", "disk", "BASE TABLE"),
    ("public", "iox", "disk", "BASE TABLE"),  # repeated listing row
    ("public", "IOX", "cpu_legacy", "BASE TABLE"),
    ("public", "iox ", "blank_schema", "BASE TABLE"),
    ("public", "system", "queries", "BASE TABLE"),
]


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame(LISTING, "table_catalog string, db_schema_name string, table_name string, table_type string")


def test_discover(listing):
    got = sorted(r.Measurement for r in discover_measurements(listing).collect())
    assert got == ["cpu", "disk", "disk", "mem_Downsampled"]


def test_filters_keep_columns(listing):
    assert rename_column(listing).columns == ["table_catalog", "db_schema_name", "Measurement", "table_type"]
    assert filter_schema(listing).count() == 7
    assert exclude_tables(listing).count() == 7


def test_name_matches(listing):
    got = dict(listing.select("table_name", name_matches("table_name").alias("m")).distinct().collect())
    assert got["xwin_proc"] is True and got["mem_Downsampled"] is False and got["cpu"] is False


def test_report_key_and_bytes(spark):
    df = spark.createDataFrame([("Lab_Metrics", "mem_Downsampled", 1234567), ("Ops", "win_cpu", 0), ("Ä", "Ü_x", 999)], "b string, m string, n bigint")
    rows = df.select(report_key(F.col("b"), F.col("m")).alias("k"), format_bytes("n").alias("t")).collect()
    assert rows[0].k == "lab_metrics-mem-downsampled-parquet-filesize-report" and rows[0].t == "1,234,567"
    assert rows[1].k == "ops-win-cpu-parquet-filesize-report" and rows[1].t == "0"
    assert rows[2].k == "ä-ü-x-parquet-filesize-report" and rows[2].t == "999"


def test_table_names_with_glob_characters(spark, tmp_path):
    from tidemark.sources.bucket import Bucket, MeasurementError

    rows = spark.createDataFrame([(1.0,)], "v double")
    rows.write.parquet(str(tmp_path / "a[1]*.parquet"))
    rows.union(rows).write.parquet(str(tmp_path / "a1x.parquet"))
    b = Bucket(spark, str(tmp_path))
    assert b.read("a[1]*").count() == 1
    with pytest.raises(MeasurementError, match="time"):
        b.scan_measurement("a[1]*")
    assert not b.exists("missing")

"""Buckets in a catalog database. All rows are made up for the tests."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.plans.database_run import downsample_database
from tidemark.sinks.database import DatabaseStore

NOW = datetime(2026, 12, 20, 6)
SCHEMA = "host string, time timestamp_ntz, v double"


def rows(spark, *items):
    return spark.createDataFrame([(h, datetime(2026, 12, d), v) for h, d, v in items], SCHEMA)


@pytest.fixture
def database(spark, tmp_path):
    name = f"lab_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def held(store, table="t"):
    return sorted(tuple(r[c] if c != "time" else r.time.day for c in r.asDict()) for r in store.read(table).collect())


@pytest.mark.parametrize("dated", [True, False])
def test_upserts_keep_other_rows(spark, database, tmp_path, dated):
    store = DatabaseStore(spark, database, str(tmp_path / "work"))
    first = rows(spark, ("a", 1, 1.0), ("b", 1, 2.0), ("a", 2, 3.0))
    if dated:
        store.upsert("t", first)
    else:
        first.write.saveAsTable(f"{database}.t")
    for _ in range(2):
        store.upsert("t", rows(spark, ("a", 1, 9.0), ("c", 3, 4.0)))
        assert held(store) == [("a", 1, 9.0), ("a", 2, 3.0), ("b", 1, 2.0), ("c", 3, 4.0)]
    store.upsert("t", rows(spark).where("false"))
    store.upsert("t", rows(spark, ("a", 2, 5.0)).withColumn("w-x", F.lit(7)))
    assert held(store) == [("a", 1, 9.0, None), ("a", 2, 5.0, 7), ("b", 1, 2.0, None), ("c", 3, 4.0, None)]


def test_a_stopped_swap_is_repeated(spark, database, tmp_path, monkeypatch):
    store = DatabaseStore(spark, database, str(tmp_path / "work"))
    store.upsert("t", rows(spark, ("a", 1, 1.0), ("b", 1, 2.0)))

    def stopped(self, table, staging):
        spark.sql(f"TRUNCATE TABLE {self.name(table)}")
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(DatabaseStore, "_publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.upsert("t", rows(spark, ("a", 1, 9.0)))
    assert held(store) == [("a", 1, 9.0), ("b", 1, 2.0)]


def test_a_failing_table_holds_up_no_other(spark, database):
    good = rows(spark, ("a", 15, 1.0), ("a", 1, 2.0))
    good.write.saveAsTable(f"{database}.good")
    good.drop("host").write.saveAsTable(f"{database}.hostless")
    good.write.saveAsTable(f"{database}.win_proc_x")
    rows(spark, ("z", 1, 5.0)).write.saveAsTable(f"{database}.good_mean_downsampled")
    for _ in range(2):
        found = {r.measurement: tuple(r)[1:] for r in downsample_database(spark, database, NOW).collect()}
        assert found == {"good": ("written", 2, 2, 2, 3), "hostless": ("failed", None, None, None, 0)}

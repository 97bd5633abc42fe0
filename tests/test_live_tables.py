"""Expiring and restoring live tables, with stops in between. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tidemark.operators.thinning import last_per_minute
from tidemark.plans.live_tables import expire_tables, restore_tables
from tidemark.sinks.archive import SampleArchive
from tidemark.sinks.store import RollupStore

SCHEMA = "time timestamp_ntz, host string, v double"
CUTOFF = datetime(2026, 12, 2, 6)


def at(hours: float) -> datetime:
    return CUTOFF + timedelta(hours=hours)


ROWS = [
    (at(-30), "a", 1.0), (at(-30), "a", 1.0), (at(0), "a", 2.0), (at(0), None, 3.0), (at(0.001), "a", 4.0),
    (at(1), None, 5.0), (at(1), "b", 6.0), (at(1), "b", 6.0), (at(40), "b", None),
]


def held(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=str)


class Stop(Exception):
    """Ends a run as a lost driver would: nothing catches it."""


@pytest.mark.parametrize("stop", [None, "archive", "_note", "_publish", "touched"])
def test_expired_rows_go_once_archived(spark, tmp_path, monkeypatch, stop):
    live, archive = RollupStore(spark, f"{tmp_path}/live"), SampleArchive(spark, f"{tmp_path}/archive")
    df = spark.createDataFrame(ROWS, SCHEMA)
    live.replace("t", df)
    live.replace("old", df.where("v < 3"))
    if stop:
        def broken(*args, **kwargs):
            raise Stop

        with monkeypatch.context() as m:
            m.setattr(archive if stop == "archive" else live, "merge" if stop == "archive" else stop, broken)
            with pytest.raises(Stop):
                expire_tables(live, archive, ["t", "old"], CUTOFF)
    for _ in range(2):
        found = expire_tables(live, archive, ["t", "old", "absent"], CUTOFF).collect()
        assert held(live.read("t")) == sorted([r for r in ROWS if r[0] > CUTOFF], key=str)
        assert held(archive.read("t")) == held(last_per_minute(df))
        assert live.exists("old") and live.read("old").count() == 0 and archive.read("old").count() == 3
        assert [r.rows_after for r in found] == [5, 0, None] and "absent" in found[2].error
        assert [r.first_time for r in found] == [at(0.001), None, None]


def test_table_that_cannot_be_archived_keeps_its_rows(spark, tmp_path):
    live, archive = RollupStore(spark, f"{tmp_path}/live"), SampleArchive(spark, f"{tmp_path}/archive")
    df = spark.createDataFrame(ROWS, SCHEMA)
    live.replace("good", df)
    live.replace("hostless", df.drop("host"))
    good, bad = expire_tables(live, archive, ["good", "hostless"], CUTOFF).collect()
    assert (good.expired_rows, good.error) == (4, None) and bad.error
    assert live.read("hostless").count() == len(ROWS)


@pytest.mark.parametrize("stop", [None, "_note", "_publish"])
def test_lost_rows_come_back_once(spark, tmp_path, monkeypatch, stop):
    live = RollupStore(spark, f"{tmp_path}/live")
    df = spark.createDataFrame(ROWS, SCHEMA)
    last_per_minute(df).write.parquet(f"{tmp_path}/backup")
    backups = dict.fromkeys(["t", "gone"], spark.read.parquet(f"{tmp_path}/backup"))
    live.replace("t", df.where("time > '2026-12-02 06:30:00' or v = 4"))
    if stop:
        def broken(*args, **kwargs):
            raise Stop

        with monkeypatch.context() as m:
            m.setattr(live, stop, broken)
            with pytest.raises(Stop):
                restore_tables(live, backups)
    for again in range(2):
        t, gone = restore_tables(live, backups).collect()
        if not stop:
            assert (t.live_rows, t.restored_rows, t.rows_after) == ((7, 0, 7) if again else (5, 2, 7))
        # The sample at the cutoff isn't back: the live table has a later one of that minute.
        assert held(live.read("t")) == sorted([r for r in ROWS if r[2] not in (2.0, 3.0)], key=str)
        assert held(live.read("gone")) == held(backups["gone"])
        assert (t.first_time, gone.first_time, gone.error) == (at(-30), at(-30), None)

"""Upkeep of live measurement tables: expiring old samples and putting lost ones back.

The live tables lie in a :class:`~tidemark.sinks.store.RollupStore`, by day, so only days that
change are rewritten. Tables are handled a few at a time, and one that fails
doesn't keep the others from being handled: its row carries the ``error`` and no counts. A run that stopped is
finished by running it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import col, ntz_literal, slot_start
from tidemark.operators.schema import helper_name
from tidemark.operators.thinning import MINUTE, keys_present
from tidemark.sinks.archive import SampleArchive
from tidemark.sinks.store import RollupStore

TABLES_AT_ONCE = 4


def _each(live: RollupStore, tables: Iterable[str], change: Callable[[str], tuple], counts: str) -> DataFrame:
    """One row per table with what ``change`` returns for it, or with its error."""
    width = len(counts.split(","))

    def one(table: str) -> tuple:
        try:
            return (table, *change(table), None)
        except (PySparkException, FileNotFoundError) as e:
            return (table, *[None] * width, str(e).splitlines()[0])

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        rows = list(pool.map(one, tables))
    return live.spark.createDataFrame(rows, f"measurement string, {counts}, error string")


def _size(rows: DataFrame, time_col: str) -> tuple[int, datetime | None]:
    return tuple(rows.agg(F.count("*"), F.min(col(time_col))).first())


def expire_tables(
    live: RollupStore, archive: SampleArchive, tables: Iterable[str], cutoff: datetime, keys: Sequence[str] = ("host",), time_col: str = "time"
) -> DataFrame:
    """Delete the samples at or before ``cutoff``, once the thinned rows of the whole table are archived.

    One row per table: measurement, rows_before, expired_rows, rows_after,
    archived_rows (all rows in its archive), first_time (the earliest left) and error.
    Rows without host expire too, though no archive takes them. A table left without rows still exists.
    """

    def change(table: str) -> tuple:
        rows = live.read(table)
        before, expired = rows.agg(F.count("*"), F.count_if(col(time_col) <= ntz_literal(cutoff))).first()
        archive.merge(table, rows, keys, time_col)
        live.expire(table, cutoff, time_col)
        after, first = _size(live.read(table), time_col)
        return before, expired, after, archive.read(table).count(), first

    return _each(live, tables, change,
                 "rows_before long, expired_rows long, rows_after long, archived_rows long, first_time timestamp_ntz")


def lost_rows(live: DataFrame, backup: DataFrame, keys: Sequence[str] = ("host",), time_col: str = "time") -> DataFrame:
    """The rows of ``backup`` for whose keys and minute ``live`` has no row, as often as they occur there."""
    minute = helper_name([*live.columns, *backup.columns], "minute")
    on = [*keys, minute]
    held = live.where(keys_present(keys, time_col)).select(*[col(k) for k in keys], slot_start(time_col, MINUTE).alias(minute))
    kept = backup.withColumn(minute, slot_start(time_col, MINUTE)).join(held.distinct(), on, "left_anti")
    return kept.select(*[col(c) for c in backup.columns])


def restore_tables(
    live: RollupStore, backups: Mapping[str, DataFrame], keys: Sequence[str] = ("host",), time_col: str = "time"
) -> DataFrame:
    """Put the rows of ``backups`` back that the live tables have lost; what is still there stays as it is.

    Backups are thinned tables, so a minute of a host counts as there if the
    live table has any row of it. A missing table is made from its backup. One row per backup: measurement,
    live_rows (before), restored_rows, rows_after, first_time (afterwards) and error.
    """

    def change(table: str) -> tuple:
        backup = backups[table]
        there = live.read(table) if live.exists(table) else None
        count = 0 if there is None else there.count()
        lost = backup if there is None else live.staged(table, lost_rows(there, backup, keys, time_col))
        restored = lost.count()
        live.append(table, lost, keys, time_col)
        return count, restored, *_size(live.read(table), time_col)

    return _each(live, backups, change, "live_rows long, restored_rows long, rows_after long, first_time timestamp_ntz")

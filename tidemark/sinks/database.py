"""Rollups stored as tables of a database of Spark's catalog, updated by upsert.

A table made here is partitioned by the UTC date of its rows, and an upsert
rewrites only the dates it touches. A table that was there before keeps its
layout; one without dates is rewritten whole. The merged rows are staged and noted before
they are swapped in, so a swap that stops part-way is repeated, as in :class:`~tidemark.sinks.store.RollupStore`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.timecols import col
from tidemark.sinks.store import PARTITION_COL, RollupStore, one_row_per_key
from tidemark.sources.database import qualified


class DatabaseStore(RollupStore):
    """Upserts into the tables of ``database``; ``root`` is a folder for staged rows and notes."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        super().__init__(spark, root)
        self.database = database

    def name(self, table: str) -> str:
        return qualified(self.database, table)

    def _stored(self, table: str) -> DataFrame | None:
        return self.spark.table(self.name(table)) if self.spark.catalog.tableExists(self.name(table)) else None

    def _create(self, table: str, rows: DataFrame) -> None:
        """An empty table for ``rows``, to be filled by a swap that can be repeated."""
        rows.limit(0).write.format("parquet").option("compression", self.compression).partitionBy(PARTITION_COL).saveAsTable(self.name(table))

    def _widen(self, table: str, rows: DataFrame) -> None:
        """Add the columns that a stored table lacks."""
        known = {c.lower() for c in self.spark.table(self.name(table)).columns}
        new = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema if f.name.lower() not in known]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({', '.join(new)})")

    def _publish(self, table: str, staging: str) -> None:
        # Inserts take from the session alone whether they replace single dates, so a session of its own does it.
        own = self.spark.newSession()
        own.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        columns = [col(c) for c in own.table(self.name(table)).columns]
        own.read.parquet(staging).select(*columns).write.insertInto(self.name(table), overwrite=True)
        self.spark.catalog.refreshTable(self.name(table))
        self._note(table, staging, True)

    def read(self, table: str) -> DataFrame:
        raw = self._raw(table)
        if raw is None:
            raise FileNotFoundError(f"no table {table!r} in database {self.database!r}")
        return raw.drop(PARTITION_COL)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str] = ("host",),
        time_col: str = "time",
        one_per_key: bool = True,
        stored: bool = False,
    ) -> None:
        """Insert ``rows``; a row replaces the stored row with the same keys and time entirely."""
        on = [*keys, time_col]
        new = rows if one_per_key else one_row_per_key(rows, on)
        if not (stored and one_per_key):
            new = self.staged(table, new)
        dated = self._partitioned(new, time_col)
        if self._raw(table) is None:
            self._create(table, dated)
        self._widen(table, new)
        held = self.spark.table(self.name(table))
        if PARTITION_COL in held.columns:
            new, dates = dated, self.touched(dated)
            held = self._in(held, dates)
        if new.isEmpty():
            return
        kept = held.join(new.select(*[col(c) for c in on]), on, "left_anti")
        staging = f"{self._run(table)}/merged"
        kept.unionByName(new, allowMissingColumns=True).write.parquet(staging)
        self._swap(table, staging)

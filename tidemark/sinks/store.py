"""The rollup store: Parquet tables keyed by (host, time), updated by upsert.

Each stored table lives in ``<root>/<table>`` and is partitioned by the UTC
date of ``time`` (column ``bin_date``), so an upsert rewrites only the dates
its new rows touch. An upsert

1. reads the stored rows of the touched dates (partition pruning),
2. drops those whose key reappears among the new rows (a left anti-join on
   (host, time), which spreads a hot host over many tasks because time is part
   of the key), adds the new rows,
3. writes the merged dates to a staging folder, and
4. swaps them in with a dynamic partition overwrite, which is repeated by the
   next reader or writer if it stops part-way.

Replacing whole rows on equal keys makes an upsert idempotent: applying the
same rows again, or again after a failure part-way, gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.timecols import col, ntz_literal

PARTITION_COL = "bin_date"
SWAP_SCHEMA = "staging string, done boolean"


def if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, None if the path is missing or holds no file. Other errors are raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class RollupStore:
    """Upsert-able tables below one root folder, partitioned by UTC date."""

    def __init__(self, spark: SparkSession, root: str, compression: str | None = None):
        self.spark = spark
        self.compression = compression or spark.conf.get("spark.sql.parquet.compression.codec")
        self.root = root.rstrip("/")
        self.parts = [PARTITION_COL]
        self._settled: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _raw(self, table: str) -> DataFrame | None:
        """The stored rows with their partition column; None if there is no such table."""
        if table not in self._settled:
            self._finish_swap(table)
        return self._stored(table)

    def _stored(self, table: str) -> DataFrame | None:
        # Upserts rewrite only some dates, so files of one table can differ in
        # columns (a field added later): merge all footers.
        rows = if_there(lambda: self.spark.read.option("mergeSchema", "true").parquet(self.path(table)))
        if rows is None:
            return None
        # A date without rows is held by one row of nulls.
        filled = [col(c).isNotNull() for c in rows.columns if c not in self.parts]
        return rows.where(reduce(lambda a, b: a | b, filled))

    def _hold(self, path: str, schema: StructType, dates: Sequence) -> None:
        """Add a row of nulls for each of ``dates``, which keeps an empty date or table readable."""
        held = self.spark.createDataFrame([(d,) for d in dates], f"{PARTITION_COL} date")
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in self.parts]
        held.select(*nulls, *self.parts).coalesce(1).write.mode("append").option("compression", self.compression).partitionBy(
            *self.parts).parquet(path)

    def _create(self, table: str, rows: DataFrame) -> None:
        self._write(rows, self.path(table))
        if self._stored(table) is None:
            self._hold(self.path(table), rows.schema, [date(1970, 1, 1)])

    def _note(self, table: str, staging: str, done: bool) -> None:
        note = self.spark.createDataFrame([(staging, done)], SWAP_SCHEMA)
        note.coalesce(1).write.mode("overwrite").json(f"{self.root}/_swaps/{table}")

    def _finish_swap(self, table: str) -> None:
        """Redo the last swap if it was noted as begun but not as done: its staged dates are complete."""
        notes = if_there(lambda: self.spark.read.schema(SWAP_SCHEMA).json(f"{self.root}/_swaps/{table}"))
        for note in notes.collect() if notes is not None else []:
            if not note.done:
                self._publish(table, note.staging)
        self._settled.add(table)

    def _publish(self, table: str, staging: str) -> None:
        # Staged files already hold one band of partitions each: no new shuffle.
        (
            self.spark.read.option("mergeSchema", "true").parquet(staging)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", self.compression)
            .partitionBy(*self.parts)
            .parquet(self.path(table))
        )
        self._note(table, staging, True)

    def _run(self, table: str) -> str:
        """A new folder for what one change of ``table`` stages."""
        return f"{self.root}/_staging/{table}-{uuid.uuid4().hex[:12]}"

    def staged(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` written down beside the tables and read back, so that they are computed once."""
        path = self._run(table)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def exists(self, table: str) -> bool:
        return self._raw(table) is not None

    def read(self, table: str) -> DataFrame:
        """The stored rows with their stored columns (the partition column left out)."""
        raw = self._raw(table)
        if raw is None:
            raise FileNotFoundError(f"no stored table {table!r} in {self.root}")
        return raw.drop(*self.parts)

    def _partitioned(self, rows: DataFrame, time_col: str) -> DataFrame:
        """``rows`` with the partition columns added (they must not exist yet)."""
        for p in self.parts:
            if p in rows.columns:
                raise ValueError(f"column name {p!r} is reserved by the store")
        return rows.withColumn(PARTITION_COL, col(time_col).cast("date"))

    def touched(self, rows: DataFrame) -> list[tuple]:
        """The partitions ``rows`` (with the partition column) fall in: one per date."""
        return [tuple(r) for r in rows.select(*self.parts).distinct().collect()]

    def _in(self, df: DataFrame, parts: list[tuple]) -> DataFrame:
        """Rows of the listed dates; a filter on the partition column only, so it prunes files."""
        return df.where(F.col(PARTITION_COL).isin([p[0] for p in parts]))

    def replace(self, table: str, rows: DataFrame, time_col: str = "time") -> None:
        """Write ``rows`` as the whole table (used to load a table into the store)."""
        self._create(table, self._partitioned(rows, time_col))

    def _clustered(self, rows: DataFrame, order: Sequence[str] = ("host", "time")) -> DataFrame:
        """Rows range-partitioned and sorted by (partition columns, ``order``).

        Each task then covers a narrow band of partitions, so a write spanning
        many days makes few files, each sorted for row-group pruning,
        while a large partition still spreads over several tasks.
        """
        order = [c for c in order if c in rows.columns]
        keys = [*[F.col(p) for p in self.parts], *[col(c) for c in order]]
        return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)

    def _write(self, rows: DataFrame, path: str, dynamic: bool = False) -> None:
        writer = self._clustered(rows).write.mode("overwrite").option("compression", self.compression)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.parts).parquet(path)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str] = ("host",),
        time_col: str = "time",
        one_per_key: bool = True,
        stored: bool = False,
    ) -> None:
        """Insert ``rows``; a row replaces the stored row with the same keys and time entirely.

        With ``one_per_key=False`` the rows may repeat a key: one row per key is
        kept, chosen deterministically (the least of the other columns), as a
        store that holds one point per key and time would. For ``stored`` see :meth:`merge`.
        """
        on = [*keys, time_col]
        new = rows if one_per_key else one_row_per_key(rows, on)
        self.merge(table, None, new, keys, time_col, stored and one_per_key)

    def delete_keys(
        self, table: str, doomed: DataFrame, keys: Sequence[str] = ("host",), time_col: str = "time"
    ) -> None:
        """Remove the stored rows whose (keys, time) appear in ``doomed``."""
        self.merge(table, doomed, None, keys, time_col)

    def append(self, table: str, rows: DataFrame, keys: Sequence[str] = ("host",), time_col: str = "time") -> None:
        """Add ``rows``, read from files, beside all that is stored; a table that is missing is made.

        They come in all at once, so after a stop either all or none of them are there.
        """
        self.merge(table, rows.limit(0), rows, keys, time_col, stored=True)

    def expire(self, table: str, cutoff: datetime, time_col: str = "time") -> None:
        """Remove all rows with a time at or before ``cutoff``; only dates that hold such rows are rewritten."""
        held = self._raw(table)
        if held is None:
            return
        past = held.where((F.col(PARTITION_COL) <= F.lit(cutoff.date())) & (col(time_col) <= ntz_literal(cutoff)))
        if dates := self.touched(past):
            left = self._in(held, dates).where(col(time_col) > ntz_literal(cutoff))
            self.swap_in(table, left, dates, f"{self._run(table)}/left")

    def merge(
        self,
        table: str,
        remove: DataFrame | None,
        add: DataFrame | None,
        keys: Sequence[str] = ("host",),
        time_col: str = "time",
        stored: bool = False,
    ) -> None:
        """Drop stored rows whose (keys, time) occur in ``remove`` (default: in ``add``), then add ``add``.

        ``add`` is computed once: it is staged first, and the touched
        partitions and replaced keys are read from the staged copy. With ``stored`` the
        rows come straight from files already, which are read again instead. Only the
        partitions that ``remove`` and ``add`` touch are read and rewritten.
        """
        on = [*keys, time_col]
        run = self._run(table)
        held = self._raw(table)
        if add is not None:
            add_p = self._partitioned(add, time_col)
            if held is None:
                self._create(table, add_p)
                return
            if not stored:
                self._write(add_p, f"{run}/add")
                add_p = self.spark.read.schema(add_p.schema).parquet(f"{run}/add")
        else:
            add_p = None
        if held is None:
            return
        if remove is None:
            remove_p = add_p.select(*[col(c) for c in on], *self.parts)
        else:
            remove_p = self._partitioned(remove.select(*[col(c) for c in on]), time_col)
        touched = remove_p.select(*self.parts)
        if add_p is not None and remove is not None:
            touched = touched.union(add_p.select(*self.parts))
        # The touched partitions: one per day the change spans.
        parts = self.touched(touched)
        if not parts:
            return
        kept = self._in(held, parts).join(remove_p.drop(*self.parts), on=on, how="left_anti")
        kept = kept.select(*[col(c) for c in held.columns])
        merged = kept if add_p is None else kept.unionByName(add_p, allowMissingColumns=True)
        self.swap_in(table, merged, parts, f"{run}/merged")

    def swap_in(self, table: str, rows: DataFrame, dates: list[tuple], staging: str) -> None:
        """Replace the partitions ``dates`` by ``rows`` (which carry the partition column).

        The rows are first written to a staging folder, since a table cannot be
        read and overwritten by the same job. The swap is noted before it begins
        and after it ends. If it stops in between, when some dates may be gone
        already, the next reader or writer repeats it from the staging folder.
        One writer at a time may change a table.
        """
        self._write(rows, staging)
        left = self.touched(self.spark.read.schema(rows.schema).parquet(staging))
        if emptied := [d[0] for d in dates if d not in left]:
            self._hold(staging, rows.schema, emptied)
        self._swap(table, staging)

    def _swap(self, table: str, staging: str) -> None:
        # Until the swap is through, this store too must look whether to repeat it.
        self._settled.discard(table)
        self._note(table, staging, False)
        self._publish(table, staging)
        self._settled.add(table)


def one_row_per_key(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """One row per key: the least of the other columns, compared as a struct.

    An aggregate with map-side combining, so many rows sharing a key collapse
    before the shuffle; identical repeats give back that row.
    """
    others = [c for c in rows.columns if c not in on]
    if not others:
        return rows.dropDuplicates(list(on))
    pick = "_row"
    return (
        rows.groupBy(*[col(c) for c in on])
        .agg(F.min(F.struct(*[col(c) for c in others])).alias(pick))
        .select(*[col(c) for c in on], *[F.col(pick)[c].alias(c) for c in others])
        .select(*[col(c) for c in rows.columns])
    )

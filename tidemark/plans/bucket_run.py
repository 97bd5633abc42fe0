"""Roll up every discovered table of a bucket, one Spark plan per table.

For each table named by the catalog listing (user schema, rollups and Windows
process tables excluded):

1. read it and check its ``time`` and ``host`` columns,
2. thin it and write a GZIP Parquet snapshot ordered by host and time, with a
   size report,
3. keep the retention window of the snapshot,
4. aggregate it (or pass it through when it has no numeric field),
5. upsert the result into ``<table>_<agg>_downsampled``,

and record one status row: ``written``, ``passthrough`` (no numeric field;
rows stored unaggregated, or ``skipped`` when the settings ask for that),
``empty`` (nothing inside the retention window) or ``failed`` (the table is
missing, lacks its time or host column, or a step failed; the run goes on). Schemas differ between tables, so each gets its own plan; only
names and row counts reach the Spark driver.

A run is restartable: each finished table's status is journaled under the
store, keyed by bucket and run time, and a restarted run skips the tables the
journal holds, but for failed ones. Every step replaces what it writes (snapshots whole, rollups by
key), so a table stopped part-way is simply done again.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.functions.timecols import col, retention_cutoff
from tidemark.operators.downsample import retention_filter
from tidemark.operators.thinning import last_per_minute
from tidemark.plans.measurement import rollup_or_passthrough
from tidemark.plans.settings import RunSettings
from tidemark.sinks.snapshot import snapshot_path, snapshot_report, write_snapshot
from tidemark.sinks.store import RollupStore
from tidemark.sources.bucket import Bucket, MeasurementError
from tidemark.sources.catalog import discover_measurements

STATUS_SCHEMA = StructType(
    [
        StructField("measurement", StringType()),
        StructField("status", StringType()),
        StructField("thinned_rows", LongType()),
        StructField("retained_rows", LongType()),
        StructField("written_rows", LongType()),
        StructField("error", StringType()),
    ]
)


class RunStopped(RuntimeError):
    """Raised when a run was asked to stop after a number of tables."""


@dataclass
class TableStatus:
    measurement: str
    status: str
    thinned_rows: int | None = None
    retained_rows: int | None = None
    written_rows: int | None = None
    error: str | None = None


def discovered_names(bucket: Bucket, settings: RunSettings) -> list[str]:
    """The work list, each name once, in listing order (a few catalog rows)."""
    rows = discover_measurements(bucket.listing(), settings.schema, settings.exclude).collect()
    return list(dict.fromkeys(r.Measurement for r in rows))


def destination(table: str, settings: RunSettings) -> str:
    return f"{table}_{settings.agg}_downsampled"


def run_key(bucket: Bucket, settings: RunSettings) -> str:
    token = f"{bucket.name}|{settings.now.isoformat()}|{settings.agg}|{settings.interval}|{settings.retention}"
    return hashlib.sha1(token.encode()).hexdigest()[:16]


def sent_path(store: RollupStore, key: str, table: str) -> str:
    """Where a run keeps the exact rows it sent to the store for one table."""
    return f"{store.root}/_sent/{key}/{hashlib.sha1(table.encode()).hexdigest()[:16]}"


class BucketRun:
    """One rollup run over a bucket."""

    def __init__(
        self,
        spark: SparkSession,
        bucket: Bucket,
        store: RollupStore,
        snapshot_root: str,
        settings: RunSettings,
        parallel_tables: int = 4,
    ):
        self.parallel_tables = parallel_tables
        self.spark = spark
        self.bucket = bucket
        self.store = store
        self.snapshot_root = snapshot_root
        self.settings = settings
        self.key = run_key(bucket, settings)
        self.journal = f"{store.root}/_progress/{self.key}"

    # -- journal -----------------------------------------------------------------
    def finished(self) -> dict[str, TableStatus]:
        try:
            rows = (
                self.spark.read.schema(STATUS_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(self.journal)
                .collect()
            )
        except AnalysisException:
            return {}
        return {r.measurement: TableStatus(*r) for r in rows}

    def _record(self, st: TableStatus) -> None:
        name = hashlib.sha1(st.measurement.encode()).hexdigest()[:16]
        (
            self.spark.createDataFrame([astuple(st)], STATUS_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .json(f"{self.journal}/{name}")
        )

    # -- one table ---------------------------------------------------------------
    def roll_up(self, table: str) -> TableStatus:
        """Snapshot, retain, aggregate and store one table; never raises."""
        s = self.settings
        try:
            df = self.bucket.scan_measurement(table, s.time_col, s.keys)
            path = snapshot_path(self.snapshot_root, self.bucket.name, table)
            # Both counts are gathered while the snapshot is written: no extra pass.
            counts = Observation(f"snapshot-{uuid.uuid4().hex[:8]}")
            metrics = [
                F.count(F.lit(1)).alias("thinned"),
                F.count(F.when(col(s.time_col) > retention_cutoff(s.now, s.retention), 1)).alias("retained"),
            ]
            thinned = last_per_minute(df, s.keys, s.time_col)
            write_snapshot(thinned, path, s.keys, s.time_col, s.compression, observe=(counts, metrics))
            got = counts.get
            n_thinned, n_retained = int(got["thinned"]), int(got["retained"])
            snapshot_report(self.spark, self.bucket.name, table, path).write.mode("overwrite").parquet(
                self._report_path(table)
            )
            if n_retained == 0:
                return TableStatus(table, "empty", n_thinned, 0)
            retained = retention_filter(self.spark.read.parquet(path), s.now, s.retention, s.time_col)
            status, rows = rollup_or_passthrough(retained, s.interval, s.agg, s.keys, s.time_col)
            if status == "passthrough" and s.on_no_numeric == "skip":
                return TableStatus(table, "skipped", n_thinned, n_retained)
            sent = sent_path(self.store, self.key, table)
            sent_count = Observation(f"sent-{uuid.uuid4().hex[:8]}")
            rows.observe(sent_count, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(sent)
            written = int(sent_count.get["n"])
            self.store.upsert(
                destination(table, s),
                self.spark.read.schema(rows.schema).parquet(sent),
                s.keys,
                s.time_col,
                one_per_key=status == "written",
                stored=True,
            )
            return TableStatus(table, status, n_thinned, n_retained, written)
        except MeasurementError as e:
            return TableStatus(table, "failed", error=str(e))
        except Exception as e:  # any failure of this table is recorded and the run goes on
            return TableStatus(table, "failed", error=f"{type(e).__name__}: {e}")

    # -- whole bucket ------------------------------------------------------------
    def run(self, stop_after: int | None = None, retry_failed: bool = True) -> DataFrame:
        """Roll up every table not yet finished; return one status row per table.

        Up to ``parallel_tables`` tables are rolled up at once: their Spark jobs
        are independent and share the cluster. ``stop_after`` ends the call with
        :class:`RunStopped` once that many tables were processed in it, leaving
        the rest to a restart. Tables that failed before are tried again
        unless ``retry_failed`` is off.
        """
        before = self.finished()
        done = dict(before)
        if retry_failed:
            done = {t: st for t, st in done.items() if st.status != "failed"}
        names = discovered_names(self.bucket, self.settings)
        failed = {t for t, st in before.items() if st.status == "failed"}
        # Tables that failed before come last, so that they hold up no other.
        pending = sorted((t for t in names if t not in done), key=lambda t: t in failed)
        todo = pending if stop_after is None else pending[:stop_after]

        def one(table: str) -> TableStatus:
            st = self.roll_up(table)
            self._record(st)
            return st

        with ThreadPoolExecutor(max_workers=max(1, self.parallel_tables)) as pool:
            results = dict(zip(todo, pool.map(one, todo)))
        if len(todo) < len(pending):
            raise RunStopped(f"stopped after {len(todo)} tables")
        out = [done.get(t) or results[t] for t in names]
        return self.spark.createDataFrame([astuple(st) for st in out], STATUS_SCHEMA)

    def _report_path(self, table: str) -> str:
        return f"{self.store.root}/_reports/{self.key}/{hashlib.sha1(table.encode()).hexdigest()[:16]}"

    def reports(self) -> DataFrame:
        """The size report of every snapshot this run wrote (one row per snapshot)."""
        schema = "bucket string, measurement string, key string, bytes bigint, columns array<string>, markdown string"
        try:
            return (
                self.spark.read.schema(schema)
                .option("recursiveFileLookup", "true")
                .parquet(f"{self.store.root}/_reports/{self.key}")
            )
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def sent(self, table: str) -> DataFrame:
        """The rows this run sent to the store for ``table``."""
        return self.spark.read.parquet(sent_path(self.store, self.key, table))

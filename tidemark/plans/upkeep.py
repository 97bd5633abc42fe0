"""Jobs that keep stored data right and complete over time, each taking ``(spark, bucket_dir)``.

They redo bins after late arrivals, archive samples before the source expires
them, and audit the stored rollup. See :mod:`tidemark.plans.jobs` for how jobs get their
parameters and where they write.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.functions.timecols import col, ntz_literal, retention_cutoff
from tidemark.operators.late_rows import bins_of, redo_bins
from tidemark.operators.quality import rollup_findings
from tidemark.operators.schema import field_plan
from tidemark.plans.measurement import downsample_measurement as rollup
from tidemark.plans.settings import RunSettings, run_dir
from tidemark.sinks.archive import SampleArchive
from tidemark.sinks.store import RollupStore
from tidemark.sources.bucket import Bucket

#: When the second of two runs takes over from the first.
SECOND_RUN = datetime(2026, 12, 10)
#: The oldest sample the source still holds at the second run.
STILL_HELD = datetime(2026, 12, 1)


def refresh_rollup(store: RollupStore, table: str, rows: DataFrame, new: Column, s: RunSettings) -> None:
    """Redo the stored bins of ``table`` that the ``new`` ones among ``rows`` fall in, from all ``rows``.

    A bin that is now incomplete is taken out of the store. No other bin
    changes, and doing it again changes nothing. On an empty store this stores the whole rollup.
    """
    bins = store.staged(table, bins_of(rows.where(new), s.now, s.interval, s.retention, s.keys, s.time_col))
    store.merge(table, bins, redo_bins(rows, bins, s.now, s.interval, s.retention, s.agg, s.keys, s.time_col), s.keys, s.time_col)


def add_to_rollup(store: RollupStore, table: str, rows: DataFrame, s: RunSettings) -> None:
    """Upsert the rollup of ``rows`` into the stored one, which gains the fields it doesn't have yet.

    Bins from before a field was reported stay without it: a fresh rollup lacks its mean there, so it
    leaves those bins out and replaces none of them.
    """
    store.upsert(table, rollup(rows, s.now, s.interval, s.retention, s.agg, s.keys, s.time_col), s.keys, s.time_col)


def refresh_late_bins(spark: SparkSession, bucket_dir: str, since: datetime = SECOND_RUN) -> DataFrame:
    """The stored rollup of the cpu feed after a run over what had arrived by ``since`` and one over the rest."""
    s = RunSettings.from_session(spark)
    feed = Bucket(spark, bucket_dir, s.bucket).scan_measurement("cpu_feed", s.time_col, s.keys)
    store, table = RollupStore(spark, f"{run_dir(spark, 'late-bins')}/store"), f"cpu_feed_{s.agg}_downsampled"
    early = col("received") < ntz_literal(since)
    refresh_rollup(store, table, feed.where(early), early, s)
    refresh_rollup(store, table, feed, ~early, s)
    return store.read(table)


def archive_measurement(
    spark: SparkSession, bucket_dir: str, table: str = "cpu", until: datetime = SECOND_RUN, held_from: datetime = STILL_HELD
) -> DataFrame:
    """The archive of a table after a run before ``until`` and one after the source expired all before ``held_from``."""
    s = RunSettings.from_session(spark)
    rows = Bucket(spark, bucket_dir, s.bucket).scan_measurement(table, s.time_col, s.keys)
    archive = SampleArchive(spark, f"{run_dir(spark, 'archive')}/archive")
    archive.merge(table, rows.where(col(s.time_col) < ntz_literal(until)), s.keys, s.time_col)
    archive.merge(table, rows.where(col(s.time_col) >= ntz_literal(held_from)), s.keys, s.time_col)
    return archive.read(table).select(*[col(c) for c in rows.columns])


def audit_rollup(raw: DataFrame, stored: DataFrame, s: RunSettings) -> DataFrame:
    """Retained bins that a stored rollup lacks, holds differently, or holds without raw rows behind them."""
    inside = lambda df: df.where(col(s.time_col) > retention_cutoff(s.now, s.retention))
    fresh = rollup(raw, s.now, s.interval, s.retention, s.agg, s.keys, s.time_col)
    fields = field_plan(stored.schema, s.time_col, s.keys).averaged
    return rollup_findings(inside(fresh), inside(stored), fields, keys=s.keys, time_col=s.time_col)


def audit_stored_rollup(spark: SparkSession, bucket_dir: str, table: str = "cpu") -> DataFrame:
    """What is missing, outdated or unbacked in the stored cpu rollup; the store is only read."""
    s = RunSettings.from_session(spark)
    bucket = Bucket(spark, bucket_dir, s.bucket)
    return audit_rollup(bucket.scan_measurement(table, s.time_col, s.keys), bucket.read(f"{table}_{s.agg}_downsampled"), s)

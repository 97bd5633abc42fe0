"""Ready-to-run jobs, one per query, each taking ``(spark, bucket_dir)``.

``bucket_dir`` is a bucket folder (see :mod:`tidemark.sources.bucket`). Other
parameters come from :class:`~tidemark.plans.settings.RunSettings`: the run
time ``now``, the bucket name, retention and bin width. Jobs that write
(snapshots, the rollup store, text points, stream state) do so in a fresh
folder below the cluster's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemark.functions.naming import destination_name, format_bytes, name_matches, report_key
from tidemark.functions.timecols import (
    col,
    floor_micros,
    ntz_literal,
    retention_cutoff,
    time_bin,
    truncate_minute,
)
from tidemark.operators.downsample import (
    downsample,
    downsample_from_first_day,
    drop_incomplete_bins,
    minute_maxima,
    nanosecond_means,
    non_numeric_passthrough,
    retention_filter,
)
from tidemark.operators.ordering import (
    limited_scan as limit_rows,
    order_by_host_time as sort_host_time,
    order_by_time as sort_time,
    preview,
    with_part,
)
from tidemark.operators.quality import (
    bin_gaps,
    daily_series_cardinality,
    incomplete_bins,
    null_key_rows,
    repeated_rows,
    series_inventory as inventory,
    series_percentiles,
)
from tidemark.operators.schema import field_plan, helper_name, numeric_fields as numeric_columns
from tidemark.operators.thinning import (
    MINUTE,
    keys_present,
    join_latest_times as semi_join_latest,
    last_per_minute as thin,
    latest_time_per_minute as latest_times,
    thinning_dropped_series as dropped_series,
)
from tidemark.plans.bucket_run import BucketRun, RunStopped, discovered_names
from tidemark.plans.measurement import downsample_measurement as rollup, thin_and_retain
from tidemark.plans.settings import RunSettings, run_dir
from tidemark.sinks.line_protocol import to_line_protocol, write_line_protocol
from tidemark.sinks.snapshot import (
    snapshot_bytes,
    snapshot_path,
    snapshot_report as report_one,
    write_snapshot,
)
from tidemark.sinks.store import RollupStore
from tidemark.sources.bucket import Bucket, MeasurementError, check_measurement
from tidemark.sources.catalog import (
    discover_measurements as discover,
    exclude_tables as exclude,
    filter_schema as keep_schema,
    rename_column as rename,
)

#: Windows processor counters whose per-minute maxima feed capacity reports,
#: with the names those maxima are published under (spelling as published).
WIN_CPU_MAXIMA = (
    ("Percent_User_Time", "max_user_time"),
    ("Percent_Privileged_Time", "max_priviliged_time"),
    ("Percent_DPC_Time", "max_dpc_time"),
    ("Percent_Interrupt_Time", "max_interrupt_time"),
)


def _setup(spark: SparkSession, bucket_dir: str, **overrides) -> tuple[RunSettings, Bucket]:
    s = RunSettings.from_session(spark, **overrides)
    return s, Bucket(spark, bucket_dir, s.bucket)


def _store(spark: SparkSession, job: str) -> RollupStore:
    return RollupStore(spark, f"{run_dir(spark, job)}/store")


def _union(frames: list[DataFrame], schema: StructType, spark: SparkSession) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def existing_measurements(bucket: Bucket, s: RunSettings) -> list[tuple[str, DataFrame]]:
    """Discovered tables that exist, each with its DataFrame."""
    out = []
    for name in discovered_names(bucket, s):
        try:
            out.append((name, bucket.read(name)))
        except MeasurementError:
            continue
    return out


def in_series(name: str, df: DataFrame, s: RunSettings) -> bool:
    """Whether a table has the time and host columns by which its rows form series."""
    try:
        check_measurement(name, df.schema, s.time_col, s.keys)
        return True
    except MeasurementError:
        return False


def _snapshot(name: str, df: DataFrame, path: str, s: RunSettings) -> DataFrame:
    """A table's thinned rows as a snapshot; without a usable time or host column no row is in a series, so none is kept."""
    if in_series(name, df, s):
        return write_snapshot(thin(df, s.keys, s.time_col), path, s.keys, s.time_col, s.compression)
    return write_snapshot(df.limit(0), path, (), df.columns[0], s.compression)


# ---------------------------------------------------------------- catalog
def list_tables(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Every catalog listing row as (db_schema_name, table_name)."""
    _, b = _setup(spark, bucket_dir)
    return b.list_tables()


def rename_column(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """The listing with table_name called Measurement."""
    _, b = _setup(spark, bucket_dir)
    return rename(b.listing())


def filter_schema(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Listing rows of the user schema."""
    s, b = _setup(spark, bucket_dir)
    return keep_schema(b.list_tables(), s.schema)


def exclude_tables(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Listing rows that are neither stored rollups nor Windows process tables."""
    s, b = _setup(spark, bucket_dir)
    return exclude(b.list_tables(), "table_name", s.exclude)


def name_matches_job(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Each listed name with whether the exclusion pattern matches it."""
    s, b = _setup(spark, bucket_dir)
    return b.listing().select("table_name", name_matches("table_name", s.exclude).alias("matches"))


def discover_measurements(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """The names a bucket run rolls up."""
    s, b = _setup(spark, bucket_dir)
    return discover(b.listing(), s.schema, s.exclude)


def report_key_job(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """The report key of every discovered table."""
    s, b = _setup(spark, bucket_dir)
    return discover(b.listing(), s.schema, s.exclude).select(
        F.col("Measurement").alias("measurement"),
        report_key(s.bucket, F.col("Measurement")).alias("key"),
    )


# ---------------------------------------------------------------- scans and scalar functions
def scan_measurement(spark: SparkSession, bucket_dir: str, table: str = "mem") -> DataFrame:
    """A measurement read whole after its time and host columns are checked."""
    s, b = _setup(spark, bucket_dir)
    return b.scan_measurement(table, s.time_col, s.keys)


def limited_scan(spark: SparkSession, bucket_dir: str, n: int = 100_000) -> DataFrame:
    """At most n rows of cpu."""
    _, b = _setup(spark, bucket_dir)
    return limit_rows(b.read("cpu"), n)


def truncate_minute_job(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Each cpu time with its whole minute."""
    _, b = _setup(spark, bucket_dir)
    return b.scan_measurement("cpu").select("time", truncate_minute("time").alias("minute"))


def time_bin_job(spark: SparkSession, bucket_dir: str, width: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Each cpu time with the start of its bin."""
    _, b = _setup(spark, bucket_dir)
    return b.scan_measurement("cpu").select("time", time_bin("time", width).alias("bin_start"))


def retention_filter_job(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """cpu rows newer than the retention cutoff."""
    s, b = _setup(spark, bucket_dir)
    return retention_filter(b.scan_measurement("cpu"), s.now, s.retention)


# ---------------------------------------------------------------- thinning
def latest_time_per_minute(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Latest time of each cpu host in each minute."""
    _, b = _setup(spark, bucket_dir)
    return latest_times(b.scan_measurement("cpu"))


def join_latest_times(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """cpu rows whose (host, time) is a latest per-minute time."""
    _, b = _setup(spark, bucket_dir)
    cpu = b.scan_measurement("cpu")
    return semi_join_latest(cpu, latest_times(cpu))


def last_per_minute(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """cpu thinned to each host-minute's latest rows."""
    _, b = _setup(spark, bucket_dir)
    return thin(b.scan_measurement("cpu"))


def thinning_dropped_series(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Per-core latest cpu samples that host-level thinning drops."""
    _, b = _setup(spark, bucket_dir)
    return dropped_series(b.scan_measurement("cpu"))


def order_by_host_time(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Thinned cpu rows ordered by host, then time."""
    _, b = _setup(spark, bucket_dir)
    return sort_host_time(thin(b.scan_measurement("cpu")))


def order_by_time(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Retained thinned cpu rows ordered by time."""
    s, b = _setup(spark, bucket_dir)
    return sort_time(thin_and_retain(b.scan_measurement("cpu"), s.now, s.retention))


def preview_rows(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """First 7 retained thinned cpu rows and first 5 rollup rows, tagged by part."""
    s, b = _setup(spark, bucket_dir)
    cpu = b.scan_measurement("cpu")
    fields = [c for c in cpu.columns if c not in ("time", "host", "cpu")]
    first_in = preview(thin_and_retain(cpu, s.now, s.retention), 7, ["time", "host", "cpu", *fields])
    first_out = preview(rollup(cpu, s.now, s.interval, s.retention), 5, ["time", "host"])
    first_out = first_out.select(
        "time", "host", F.lit(None).cast("string").alias("cpu"), *fields
    )
    return with_part(first_in.select(*cpu.columns), "input").unionByName(
        with_part(first_out.select(*cpu.columns), "rollup")
    )


# ---------------------------------------------------------------- rollups
def downsample_measurement(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Ten-minute cpu means per host over the retained thinned samples."""
    s, b = _setup(spark, bucket_dir)
    return rollup(b.scan_measurement("cpu"), s.now, s.interval, s.retention, s.agg, table="cpu")


def downsample_mean(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Ten-minute mem means per host, incomplete bins kept."""
    s, b = _setup(spark, bucket_dir)
    return downsample(thin_and_retain(b.read("mem"), s.now, s.retention), s.interval, drop_incomplete=False)


def drop_incomplete_bins_job(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """The mem rollup bins whose every mean is present."""
    s, b = _setup(spark, bucket_dir)
    mem = b.read("mem")
    means = downsample(thin_and_retain(mem, s.now, s.retention), s.interval, drop_incomplete=False)
    return drop_incomplete_bins(means, field_plan(mem.schema).numeric)


def _rollup_into_store(spark: SparkSession, bucket_dir: str, table: str, agg: str = "mean", job: str = "rollup") -> DataFrame:
    s, b = _setup(spark, bucket_dir, agg=agg)
    df = b.scan_measurement(table, s.time_col, s.keys)
    out = rollup(df, s.now, s.interval, s.retention, agg, s.keys, s.time_col, table)
    store = _store(spark, job)
    dest = f"{table}_{agg}_downsampled"
    store.upsert(dest, out, s.keys, s.time_col)
    return store.read(dest).select(*out.columns)


def downsample_mem(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Ten-minute mem rollup, upserted into mem_mean_downsampled."""
    return _rollup_into_store(spark, bucket_dir, "mem", job="downsample-mem")


def downsample_disk(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Ten-minute disk rollup over all mounts, upserted into disk_mean_downsampled."""
    return _rollup_into_store(spark, bucket_dir, "disk", job="downsample-disk")


def downsample_win_cpu(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Ten-minute Windows processor rollup, upserted into win_cpu_mean_downsampled."""
    return _rollup_into_store(spark, bucket_dir, "win_cpu", job="downsample-win-cpu")


def downsample_syslog(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Ten-minute rollup of syslog's numeric fields, upserted into syslog_mean_downsampled."""
    return _rollup_into_store(spark, bucket_dir, "syslog", job="downsample-syslog")


def downsample_measurement_max(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Ten-minute cpu maxima, upserted into cpu_max_downsampled."""
    return _rollup_into_store(spark, bucket_dir, "cpu", agg="max", job="downsample-max")


def downsample_by_series(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Ten-minute cpu rollup per host and core, each core thinned on its own."""
    s, b = _setup(spark, bucket_dir)
    keys = ("host", "cpu")
    cpu = b.scan_measurement("cpu")
    return downsample(thin_and_retain(cpu, s.now, s.retention, keys), s.interval, keys=keys)


def downsample_7min_bins(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Seven-minute cpu rollup with bins counted from each host's first retained midnight."""
    s, b = _setup(spark, bucket_dir)
    cpu = b.scan_measurement("cpu")
    minute = helper_name(cpu.columns, "minute")
    kept = thin(retention_filter(cpu, s.now, s.retention), s.keys, s.time_col, slot_col=minute)
    return downsample_from_first_day(kept, timedelta(minutes=7), s.keys, s.time_col, minute_col=minute)


def hourly_rollup_of_rollups(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Hourly means per host of the stored ten-minute cpu means."""
    _, b = _setup(spark, bucket_dir)
    return downsample(b.read("cpu_mean_downsampled"), timedelta(hours=1))


def downsample_max(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Per host and minute, maxima of four Windows processor counters over raw rows, in time order."""
    _, b = _setup(spark, bucket_dir)
    return minute_maxima(b.read("win_cpu"), WIN_CPU_MAXIMA)


def non_numeric_passthrough_job(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """service_status thinned and retained, passed through unaggregated."""
    s, b = _setup(spark, bucket_dir)
    return non_numeric_passthrough(thin_and_retain(b.read("service_status"), s.now, s.retention))


# ---------------------------------------------------------------- per-table reports
NUMERIC_FIELDS_SCHEMA = StructType(
    [
        StructField("measurement", StringType()),
        StructField("field", StringType()),
        StructField("data_type", StringType()),
        StructField("position", IntegerType()),
    ]
)


def numeric_fields(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """The columns a mean rollup averages, per discovered table that exists."""
    s, b = _setup(spark, bucket_dir)
    rows = [
        (name, f, t, p)
        for name, df in existing_measurements(b, s)
        for f, t, p in numeric_columns(df.schema, s.time_col, s.keys)
    ]
    return spark.createDataFrame(rows, NUMERIC_FIELDS_SCHEMA)


SCHEMA_REPORT_SCHEMA = StructType(
    [
        StructField("measurement", StringType()),
        StructField("exists", BooleanType()),
        StructField("valid", BooleanType()),
        StructField("columns", ArrayType(StringType())),
        StructField("averaged", ArrayType(StringType())),
        StructField("dropped", ArrayType(StringType())),
    ]
)


def measurement_schema_report(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Per discovered table: does it exist, can it be rolled up, which columns are averaged or dropped."""
    s, b = _setup(spark, bucket_dir)
    rows = []
    for name in discovered_names(b, s):
        if not b.exists(name):
            rows.append((name, False, False, [], [], []))
            continue
        schema = b.read(name).schema
        try:
            check_measurement(name, schema, s.time_col, s.keys)
            valid = True
        except MeasurementError:
            valid = False
        plan = field_plan(schema, s.time_col, s.keys)
        rows.append((name, True, valid, list(schema.fieldNames()), list(plan.averaged), list(plan.dropped)))
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def _thin_counts(name: str, df: DataFrame, s: RunSettings) -> DataFrame:
    """raw, thinned and retained row counts of one table; only rows with a key are shuffled."""
    none = F.lit(0).cast("bigint")
    if not in_series(name, df, s):
        return df.agg(F.lit(name).alias("measurement"), F.count(F.lit(1)).alias("raw_rows"), none.alias("thinned_rows"), none.alias("retained_rows"))
    retained = F.when(col(s.time_col) > retention_cutoff(s.now, s.retention), 1)
    raw = df.agg(F.count(F.lit(1)).alias("raw_rows"), none.alias("thinned_rows"), none.alias("retained_rows"))
    kept = thin(df.select(*[col(c) for c in (*s.keys, s.time_col)]), s.keys, s.time_col).agg(
        none, F.count(F.lit(1)), F.count(retained))
    return raw.union(kept).agg(F.lit(name).alias("measurement"), *[F.sum(c).alias(c) for c in raw.columns])


def row_count(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Raw, thinned and retained row counts of every discovered table."""
    s, b = _setup(spark, bucket_dir)
    frames = [_thin_counts(n, df, s) for n, df in existing_measurements(b, s)]
    schema = StructType([StructField("measurement", StringType())] + [
        StructField(c, LongType()) for c in ("raw_rows", "thinned_rows", "retained_rows")
    ])
    return _union(frames, schema, spark)


def skip_empty(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Tables with no rows left after thinning and retention get no rollup."""
    return row_count(spark, bucket_dir).select(
        "measurement", "retained_rows", (F.col("retained_rows") == 0).alias("empty")
    )


def repeated_points_report(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Per table, rows that repeat another row exactly."""
    s, b = _setup(spark, bucket_dir)
    frames = [
        repeated_rows(df).select(F.lit(n).alias("measurement"), "raw_rows", "distinct_rows", "repeated_rows")
        for n, df in existing_measurements(b, s)
    ]
    return _union(frames, StructType([StructField("measurement", StringType())] + [
        StructField(c, LongType()) for c in ("raw_rows", "distinct_rows", "repeated_rows")
    ]), spark)


def approx_series_cardinality(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Estimated distinct hosts per table and UTC day."""
    s, b = _setup(spark, bucket_dir)
    frames = [
        daily_series_cardinality(df, "host", s.time_col).select(F.lit(n).alias("measurement"), "day", "hosts")
        for n, df in existing_measurements(b, s)
        if in_series(n, df, s)
    ]
    schema = "measurement string, day date, hosts double"
    return _union(frames, spark.createDataFrame([], schema).schema, spark)


def approx_host_usage_percentiles(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of user CPU per host over retained thinned samples."""
    s, b = _setup(spark, bucket_dir)
    return series_percentiles(thin_and_retain(b.scan_measurement("cpu"), s.now, s.retention), "usage_user")


def quarantine_null_hosts(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """mem rows with a null host, written apart from the rollup and read back."""
    _, b = _setup(spark, bucket_dir)
    path = f"{run_dir(spark, 'quarantine')}/mem"
    null_key_rows(b.read("mem")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dropped_bins_report(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Per table, the ten-minute bins the rollup drops because a mean is missing, and which.

    Shows why hosts vanish from a rollup (a host that never reports swap, a
    field null in every row of a bin) before anyone wonders where they went.
    """
    s, b = _setup(spark, bucket_dir)
    frames = []
    for name, df in existing_measurements(b, s):
        plan = field_plan(df.schema, s.time_col, s.keys)
        if not plan.can_roll_up or not in_series(name, df, s):
            continue
        means = downsample(thin_and_retain(df, s.now, s.retention), s.interval, s.agg, drop_incomplete=False)
        frames.append(
            incomplete_bins(means, plan.numeric).select(F.lit(name).alias("measurement"), "host", "time", "missing")
        )
    schema = StructType(
        [
            StructField("measurement", StringType()),
            StructField("host", StringType()),
            StructField("time", TimestampNTZType()),
            StructField("missing", ArrayType(StringType())),
        ]
    )
    return _union(frames, schema, spark)


def series_inventory(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Per table and host: first and last sample, row count, and whether it still reports inside retention."""
    s, b = _setup(spark, bucket_dir)
    cutoff = retention_cutoff(s.now, s.retention)
    frames = [
        inventory(df, cutoff, "host", s.time_col).select(
            F.lit(n).alias("measurement"), "host", "first_time", "last_time", "rows", "active"
        )
        for n, df in existing_measurements(b, s)
        if in_series(n, df, s)
    ]
    schema = "measurement string, host string, first_time timestamp_ntz, last_time timestamp_ntz, rows bigint, active boolean"
    return _union(frames, spark.createDataFrame([], schema).schema, spark)


# ---------------------------------------------------------------- snapshots and reports
def snapshot_measurement(spark: SparkSession, bucket_dir: str, table: str = "cpu") -> DataFrame:
    """Thinned cpu rows written as a GZIP Parquet snapshot ordered by host and time, read back."""
    s, b = _setup(spark, bucket_dir)
    path = snapshot_path(f"{run_dir(spark, 'snapshot')}/snapshots", s.bucket, table)
    return write_snapshot(thin(b.scan_measurement(table)), path, s.keys, s.time_col, s.compression)


def snapshot_report(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Size report of a snapshot of every discovered table that exists."""
    s, b = _setup(spark, bucket_dir)
    root = f"{run_dir(spark, 'snapshot-report')}/snapshots"
    frames = []
    for name, df in existing_measurements(b, s):
        path = snapshot_path(root, s.bucket, name)
        _snapshot(name, df, path, s)
        frames.append(report_one(spark, s.bucket, name, path))
    schema = "bucket string, measurement string, key string, bytes bigint, columns array<string>, markdown string"
    return _union(frames, spark.createDataFrame([], schema).schema, spark)


def snapshot_compression_report(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Per table: rows and bytes of the source table against its thinned GZIP snapshot.

    How much thinning and compression shrink each measurement; the size report
    only gives the snapshot side. Each figure is a one-row aggregate; they are
    stacked and summed into one row per table, so nothing is collected.
    """
    s, b = _setup(spark, bucket_dir)
    root = f"{run_dir(spark, 'compression')}/snapshots"
    figures = ("source_rows", "snapshot_rows", "source_bytes", "snapshot_bytes")

    def only(name: str, frame: DataFrame) -> DataFrame:
        return frame.select(*[(F.col(name) if f == name else F.lit(0)).cast("bigint").alias(f) for f in figures])

    frames = []
    for name, df in existing_measurements(b, s):
        path = snapshot_path(root, s.bucket, name)
        snap = _snapshot(name, df, path, s)
        stacked = reduce(
            lambda x, y: x.unionByName(y),
            [
                only("source_rows", df.agg(F.count(F.lit(1)).alias("source_rows"))),
                only("snapshot_rows", snap.agg(F.count(F.lit(1)).alias("snapshot_rows"))),
                only("source_bytes", snapshot_bytes(spark, b.path(name), "*").withColumnRenamed("bytes", "source_bytes")),
                only("snapshot_bytes", snapshot_bytes(spark, path).withColumnRenamed("bytes", "snapshot_bytes")),
            ],
        )
        frames.append(
            stacked.agg(*[F.sum(f).alias(f) for f in figures]).select(F.lit(name).alias("measurement"), *figures)
        )
    schema = "measurement string, " + ", ".join(f"{f} bigint" for f in figures)
    out = _union(frames, spark.createDataFrame([], schema).schema, spark)
    return out.withColumn(
        "ratio", F.when(F.col("snapshot_bytes") > 0, F.col("source_bytes") / F.col("snapshot_bytes"))
    )


def rollup_gaps(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Runs of missing ten-minute bins between the stored cpu rollup rows of each host."""
    s, b = _setup(spark, bucket_dir)
    return bin_gaps(b.read("cpu_mean_downsampled"), s.interval)


def format_bytes_job(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Snapshot sizes with thousands separators."""
    return snapshot_report(spark, bucket_dir).select(
        "measurement", "bytes", format_bytes("bytes").alias("bytes_text")
    )


def render_text(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Report text and rollup destination of every discovered table that exists."""
    return snapshot_report(spark, bucket_dir).select(
        "measurement", destination_name(F.col("measurement")).alias("destination"), "markdown"
    )


def downsample_from_snapshot(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """The cpu rollup rebuilt from its snapshot rather than the live table."""
    s, b = _setup(spark, bucket_dir)
    path = snapshot_path(f"{run_dir(spark, 'from-snapshot')}/snapshots", s.bucket, "cpu")
    write_snapshot(thin(b.scan_measurement("cpu")), path, s.keys, s.time_col, s.compression)
    snap = spark.read.parquet(path)
    return downsample(retention_filter(snap, s.now, s.retention), s.interval, s.agg)


# ---------------------------------------------------------------- the rollup store
def _seeded_store(spark: SparkSession, b: Bucket, job: str, tables: tuple[str, ...] = ("cpu_mean_downsampled",)) -> RollupStore:
    """A fresh store holding copies of the bucket's stored rollups."""
    store = _store(spark, job)
    for t in tables:
        if b.exists(t):
            store.replace(t, b.read(t))
    return store


def write_downsampled(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """The stored cpu rollup after upserting a fresh rollup into it."""
    s, b = _setup(spark, bucket_dir)
    store = _seeded_store(spark, b, "write-downsampled")
    store.upsert("cpu_mean_downsampled", rollup(b.scan_measurement("cpu"), s.now, s.interval, s.retention))
    return store.read("cpu_mean_downsampled")


def write_passthrough(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """service_status rows stored under their rollup name, one per host and time."""
    s, b = _setup(spark, bucket_dir)
    store = _store(spark, "write-passthrough")
    rows = non_numeric_passthrough(thin_and_retain(b.read("service_status"), s.now, s.retention))
    store.upsert("service_status_mean_downsampled", rows, one_per_key=False)
    return store.read("service_status_mean_downsampled").select(*rows.columns)


def rerun_later_cutoff(spark: SparkSession, bucket_dir: str, later: timedelta = timedelta(days=1)) -> DataFrame:
    """The stored cpu rollup after two runs, the second one a day later."""
    s, b = _setup(spark, bucket_dir)
    store = _seeded_store(spark, b, "rerun")
    cpu = b.scan_measurement("cpu")
    for now in (s.now, s.now + later):
        store.upsert("cpu_mean_downsampled", rollup(cpu, now, s.interval, s.retention))
    return store.read("cpu_mean_downsampled")


def incremental_downsample(
    spark: SparkSession, bucket_dir: str, since: datetime | None = None, days_back: int = 10
) -> DataFrame:
    """The stored cpu rollup after a run over rows before ``since`` and an update from the rows after.

    ``since`` must be a bin boundary; by default it is midnight ``days_back``
    days before the run date. The second run reads only rows at or after it (a
    filter pushed to the scan) and touches only their bins.
    """
    s, b = _setup(spark, bucket_dir)
    if since is None:
        since = datetime.combine(s.now.date() - timedelta(days=days_back), datetime.min.time())
    store = _seeded_store(spark, b, "incremental")
    cpu = b.scan_measurement("cpu")
    t0 = ntz_literal(since)
    store.upsert("cpu_mean_downsampled", rollup(cpu.where(col("time") < t0), s.now, s.interval, s.retention))
    store.upsert("cpu_mean_downsampled", rollup(cpu.where(col("time") >= t0), s.now, s.interval, s.retention))
    return store.read("cpu_mean_downsampled")


def export_line_protocol(spark: SparkSession, bucket_dir: str, name: str = "cpu_mean_downsampled") -> DataFrame:
    """The stored cpu rollup as text points, written as text files and read back."""
    _, b = _setup(spark, bucket_dir)
    path = f"{run_dir(spark, 'export')}/{name}"
    write_line_protocol(to_line_protocol(b.read(name), name), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


#: What a host's overview shows, by table: field and the name it is shown under.
HOST_OVERVIEW = {
    "cpu": {"usage_user": "cpu_user", "usage_system": "cpu_system", "usage_iowait": "cpu_iowait"},
    "mem": {"used_percent": "mem_used_percent"},
    "disk": {"used_percent": "disk_used_percent"},
}


def join_host_rollups(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Processor, memory and disk means side by side per host and bin, where any of them has samples."""
    s, b = _setup(spark, bucket_dir)
    on = [*s.keys, s.time_col]
    means = [
        downsample(
            thin_and_retain(b.scan_measurement(table).select(*on, *fields), s.now, s.retention, s.keys, s.time_col),
            s.interval, "mean", s.keys, s.time_col, list(fields), drop_incomplete=False,
        ).withColumnsRenamed(fields)
        for table, fields in HOST_OVERVIEW.items()
    ]
    return reduce(lambda left, right: left.join(right, on, "full"), means)


def downsample_nanosecond_times(spark: SparkSession, bucket_dir: str, table: str = "ping") -> DataFrame:
    """Ten-minute rollup of a table whose time counts nanoseconds, or is a nanosecond timestamp in its files."""
    s, b = _setup(spark, bucket_dir)
    return nanosecond_means(b.read(table), s.now, s.retention, s.interval, s.keys, s.time_col)


# ---------------------------------------------------------------- bucket runs
def _bucket_run(spark: SparkSession, bucket_dir: str, job: str, **overrides) -> BucketRun:
    s, b = _setup(spark, bucket_dir, **overrides)
    base = run_dir(spark, job)
    store = RollupStore(spark, f"{base}/store")
    # The store starts from the rollups the bucket already holds.
    for table in discovered_names(b, s):
        stored = f"{table}_{s.agg}_downsampled"
        if b.exists(stored):
            store.replace(stored, b.read(stored))
    return BucketRun(spark, b, store, f"{base}/snapshots", s)


def downsample_bucket_max(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Roll up every table by maxima into ``<table>_max_downsampled``; the stored maxima, one row per field."""
    run = _bucket_run(spark, bucket_dir, "bucket-max", agg="max")
    s = run.settings
    frames = []
    for status in run.run().where("status = 'written'").collect():
        sent = run.sent(status.measurement)
        fields = field_plan(run.bucket.read(status.measurement).schema, s.time_col, s.keys).numeric
        frames.append(sent.unpivot([*s.keys, s.time_col], [col(f) for f in fields], "field", "value").select(
            F.lit(status.measurement).alias("measurement"), *s.keys, s.time_col, "field", "value"))
    schema = StructType([StructField(c, t) for c, t in (
        ("measurement", StringType()), ("host", StringType()), ("time", TimestampNTZType()),
        ("field", StringType()), ("value", DoubleType()))])
    return _union(frames, schema, spark)


def downsample_bucket(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Roll up every discovered table of the bucket; one status row per table."""
    return _bucket_run(spark, bucket_dir, "bucket").run()


def resume_downsample_bucket(spark: SparkSession, bucket_dir: str, tables_per_start: int = 2) -> DataFrame:
    """A bucket run stopped every few tables and restarted until done; the stored cpu rollup after it."""
    run = _bucket_run(spark, bucket_dir, "resume")
    # Every start finishes at least one table, so this many starts always suffice.
    starts = len(discovered_names(run.bucket, run.settings)) + 1
    for _ in range(starts):
        try:
            run.run(stop_after=tables_per_start)
            break
        except RunStopped:
            continue
    run.run()
    return run.store.read("cpu_mean_downsampled")


def export_line_protocol_bucket(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Every result a bucket run stored, as text points named after its stored table."""
    run = _bucket_run(spark, bucket_dir, "bucket-export")
    statuses = run.run().where(F.col("status").isin("written", "passthrough")).collect()
    base = f"{run.store.root}/_points"
    frames = []
    for st in statuses:
        dest = f"{st.measurement}_{run.settings.agg}_downsampled"
        path = f"{base}/{dest}"
        write_line_protocol(to_line_protocol(run.sent(st.measurement), dest, run.settings.keys), path)
        frames.append(spark.read.text(path).select(F.lit(dest).alias("measurement"), F.col("value").alias("line")))
    schema = StructType([StructField("measurement", StringType()), StructField("line", StringType())])
    return _union(frames, schema, spark)



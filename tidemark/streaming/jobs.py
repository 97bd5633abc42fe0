"""Streaming jobs, each taking ``(spark, bucket_dir)``.

The bucket's ``cpu`` table is read as a stream of files, in file order, and
processed until no input is left (``availableNow``). A micro-batch has a fixed
cost, whatever its size, so files are taken together up to ``BATCH_BYTES``. State and checkpoints go to a fresh run folder below the
shared checkpoint folder; a job started again on the same folders resumes from
its checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.operators.schema import field_plan
from tidemark.plans.settings import RunSettings, run_dir
from tidemark.sinks.store import RollupStore
from tidemark.sources.bucket import Bucket
from tidemark.streaming.sources import measurement_stream
from tidemark.streaming.bin_state import stateful_bin_means
from tidemark.streaming.state import BinSink, ThinnedLog, ThinningSink
from tidemark.streaming.watermark import watermarked_rollup


#: The cpu table, whether it is one file or a folder of files.
CPU_FILES = "cpu.parque[t]"
#: Size of the files that one micro-batch takes.
BATCH_BYTES = 256 << 20


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_stream_thinning(
    spark: SparkSession,
    source_folder: str,
    pattern: str,
    schema: StructType,
    work: str,
    settings: RunSettings,
    max_files_per_trigger: int | None = 1,
    batch_bytes: int | None = None,
) -> ThinnedLog:
    """Run (or resume) streaming thinning until the source has no new files."""
    sink = ThinningSink(f"{work}/thinned", spark, settings.keys, settings.time_col)
    stream = measurement_stream(spark, source_folder, schema, pattern, max_files_per_trigger, batch_bytes)
    _run(stream.writeStream.foreachBatch(sink), f"{work}/checkpoint")
    return sink.log


def run_stream_rollup(
    spark: SparkSession,
    source_folder: str,
    pattern: str,
    schema: StructType,
    work: str,
    settings: RunSettings,
    publish: RollupStore | None = None,
    publish_table: str | None = None,
    base_table: str | None = None,
    lateness: timedelta | None = None,
    max_files_per_trigger: int | None = 1,
    batch_bytes: int | None = None,
) -> BinSink:
    """Run (or resume) a streaming rollup until the source has no new files.

    Minutes live in the state store; every micro-batch adds the bins it
    changed to the log ``<work>/state/bins`` and, with ``publish``, upserts
    them into the published rollup table.
    """
    numeric = field_plan(schema, settings.time_col, settings.keys).numeric
    sink = BinSink(
        RollupStore(spark, f"{work}/state"), numeric, settings.keys, settings.time_col,
        publish, publish_table, base_table,
    )
    stream = measurement_stream(spark, source_folder, schema, pattern, max_files_per_trigger, batch_bytes)
    changed = stateful_bin_means(
        stream, numeric, settings.now, settings.retention, settings.interval, lateness,
        settings.keys, settings.time_col,
    )
    _run(changed.writeStream.outputMode("update").foreachBatch(sink), f"{work}/checkpoint")
    return sink


def _cpu_stream_setup(spark: SparkSession, bucket_dir: str, job: str):
    s = RunSettings.from_session(spark)
    b = Bucket(spark, bucket_dir, s.bucket)
    schema = b.scan_measurement("cpu").schema
    return s, b, schema, run_dir(spark, job)


def stream_last_per_minute(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """cpu thinned as it arrives; the thinned rows after all input."""
    s, b, schema, work = _cpu_stream_setup(spark, bucket_dir, "stream-thin")
    log = run_stream_thinning(spark, b.root, CPU_FILES, schema, work, s, batch_bytes=BATCH_BYTES)
    return log.read(schema)


def stream_downsample_measurement(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Ten-minute cpu means maintained from a stream; the complete bins after all input."""
    s, b, schema, work = _cpu_stream_setup(spark, bucket_dir, "stream-rollup")
    sink = run_stream_rollup(spark, b.root, CPU_FILES, schema, work, s, batch_bytes=BATCH_BYTES)
    return sink.read().select(*s.keys, s.time_col, *sink.numeric)


def stream_rollup_upsert(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """The stored cpu rollup kept current from a stream, bins upserted per batch."""
    s, b, schema, work = _cpu_stream_setup(spark, bucket_dir, "stream-upsert")
    table = f"cpu_{s.agg}_downsampled"
    store = RollupStore(spark, f"{work}/store")
    base = f"_base_{table}"
    if b.exists(table):
        stored = b.read(table)
        store.replace(table, stored)
        store.replace(base, stored)
    run_stream_rollup(spark, b.root, CPU_FILES, schema, work, s, store, table, base, batch_bytes=BATCH_BYTES)
    return store.read(table)


def stream_downsample_watermark(
    spark: SparkSession, bucket_dir: str, delay: timedelta = timedelta(days=3)
) -> DataFrame:
    """Ten-minute cpu means, each bin emitted once when the watermark passes it."""
    s, b, schema, work = _cpu_stream_setup(spark, bucket_dir, "stream-watermark")
    stream = measurement_stream(spark, b.root, schema, CPU_FILES, batch_bytes=BATCH_BYTES)
    out = watermarked_rollup(stream, delay, s.interval, s.keys, s.time_col)
    query = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{work}/bins")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(out.schema).parquet(f"{work}/bins")

"""Compressed Parquet snapshots of thinned measurements, and their size report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.naming import render_markdown, report_key
from tidemark.operators.ordering import order_by_host_time


def snapshot_path(root: str, bucket: str, table: str) -> str:
    return f"{root.rstrip('/')}/{bucket}/{table}"


def write_snapshot(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = ("host",),
    time_col: str = "time",
    compression: str = "gzip",
    observe: tuple[Observation, list[Column]] | None = None,
) -> DataFrame:
    """Replace ``path`` with the rows ordered by key then time, compressed; return the rows read back.

    The write replaces the folder as a whole, so rerunning after a failure
    leaves no mix of old and new files. ``observe`` gathers metrics while
    writing; it is applied after the sort, whose sampling pass would otherwise
    count rows twice.
    """
    ordered = order_by_host_time(df, keys, time_col)
    if observe is not None:
        ordered = ordered.observe(observe[0], *observe[1])
    (
        ordered
        .write.mode("overwrite")
        .option("compression", compression)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def snapshot_bytes(spark: SparkSession, path: str, pattern: str = "*.parquet") -> DataFrame:
    """One row, ``bytes``: total size of the Parquet data files under ``path``.

    Reads file metadata only; the file contents are not loaded.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))
    )


def snapshot_report(spark: SparkSession, bucket: str, table: str, path: str) -> DataFrame:
    """``bucket, measurement, key, bytes, columns, markdown`` for one written snapshot."""
    columns = spark.read.parquet(path).columns
    cols = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
    return snapshot_bytes(spark, path).select(
        F.lit(bucket).alias("bucket"),
        F.lit(table).alias("measurement"),
        report_key(bucket, F.lit(table)).alias("key"),
        F.col("bytes"),
        cols.alias("columns"),
        render_markdown(bucket, F.lit(table), F.col("bytes"), cols).alias("markdown"),
    )

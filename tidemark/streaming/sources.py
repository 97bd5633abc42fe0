"""Measurement files read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def measurement_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest first.

    ``pattern`` matches files, or folders of files, as large tables are stored.
    It needs a wildcard, since Spark takes a plain path for a folder. A
    micro-batch takes files up to ``batch_bytes`` (at least one) where that is
    given, else ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(schema)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    elif max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")

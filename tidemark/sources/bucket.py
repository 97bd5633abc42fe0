"""A bucket is a folder of Parquet tables, one per measurement, plus a catalog listing.

``<root>/<table>.parquet`` holds each table (a file or a folder of files) and
``<root>/table_listing.parquet`` the store's catalog listing with columns
``table_catalog, db_schema_name, table_name, table_type``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

from tidemark.functions.timecols import from_event_time

LISTING_TABLE = "table_listing"

_GLOB_CHARS = re.compile(r"([\[\]{}*?\\])")


class MeasurementError(ValueError):
    """A measurement that cannot be read or lacks its time or series-key columns."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"measurement {table!r}: {reason}")
        self.table = table
        self.reason = reason


def check_measurement(
    table: str, schema: StructType, time_col: str = "time", keys: Sequence[str] = ("host",)
) -> None:
    """Raise :class:`MeasurementError` unless ``time_col`` is a timestamp and every key a string."""
    fields = {f.name: f.dataType for f in schema.fields}
    t = fields.get(time_col)
    if t is None:
        raise MeasurementError(table, f"has no column {time_col!r}")
    if not isinstance(t, (TimestampNTZType, TimestampType)):
        raise MeasurementError(table, f"column {time_col!r} is {t.simpleString()}, not a timestamp")
    for k in keys:
        kt = fields.get(k)
        if kt is None:
            raise MeasurementError(table, f"has no column {k!r}")
        if not isinstance(kt, StringType):
            raise MeasurementError(table, f"column {k!r} is {kt.simpleString()}, not a string")


class Bucket:
    """Read access to one bucket folder."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name if name is not None else self.root.rsplit("/", 1)[-1]

    def path(self, table: str) -> str:
        """Location of a table; glob characters in the name are escaped."""
        escaped = _GLOB_CHARS.sub(r"\\\1", table)
        return f"{self.root}/{escaped}.parquet"

    def read(self, table: str) -> DataFrame:
        """All rows and columns of a table as stored; raises MeasurementError if missing.

        Footers of all files are merged, so a field that only newer files carry
        is still read (older rows get null). Spark has no type for timestamps in
        nanoseconds: they are read as BIGINT, nanoseconds since the epoch.
        """
        try:
            try:
                return self.spark.read.option("mergeSchema", "true").parquet(self.path(table))
            except PySparkException as e:
                if e.getCondition() != "PARQUET_TYPE_ILLEGAL":
                    raise
                return self.spark.read.schema(self._schema_with_counts(table)).parquet(self.path(table))
        except PySparkException as e:  # missing, corrupt, or files whose types clash
            raise MeasurementError(table, f"cannot be read ({e.getCondition() or 'error'})") from e

    def _schema_with_counts(self, table: str) -> StructType:
        """The merged schema with BIGINT for nanosecond timestamps, found in a session of its own as it needs a setting."""
        own = self.spark.newSession()
        own.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        return own.read.option("mergeSchema", "true").parquet(self.path(table)).schema

    def exists(self, table: str) -> bool:
        try:
            self.read(table)
            return True
        except MeasurementError:
            return False

    def listing(self) -> DataFrame:
        """The catalog listing, every row and column as stored."""
        return self.read(LISTING_TABLE)

    def list_tables(self) -> DataFrame:
        """``(db_schema_name, table_name)`` for every listing row, nothing filtered."""
        return self.listing().select("db_schema_name", "table_name")

    def scan_measurement(
        self, table: str, time_col: str = "time", keys: Sequence[str] = ("host",)
    ) -> DataFrame:
        """Read a measurement whole after checking its time and series-key columns.

        A time stored as an instant (TIMESTAMP) is turned into UTC wall-clock time.
        """
        df = self.read(table)
        check_measurement(table, df.schema, time_col, keys)
        if isinstance(df.schema[time_col].dataType, TimestampType):
            df = df.withColumn(time_col, from_event_time(time_col))
        return df

"""A bucket held as a database of Spark's catalog, one table per measurement."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.timecols import col
from tidemark.sources.bucket import Bucket, MeasurementError


def qualified(database: str, table: str) -> str:
    """The name of a table as SQL takes it, whatever characters it holds."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in (database, table))


class DatabaseBucket(Bucket):
    """Read access to the tables of one database; the listing comes from the catalog."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, spark.catalog.getDatabase(database).locationUri, database)

    def read(self, table: str) -> DataFrame:
        """All rows and columns of a table; raises MeasurementError if it can't be read."""
        try:
            return self.spark.table(qualified(self.name, table))
        except PySparkException as e:
            raise MeasurementError(table, f"cannot be read ({e.getCondition() or 'error'})") from e

    def listing(self) -> DataFrame:
        """The tables of the database, in the columns of a bucket's listing; the schema is the database."""
        rows = [(t.catalog, self.name, t.name, t.tableType) for t in self.spark.catalog.listTables(self.name) if not t.isTemporary]
        return self.spark.createDataFrame(
            rows, "table_catalog string, db_schema_name string, table_name string, table_type string").orderBy(col("table_name"))

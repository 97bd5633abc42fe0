"""Roll up a bucket that is a database of Spark's catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.bucket_run import BucketRun, destination
from tidemark.plans.settings import RunSettings
from tidemark.sinks.database import DatabaseStore
from tidemark.sources.database import DatabaseBucket

#: Folder in the database's own one that holds snapshots, notes and staged rows.
WORK_FOLDER = "_tidemark"


def downsample_database(spark: SparkSession, database: str, now: datetime) -> DataFrame:
    """Roll up every user table of ``database`` into ``<table>_mean_downsampled`` of the same database.

    One row per table: measurement, status, thinned_rows, retained_rows and
    written_rows as in a bucket run, and ``stored_rows``, all rows of its rollup
    afterwards. A table that fails is reported and the others go on. A run that
    stopped is finished by running it again; running a finished one again changes nothing.
    """
    bucket = DatabaseBucket(spark, database)
    settings = RunSettings(bucket=database, schema=database, now=now)
    work = f"{bucket.root}/{WORK_FOLDER}"
    store = DatabaseStore(spark, database, work)
    statuses = BucketRun(spark, bucket, store, f"{work}/snapshots", settings).run()
    counts = []
    for row in statuses.collect():
        table = destination(row.measurement, settings)
        held = store.read(table).count() if store.exists(table) else 0
        counts.append((row.measurement, held))
    stored = spark.createDataFrame(counts, "measurement string, stored_rows bigint")
    return statuses.join(F.broadcast(stored), "measurement").select(
        "measurement", "status", "thinned_rows", "retained_rows", "written_rows", "stored_rows")

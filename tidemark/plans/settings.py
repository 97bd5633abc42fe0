"""Standing parameters of the rollup jobs and where they keep their output.

Jobs take every parameter as an argument. When a caller leaves one out, the
session settings ``tidemark.bucket`` and ``tidemark.now`` (ISO time, UTC) are
consulted, then the defaults below.

Output goes below the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from tidemark.functions.naming import EXCLUDE_PATTERN
from tidemark.sources.catalog import USER_SCHEMA

#: Logical run time used when neither the caller nor the session names one.
DEFAULT_NOW = datetime(2026, 12, 20, 6, 0, 0)
#: Bucket name used in report keys and text when none is given.
DEFAULT_BUCKET = "Lab_Metrics"


@dataclass(frozen=True)
class RunSettings:
    """Parameters shared by every step of a rollup run."""

    bucket: str = DEFAULT_BUCKET
    now: datetime = DEFAULT_NOW
    retention: timedelta = timedelta(days=29)
    interval: timedelta = timedelta(minutes=10)
    agg: str = "mean"
    schema: str = USER_SCHEMA
    exclude: str = EXCLUDE_PATTERN
    keys: tuple[str, ...] = ("host",)
    time_col: str = "time"
    compression: str = "gzip"
    #: What a table without numeric fields gets: "passthrough" stores its
    #: retained rows unaggregated, "skip" stores nothing.
    on_no_numeric: str = "passthrough"

    @property
    def cutoff(self) -> datetime:
        return self.now - self.retention

    @classmethod
    def from_session(cls, spark: SparkSession, **overrides) -> RunSettings:
        conf = {}
        bucket = spark.conf.get("tidemark.bucket", None)
        if bucket:
            conf["bucket"] = bucket
        now = spark.conf.get("tidemark.now", None)
        if now:
            conf["now"] = datetime.fromisoformat(now)
        conf.update({k: v for k, v in overrides.items() if v is not None})
        return cls(**conf)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local session without one gets its own."""
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no SparkContext here
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach") from None
        return configured.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tidemark-runs/{job}-{uuid.uuid4().hex[:12]}"

"""Jobs about single series that means per host can't tell, each taking ``(spark, bucket_dir)``.

See :mod:`tidemark.plans.jobs` for how jobs get their parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.series import counter_rates, full_forecast, state_intervals
from tidemark.plans.measurement import thin_and_retain
from tidemark.plans.settings import RunSettings
from tidemark.sources.bucket import Bucket

#: Kernel counters that only grow until the machine restarts.
KERNEL_COUNTERS = ("context_switches", "interrupts", "processes_forked")


def service_state_intervals(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Per host and service, the spans of time spent in one state."""
    return state_intervals(Bucket(spark, bucket_dir).scan_measurement("service_status"))


def kernel_counter_rates(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Per host and ten minutes, how fast the kernel's counters grew."""
    s = RunSettings.from_session(spark)
    return counter_rates(Bucket(spark, bucket_dir, s.bucket).scan_measurement("kernel"), KERNEL_COUNTERS, s.interval)


def disk_full_forecast(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """Per host and mount, how fast the disk fills up and in how many days it is full."""
    s = RunSettings.from_session(spark)
    disk = Bucket(spark, bucket_dir, s.bucket).scan_measurement("disk").select("host", "time", "path", "used", "total")
    return full_forecast(thin_and_retain(disk, s.now, s.retention), s.now)

"""Whole rollup runs: one measurement, a whole bucket, and ready-to-run jobs."""

from tidemark.plans.bucket_run import BucketRun, RunStopped, TableStatus
from tidemark.plans.measurement import downsample_measurement, rollup_or_passthrough, thin_and_retain
from tidemark.plans.settings import RunSettings, run_dir, shared_dir

__all__ = [
    "BucketRun",
    "RunSettings",
    "RunStopped",
    "TableStatus",
    "downsample_measurement",
    "rollup_or_passthrough",
    "run_dir",
    "shared_dir",
    "thin_and_retain",
]

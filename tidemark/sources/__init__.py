"""Reading a bucket: its catalog listing and its measurement tables."""

from tidemark.sources.bucket import Bucket, MeasurementError, check_measurement
from tidemark.sources.catalog import (
    discover_measurements,
    exclude_tables,
    filter_schema,
    rename_column,
)

__all__ = [
    "Bucket",
    "MeasurementError",
    "check_measurement",
    "discover_measurements",
    "exclude_tables",
    "filter_schema",
    "rename_column",
]

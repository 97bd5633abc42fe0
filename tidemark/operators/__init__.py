"""DataFrame-to-DataFrame operators of the rollup: thinning, retention, rollups, orderings, checks."""

from tidemark.operators.downsample import (
    AGGREGATES,
    downsample,
    downsample_from_first_day,
    drop_incomplete_bins,
    minute_maxima,
    non_numeric_passthrough,
    retention_filter,
)
from tidemark.operators.ordering import limited_scan, order_by_host_time, order_by_time, preview
from tidemark.operators.schema import FieldPlan, field_plan, numeric_fields
from tidemark.operators.thinning import (
    join_latest_times,
    last_per_minute,
    latest_time_per_minute,
    thinning_dropped_series,
)

__all__ = [
    "AGGREGATES",
    "FieldPlan",
    "downsample",
    "downsample_from_first_day",
    "drop_incomplete_bins",
    "field_plan",
    "join_latest_times",
    "last_per_minute",
    "latest_time_per_minute",
    "limited_scan",
    "minute_maxima",
    "non_numeric_passthrough",
    "numeric_fields",
    "order_by_host_time",
    "order_by_time",
    "preview",
    "retention_filter",
    "thinning_dropped_series",
]

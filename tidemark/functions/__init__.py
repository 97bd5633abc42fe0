"""Column expressions: time arithmetic and report text helpers."""

from tidemark.functions.naming import (
    destination_name,
    format_bytes,
    name_matches,
    render_markdown,
    report_key,
)
from tidemark.functions.timecols import (
    epoch,
    col,
    epoch_micros,
    floor_micros,
    retention_cutoff,
    time_bin,
    to_event_time,
    truncate_minute,
)

__all__ = [
    "epoch",
    "col",
    "destination_name",
    "epoch_micros",
    "floor_micros",
    "format_bytes",
    "name_matches",
    "render_markdown",
    "report_key",
    "retention_cutoff",
    "time_bin",
    "to_event_time",
    "truncate_minute",
]

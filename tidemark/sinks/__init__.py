"""Where rollup results go: Parquet snapshots, the rollup store and text points."""
from tidemark.sinks.snapshot import snapshot_report, write_snapshot
from tidemark.sinks.store import RollupStore

__all__ = [
    "RollupStore",
    "snapshot_report",
    "write_snapshot",
]

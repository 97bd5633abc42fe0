"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` reads the bucket's tables as views under their own names,
with the run time fixed at 2026-12-20 06:00:00 (cutoff 2026-11-21 06:00:00).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every reference query in this folder."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out

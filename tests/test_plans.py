"""Plan shapes: pushed filters, pruned columns, the number of shuffles, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime

from tidemark.operators.thinning import last_per_minute
from tidemark.plans.measurement import downsample_measurement

NOW = datetime(2026, 12, 20, 6)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_rollup_plan(spark, sf001):
    cpu = spark.read.parquet(f"{sf001}/cpu.parquet")
    text = plan_text(downsample_measurement(cpu, NOW))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThan(time,2026-11-21T06:00)" in pushed
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "cpu:" not in read_schema  # the core tag is never read
    exchanges = [line for line in text.splitlines() if line.strip().startswith("(") and "Exchange" in line]
    assert len(exchanges) == 2, exchanges
    assert "WindowGroupLimit" in text and "Partial" in text
    for udf in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert udf not in text


def test_minute_arithmetic_stays_free_of_time_zones(spark, sf001):
    cpu = spark.read.parquet(f"{sf001}/cpu.parquet")
    text = plan_text(last_per_minute(cpu))
    assert "as timestamp)" not in text  # no cast through the session time zone
    assert "America/New_York" not in text

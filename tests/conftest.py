"""Shared fixtures: one local Spark session and the test data folders.

The session runs in a New York time zone on purpose: every result must be the
same as in UTC.
"""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """``TEST_DATA_DIR/<scale>``; the small table copy with odd rows is skipped where absent."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if scale == "odd" and not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def norm_value(v, places: int = 6):
    """A value in a form that compares across Spark and DuckDB results."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "isoformat") and hasattr(v, "to_pydatetime"):
        return norm_value(v.to_pydatetime(), places)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, places) for x in v)
    return v


def norm_rows(rows, places: int = 6):
    return [tuple(norm_value(v, places) for v in r) for r in rows]


def as_multiset(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))

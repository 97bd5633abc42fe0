"""Where jobs put their output, and the run settings."""

from __future__ import annotations

from datetime import datetime

import pytest

from tidemark.plans.settings import RunSettings, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """Stand-in for a SparkContext of a cluster session (made up for the test)."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.master = master
        self._conf = _Conf(conf or {})
        self._checkpoint = checkpoint

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._checkpoint


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_cluster_session_needs_a_shared_folder():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(_Context("yarn")))


def test_configured_folder_wins():
    ctx = _Context("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert shared_dir(_Session(ctx)) == "hdfs://nn/shared/ckpt"
    assert shared_dir(_Session(_Context("yarn", checkpoint="s3a://b/ck"))) == "s3a://b/ck"


def test_settings_from_session(spark):
    spark.conf.set("tidemark.now", "2025-01-02T03:04:05")
    spark.conf.set("tidemark.bucket", "Ops")
    try:
        s = RunSettings.from_session(spark, agg="max")
    finally:
        spark.conf.unset("tidemark.now")
        spark.conf.unset("tidemark.bucket")
    assert s.now == datetime(2025, 1, 2, 3, 4, 5) and s.bucket == "Ops" and s.agg == "max"
    assert s.cutoff == datetime(2024, 12, 4, 3, 4, 5)

"""Tests for SparkSession defaults and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from hirescope import scratch, session
from hirescope.sources.files import HadoopPath


def make_mock_cluster_session(**settings: str) -> SimpleNamespace:
    """Return a minimal mock of a cluster session that records setCheckpointDir calls."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context, given=checkpoint_dirs)


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(make_mock_cluster_session())


def test_checkpoints_use_configured_dir():
    spark = make_mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///work"})
    assert [scratch.get_shared_dir(spark)] == spark.given == ["hdfs:///work"]


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = scratch.create_scratch_dir(spark, "test")
    second_dir = scratch.create_scratch_dir(spark, "test")
    assert first_dir != second_dir and first_dir.startswith(
        scratch.get_shared_dir(spark)
    )
    assert HadoopPath(spark, first_dir).exists()


def test_defaults_do_not_override_explicit_settings(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(key, "false")
    assert session.apply_defaults(default_session).conf.get(key) == "true"
    assert session.apply_defaults(configured_session).conf.get(key) == "false"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]

"""Checkpoint directory resolution and concurrent Spark actions."""

from unittest.mock import Mock

import pytest

from reelcast.session import run_concurrently, get_checkpoint_dir, new_work_dir


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session(None))


def test_work_dirs_are_unique_and_under_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared")
    first_dir = new_work_dir(session, "job")
    second_dir = new_work_dir(session, "job")
    assert first_dir.startswith("hdfs:///shared/") and first_dir != second_dir
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])

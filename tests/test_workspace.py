"""Tests for the shared checkpoint directory and workspace helpers."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from pentaframe import workspace


def session(master: str, checkpoint_dir: str | None = None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_path_uses_configured_checkpoint_dir():
    assert workspace.new_scratch_path(session("yarn", "hdfs:///shared/")).startswith(
        "hdfs:///shared/pentaframe-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session(master))


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    spark = session("local[2]")
    checkpoint_dir = workspace.get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    assert Path(checkpoint_dir).is_dir()


def test_checkpoint_writes_files_to_checkpoint_dir(spark):
    workspace.get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    assert workspace.checkpoint(spark.range(5)).count() == 5
    assert set(checkpoint_dir.iterdir()) > existing_paths


def test_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", workspace.BROADCAST_SETTING: "1"}
    with pytest.raises(KeyError), workspace.settings(spark, overrides):
        assert (
            workspace.get_shuffle_partitions(spark),
            workspace.get_broadcast_threshold(spark),
        ) == (3, 1)
        raise KeyError
    assert workspace.get_shuffle_partitions(spark) == 8
    assert workspace.get_broadcast_threshold(spark) == workspace.DEFAULT_BROADCAST_BYTES


def test_ensure_min_partitions_repartitions_only_when_needed(spark):
    df = spark.range(100, numPartitions=workspace.get_parallelism(spark))
    assert workspace.ensure_min_partitions(df) is df
    assert workspace.ensure_min_partitions(
        df.coalesce(1)
    ).rdd.getNumPartitions() == workspace.get_parallelism(spark)

import os
from unittest.mock import Mock

import pytest

from threatlens.session import checkpoint, new_workspace_path, get_shared_dir


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_workspace_paths_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = make_session("yarn", "hdfs:///shared/")
    first_path, second_path = (
        new_workspace_path(cluster_session, "job") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/job-")


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert os.path.isdir(get_shared_dir(make_session("local[2]")))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session("yarn"))


def test_checkpoint_survives_source_overwrite(spark, folder):
    spark.range(5).write.parquet(f"{folder}/source")
    checkpointed_df = checkpoint(spark.read.parquet(f"{folder}/source"))
    spark.range(1).write.parquet(f"{folder}/source", mode="overwrite")
    assert checkpointed_df.count() == 5

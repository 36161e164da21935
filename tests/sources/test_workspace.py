from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallymill.sources.workspace import (
    OPEN_FILES_SETTING,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tests.support.work import work_done


def make_stub_session(master, checkpoint_dir):
    """Return a mock session, since the checkpoint setting cannot be changed in a running one."""
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session(master, None))


def test_local_session_gets_default_checkpoint_dir():
    spark = make_stub_session("local[2]", None)
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        urlparse(get_shared_dir(spark)).path in file
        for file in materialized_df.inputFiles()
    )


def test_partitioned_materialize_avoids_sort_and_allows_partition_pruning(spark):
    original_setting = spark.conf.get(OPEN_FILES_SETTING)
    df = spark.range(100).selectExpr("id", "id % 10 = 0 AS rare")
    with work_done(spark) as write_metrics:
        materialized_df = materialize(df, partition_by="rare")
    with work_done(spark) as read_metrics:
        assert len(materialized_df.filter("rare").collect()) == 10
    assert read_metrics.rows_read == 10 and "Sort" not in "".join(write_metrics.plans)
    assert spark.conf.get(OPEN_FILES_SETTING) == original_setting


def test_scratch_scope_deletes_only_its_own_files(spark):
    def create_materialized_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    outer_path = create_materialized_file()
    with pytest.raises(KeyError), scratch_scope():
        scoped_path = create_materialized_file()
        raise KeyError
    assert [
        path.exists() for path in (outer_path, scoped_path, create_materialized_file())
    ] == [True, False, True]

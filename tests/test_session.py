"""Tests for session behavior that differs between local and cluster mode."""

from __future__ import annotations

from unittest import mock

import pytest

from lakeops.scratch import CHECKPOINT_DIR_KEY, get_scratch_dir
from lakeops.session import default_settings, parallelism
from tests.support import settings


def make_fake_session(master, cores=2, checkpoint_dir=None):
    """Return a mock session whose SparkContext has no checkpoint directory set yet."""
    spark = mock.Mock()
    spark.conf = {
        "spark.sql.shuffle.partitions": "200",
        CHECKPOINT_DIR_KEY: checkpoint_dir,
    }
    spark.sparkContext = mock.Mock(master=master, defaultParallelism=cores)
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


@pytest.mark.parametrize("master", ["local[8]", "yarn"])
def test_uses_configured_checkpoint_dir(master):
    spark = make_fake_session(master, checkpoint_dir="hdfs:///shared")
    get_scratch_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(make_fake_session(master))


@pytest.mark.parametrize(
    ("master", "cores", "tasks"),
    [("local[8]", 8, 8), ("yarn", 2, 200), ("yarn", 4000, 4000)],
)
def test_cluster_parallelism_is_at_least_shuffle_partition_count(master, cores, tasks):
    assert parallelism(make_fake_session(master, cores)) == tasks


def test_default_settings_respect_user_config_and_are_unset_on_exit(spark):
    defaults = {"lakeops.chosen": "default", "lakeops.open": "default"}
    with settings(spark, {"lakeops.chosen": "mine"}):
        with default_settings(spark, defaults):
            assert [spark.conf.get(key) for key in defaults] == ["mine", "default"]
        assert [spark.conf.get(key, None) for key in defaults] == ["mine", None]

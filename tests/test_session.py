from unittest.mock import Mock

import pytest

from tickdock.session import SHARED_FOLDER_SETTING, materialize, shared_folder


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files)


def test_shared_folder_raises_on_cluster_when_unconfigured():
    cluster_spark = Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_spark)

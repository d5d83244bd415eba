from unittest.mock import Mock

import pytest

from edgemeter.errors import MeteringError
from edgemeter.workspace import cached, materialize_and_count, get_shared_folder


def test_materializes_to_configured_checkpoint_dir(spark):
    materialized_df, matching_count = materialize_and_count(spark.range(5), "id > 2")
    assert (materialized_df.count(), matching_count) == (5, 2)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_rejects_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(MeteringError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(KeyError), cached(spark.range(3)) as df:
        assert df.is_cached
        raise KeyError
    assert not df.is_cached

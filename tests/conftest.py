import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from edgemeter.sinks.table_store import TableStore
from tests.support.rows import FakeBroker


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in an unusual time zone; results must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def inbox(spark, tmp_path) -> FakeBroker:
    return FakeBroker(spark, tmp_path / "inbox")

"""Working storage that outlives executors: the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from edgemeter.errors import MeteringError


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder.

    If none is configured, fall back to a temporary folder, but only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise MeteringError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="edgemeter-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for a single run's files."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, for plans that reuse it.

    A written table gives Spark accurate size statistics for broadcast decisions. A checkpoint
    would inherit a size estimate, which degrades with every join and aggregation.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "step")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(expr(condition)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()

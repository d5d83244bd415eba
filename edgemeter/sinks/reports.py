"""Immutable reports, stored as plain Parquet directories that any tool can read."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def save_report(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as Parquet to ``output_dir``, which must not exist yet, and read it back."""
    df.write.parquet(output_dir)
    logger.info("Wrote %s", output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)

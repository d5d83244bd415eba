"""Read the Parquet tables in a data folder, each a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from edgemeter.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))

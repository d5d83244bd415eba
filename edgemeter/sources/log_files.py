"""Read raw access-log files, which are kept beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

_DATED_FOLDER_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\z"


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the non-empty lines under ``root`` as ``file_date``, ``file_name`` and ``payload``.

    Files may be plain or compressed text. ``file_date`` comes from the end of the parent folder's
    name, such as ``2021-11-05`` or ``day=2021-11-05``, and defaults to ``undated``. Lines may end
    in LF, CR or CRLF.
    """
    lines_df = spark.read.text(root, recursiveFileLookup=True).filter("value != ''")
    file_date = regexp_extract("_metadata.file_path", _DATED_FOLDER_PATTERN, 1)
    return lines_df.select(
        when(file_date == "", "undated").otherwise(file_date).alias("file_date"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("payload"),
    )

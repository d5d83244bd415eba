"""Read the stored five-minute traffic aggregates, whose timestamps are stored as strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemeter.functions.clock import DAY, HOUR, MINUTE
from edgemeter.functions.measures import sum_columns

UNDATED_PARTITION = "undated"
"""Date partition for rows whose ``record_time`` is not a valid five-minute boundary."""

_BUCKET_BOUNDARY_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][05]:00\z"
)
_RECORD_DATE_SQL = "try_cast(left(record_time, 10) AS date)"
_IS_DATED_SQL = f"record_time RLIKE r'{_BUCKET_BOUNDARY_PATTERN}' AND {_RECORD_DATE_SQL} IS NOT NULL"
_BUCKET_SQL = (
    f"bigint(unix_date({_RECORD_DATE_SQL})) * {DAY}"
    f" + try_cast(substring(record_time, 12, 2) AS int) * {HOUR}"
    f" + try_cast(substring(record_time, 15, 2) AS int) * {MINUTE}"
)


def get_dated_rows(traffic_df: DataFrame) -> DataFrame:
    """Return the rows whose ``record_time`` is a valid five-minute boundary.

    Adds ``bucket`` (epoch seconds), ``record_date`` and ``billing_month``.
    """
    return traffic_df.filter(_IS_DATED_SQL).selectExpr(
        "*",
        f"{_BUCKET_SQL} AS bucket",
        "left(record_time, 10) AS record_date",
        "left(record_time, 7) AS billing_month",
    )


def sum_traffic_by(traffic_df: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``traffic`` of dated rows by ``keys``, across all appended batches."""
    return get_dated_rows(traffic_df).groupBy(*keys).agg(*sum_columns("traffic"))


def with_date_partition(df: DataFrame) -> DataFrame:
    """Add the ``record_date`` partition column; undated rows get their own partition."""
    record_date = expr(
        f"if({_IS_DATED_SQL}, left(record_time, 10), '{UNDATED_PARTITION}')"
    )
    return df.withColumn("record_date", record_date)

"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract_all,
    struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BUCKETS_PER_PARTITION = 4


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Returns an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def nested_literal(value, data_type: str) -> Column:
    """Build one literal from a nested list or dict, avoiding ``lit``'s JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def nest_columns() -> Column:
    """Nest all input columns in a ``row`` struct to avoid collisions with temporary columns."""
    return struct("*").alias("row")


def unnest_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``output_cols``, replacing fields of the same name."""
    columns = {
        name.lower(): col("row").getField(name).alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(*(columns | {name: col(name) for name in output_cols}).values())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, total: int = 0, bucket_size: int = 1) -> int:
    """Return a bucket count that balances partitions and fits ``total`` at ``bucket_size`` each."""
    return max(
        _BUCKETS_PER_PARTITION * shuffle_partitions(spark),
        math.ceil(total / bucket_size),
    )


def bucket_totals(df: DataFrame, group_col: str, amount: Column) -> DataFrame:
    """Sum ``amount`` into ``total`` per ``group_col`` and bucket (``lane``)."""
    return df.groupBy(group_col, "lane").agg(F.sum(amount).alias("total"))


def with_prefix_sum(
    df: DataFrame, totals: DataFrame, group_col: str, order_by: list, amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group.

    Rows are ordered by bucket (``lane``), then ``order_by``. Buckets are sorted independently and
    only their ``totals`` (see ``bucket_totals``) are combined, so groups can be arbitrarily skewed.
    """
    bucket_offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("lane")
    ) - col("total")
    offsets = totals.select(group_col, "lane", bucket_offset.alias("before"))
    bucket_window = (
        Window.partitionBy(group_col, "lane")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(offsets, [group_col, "lane"]).withColumn(
        "before", col("before") + F.sum(amount).over(bucket_window) - amount
    )

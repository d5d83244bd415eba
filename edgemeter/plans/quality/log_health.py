"""Data quality checks for the access log: format drift, arrival delay and missing segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, col, count, count_distinct, expr

from edgemeter.functions.clock import (
    BUCKET,
    DAY,
    arrival_date,
    arrival_window_start,
    format_date,
)
from edgemeter.functions.measures import zero_if_null, sum_columns
from edgemeter.operators.percentiles import percentiles_with_sums
from edgemeter.schemas import BLANK_VALUES, LOG_FIELDS
from edgemeter.sources.access_log import (
    FIELD_COUNT,
    get_valid_records,
    split_lines,
    valid_at_position_sql,
    deduplicate_lines,
)
from edgemeter.sources.tables import read_table


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each raw field per arrival day: blanks, invalid numbers, cardinality and max length.

    Values are counted before the shuffle, and each distinct value is validated only once.
    """
    value_counts = (
        split_lines(messages)
        .filter(array_size("fields") == FIELD_COUNT)
        .select(arrival_window_start(DAY).alias("day"), "fields")
        .selectExpr("day", "posexplode(fields) AS (field_index, value)")
        .groupBy("day", "field_index", "value")
        .agg(count("*").alias("lines"))
    )
    is_valid = valid_at_position_sql("field_index", "value")
    profile = value_counts.groupBy("day", "field_index").agg(
        *sum_columns("lines"),
        expr("sum(if(value = '-', lines, 0)) AS dashes"),
        expr("sum(if(value = '', lines, 0)) AS empties"),
        expr(f"sum(if({is_valid}, 0, lines)) AS invalid_numbers"),
        expr("count(*) AS distinct_values"),
        expr("max(length(value)) AS max_length"),
    )
    field_names_sql = ", ".join(f"'{field.name}'" for field in LOG_FIELDS)
    return profile.select(
        format_date("day").alias("arrival_date"),
        "field_index",
        expr(f"elt(field_index + 1, {field_names_sql}) AS field_name"),
        *profile.columns[2:],
    )


def compute_arrival_delays(messages: DataFrame) -> DataFrame:
    """Summarize the delay from logging to arrival, in whole seconds, per node and arrival day."""
    delay = col("delay")
    delays = (
        get_valid_records(messages)
        .filter("msec > 0")
        .withColumn("delay", expr("unix_seconds(arrived_at) - floor(msec)"))
        .select("node_tag", arrival_date(), "delay")
    )
    return percentiles_with_sums(
        delays,
        ["node_tag", "arrival_date"],
        delay,
        percentiles={
            "p50_delay": 50,
            "p95_delay": 95,
            "p99_delay": 99,
            "max_delay": 100,
        },
        addends={
            "early_records": (delay < 0).cast("int"),
            "late_records": (delay > BUCKET).cast("int"),
        },
    ).withColumnRenamed("measured", "records")


def reassemble_downloads(messages: DataFrame) -> DataFrame:
    """Sum the bytes of each download's logged segments and compare them with its declared total."""
    download_key = ["node_tag", "http_x_session_id"]
    lines = deduplicate_lines(
        get_valid_records(messages).filter(
            ~col("http_x_session_id").isin(*BLANK_VALUES)
        ),
        *download_key,
        expr("if(segment_type != 0, bucket, NULL) AS piece_bucket"),
        expr("if(segment_type != 0, segment_bytes_sent, NULL) AS piece_bytes"),
        expr("if(segment_type IN (0, 2), bytes_sent, NULL) AS declared_bytes"),
        "is_closing",
    )
    state = expr("""CASE WHEN NOT is_closed THEN 'open'
                WHEN piece_bytes = declared_bytes THEN 'complete'
                ELSE 'mismatch' END""")
    return (
        lines.groupBy(*download_key)
        .agg(
            count("piece_bytes").alias("pieces"),
            zero_if_null(F.sum("piece_bytes")).alias("piece_bytes"),
            F.max("declared_bytes").alias("declared_bytes"),
            count_distinct("piece_bucket").alias("buckets"),
            bool_or("is_closing").alias("is_closed"),
        )
        .withColumn("state", state)
        .drop("is_closed")
    )


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 39 raw fields by day to catch format drift before it breaks metering."""
    return profile_fields(read_table(spark, data_dir, "access_log"))


def log_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delay per node, to judge when a bucket is complete and detect clock skew."""
    return compute_arrival_delays(read_table(spark, data_dir, "access_log"))


def download_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each download's segments against its declared total."""
    return reassemble_downloads(read_table(spark, data_dir, "access_log"))

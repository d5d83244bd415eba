"""Quality-of-service metrics: cache hit ratios, status codes and time to first byte (TTFB)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, get, lit, percentile_approx

from edgemeter.functions.measures import (
    valid_duration_or_null,
    is_valid_duration,
    safe_divide,
    sum_where,
    sum_columns,
)
from edgemeter.operators.percentiles import percentiles_with_sums
from edgemeter.schemas import BLANK_VALUES
from edgemeter.sources.access_log import get_metered_records, get_requests
from edgemeter.sources.tables import read_table

LATENCY_PERCENTILES = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
SKETCH_ACCURACY = 2000
"""Approximate percentiles have a relative rank error of at most ``1 / SKETCH_ACCURACY``."""


def compute_hit_ratios(messages: DataFrame) -> DataFrame:
    """Compute request and byte cache hit ratios per channel, node and day."""
    return (
        get_metered_records(messages)
        .groupBy("sp_channel", "node_tag", "record_date")
        .agg(
            expr("count_if(is_closing) AS requests"),
            expr("count_if(is_closing AND cache_hit) AS hit_requests"),
            *sum_columns("traffic"),
            sum_where("cache_hit", "traffic").alias("hit_traffic"),
        )
        .withColumns(
            {
                "request_hit_ratio": safe_divide("hit_requests", "requests"),
                "byte_hit_ratio": safe_divide("hit_traffic", "traffic"),
            }
        )
    )


def compute_service_levels(messages: DataFrame) -> DataFrame:
    """Compute status class counts, availability and exact TTFB percentiles per channel and day."""
    group_keys = ["sp_channel", "record_date"]
    status_classes = {
        f"status_{n}xx": expr(f"int(status div 100 = {n})") for n in (2, 3, 4, 5)
    }
    status_classes["status_other"] = expr("int(status NOT BETWEEN 200 AND 599)")
    metrics = percentiles_with_sums(
        get_requests(messages),
        group_keys,
        valid_duration_or_null("response_time"),
        LATENCY_PERCENTILES,
        addends={"requests": lit(1), **status_classes},
    )
    return metrics.selectExpr(
        *group_keys,
        "requests",
        *status_classes,
        "(requests - status_5xx) / requests AS availability",
        "measured AS timed_requests",
        *LATENCY_PERCENTILES,
    )


def estimate_latency_percentiles(messages: DataFrame) -> DataFrame:
    """Estimate TTFB percentiles by ``cache_hit``, per node and network-wide (null ``node_tag``)."""
    quantiles = [percentile / 100 for percentile in LATENCY_PERCENTILES.values()]
    return (
        get_requests(messages)
        .filter(is_valid_duration("response_time"))
        .groupingSets(
            [["node_tag", "cache_hit"], ["cache_hit"]], "node_tag", "cache_hit"
        )
        .agg(
            count("*").alias("requests"),
            percentile_approx("response_time", quantiles, SKETCH_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumns(
            {name: get("estimates", i) for i, name in enumerate(LATENCY_PERCENTILES)}
        )
        .drop("estimates")
    )


def build_upstream_report(messages: DataFrame) -> DataFrame:
    """Aggregate volume, failures and latency per node and upstream (origin or parent cache)."""
    connect_seconds = valid_duration_or_null("upstream_connect_time")
    report = percentiles_with_sums(
        get_requests(messages).filter(~col("upstream").isin(*BLANK_VALUES)),
        ["node_tag", "upstream"],
        valid_duration_or_null("upstream_response_time"),
        percentiles={"p95_response_seconds": 95},
        addends={
            "fetches": lit(1),
            "failures": expr("int(is_server_error)"),
            "timeouts": expr("int(status = 504)"),
            "body_bytes": col("body_bytes_sent"),
            "connect_seconds": connect_seconds,
            "connects": connect_seconds.isNotNull().cast("int"),
        },
    )
    return report.select(
        *("node_tag", "upstream", "fetches", "failures", "timeouts", "body_bytes"),
        safe_divide("connect_seconds", "connects").alias("mean_connect_seconds"),
        "p95_response_seconds",
    )


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request and byte cache hit ratios per channel and node."""
    return compute_hit_ratios(read_table(spark, data_dir, "access_log"))


def channel_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily status class counts, availability and latency per channel."""
    return compute_service_levels(read_table(spark, data_dir, "access_log"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate TTFB percentiles per node and overall, for cache hits and non-hits."""
    return estimate_latency_percentiles(read_table(spark, data_dir, "access_log"))


def upstream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, failures and latency for each node's origins and parent caches."""
    return build_upstream_report(read_table(spark, data_dir, "access_log"))

"""Detect scrapers by finding clients that are outliers on several signals at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from edgemeter.functions.measures import sum_columns
from edgemeter.sources.access_log import get_requests
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize

SUSPECT_SCORE = 2.0
MAX_DEVIATIONS = 4.0

# Per-client signals; higher is always more suspicious. Rates are smoothed with a pseudocount of ten
# normal requests, so that one failure in two requests does not produce a high error rate.
_SIGNALS = {
    "pace": "ln(1 + peak_requests)",
    "errors": "refused_requests / (requests + 10)",
    "tokens": "rejected_tokens / (requests + 10)",
    "objects": "ln(1 + objects)",
}


def client_behaviour(messages: DataFrame) -> DataFrame:
    """Count total and peak five-minute requests, refusals, rejected tokens and objects per client.

    The network's own caches appear as clients of their parent caches and are excluded. Each
    request is unpivoted into three dimensions, so the log is scanned only once.
    """
    unpivot_expr = """stack(3,
        client, 'bucket', bucket,
        client, 'object', xxhash64(host, path),
        server_addr, 'server', 0L) AS (remote_addr, heading, item)"""
    dimension_counts = (
        get_requests(messages)
        .selectExpr(
            unpivot_expr,
            "int(status BETWEEN 400 AND 498) AS refused",
            "int(status_auth NOT IN ('ok', '-', '')) AS rejected",
        )
        .filter("remote_addr IS NOT NULL")
        .groupBy("remote_addr", "heading", "item")
        .agg(count("*").alias("requests"), *sum_columns("refused", "rejected"))
    )
    return (
        dimension_counts.groupBy("remote_addr")
        .agg(
            expr("sum(requests) FILTER (WHERE heading = 'bucket') AS requests"),
            expr("max(requests) FILTER (WHERE heading = 'bucket') AS peak_requests"),
            expr("sum(refused) FILTER (WHERE heading = 'bucket') AS refused_requests"),
            expr("sum(rejected) FILTER (WHERE heading = 'bucket') AS rejected_tokens"),
            expr("count_if(heading = 'object') AS objects"),
            expr("bool_or(heading = 'server') AS is_server"),
        )
        .filter("NOT is_server")
        .drop("is_server")
    )


def score_clients(
    client_metrics: DataFrame, score_threshold: float = SUSPECT_SCORE
) -> DataFrame:
    """Add ``abuse_score``, its largest contributor (``main_signal``) and a ``suspect`` flag.

    The score is the mean of the signals' z-scores, each clipped to [0, ``MAX_DEVIATIONS``]. High
    traffic or a high error rate alone therefore results in a low score.
    """
    client_metrics = materialize(client_metrics)
    signal_stats = client_metrics.selectExpr(
        *(
            f"struct(avg({sql}), stddev_pop({sql})) AS {name}"
            for name, sql in _SIGNALS.items()
        )
    ).first()
    signal_scores = {}
    for name, sql in _SIGNALS.items():
        mean, stddev = signal_stats[name]
        z_score = try_divide(expr(sql) - (mean or 0.0), lit(stddev or 0.0))
        signal_scores[name] = least(greatest(z_score, lit(0.0)), lit(MAX_DEVIATIONS))
    score = sum(signal_scores.values()) / len(signal_scores)
    top_signal = greatest(
        *(
            struct(value.alias("by"), lit(name).alias("name"))
            for name, value in signal_scores.items()
        )
    )
    return client_metrics.select(
        "*",
        score.alias("abuse_score"),
        when(score > 0, top_signal["name"]).alias("main_signal"),
        (score > score_threshold).alias("suspect"),
    )


def abusive_client_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client for anomalous request rate, errors, rejected tokens and object count."""
    return score_clients(client_behaviour(read_table(spark, data_dir, "access_log")))

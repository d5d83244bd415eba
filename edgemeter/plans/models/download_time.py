"""Model download time per node, so nodes can be compared while controlling for response size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from edgemeter.functions.measures import is_valid_duration
from edgemeter.sources.access_log import get_requests
from edgemeter.sources.tables import read_table

MIN_REQUESTS = 20


def fit_download_times(
    messages: DataFrame, min_requests: int = MIN_REQUESTS
) -> DataFrame:
    """Fit a log-log least-squares regression of download time on size per node and ``cache_hit``.

    All fits come from one aggregation of mergeable moments. ``megabyte_seconds`` is the predicted
    download time for one million bytes.
    """
    moments = (
        get_requests(messages)
        .filter("status IN (200, 206) AND body_bytes_sent > 0")
        .filter(is_valid_duration("request_time"))
        .selectExpr(
            *("node_tag", "cache_hit", "bigint(body_bytes_sent) AS size"),
            *("ln(body_bytes_sent) AS x", "ln(request_time) AS y"),
        )
        .groupBy("node_tag", "cache_hit")
        .agg(
            expr("count(*) AS requests"),
            expr("min(size) < max(size) AS sizes_differ"),
            expr("avg(x) AS mean_x"),
            expr("avg(y) AS mean_y"),
            expr("var_pop(x) AS var_x"),
            expr("var_pop(y) AS var_y"),
            expr("covar_pop(x, y) AS covariance"),
        )
    )
    return (
        moments.filter(f"requests >= {min_requests} AND sizes_differ")
        .withColumn("slope", try_divide("covariance", "var_x"))
        .selectExpr(
            *("node_tag", "cache_hit", "requests"),
            "mean_y - slope * mean_x AS intercept",
            "slope",
            "sqrt(greatest(var_y - slope * covariance, 0)) AS rmse",
            "exp(mean_y + slope * (ln(1e6) - mean_x)) AS megabyte_seconds",
        )
    )


def download_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress download time on response size per node to identify slow nodes."""
    return fit_download_times(read_table(spark, data_dir, "access_log"))

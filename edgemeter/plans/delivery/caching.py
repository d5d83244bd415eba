"""Cache tuning: byte range coverage, object reuse by TTL and prefetch rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lag, regexp_extract

from edgemeter.functions.clock import DAY, HOUR, MINUTE, floor_div
from edgemeter.functions.measures import sum_columns
from edgemeter.operators.ordered import with_bounded_lag
from edgemeter.operators.ranking import top_items_with_total
from edgemeter.operators.runs import merge_intervals
from edgemeter.schemas import BYTES_TYPE
from edgemeter.sinks.reports import save_report
from edgemeter.sources.access_log import get_requests, deduplicate_lines
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize, new_folder

OBJECT_KEY = ("host", "path")
CACHE_TTLS = (MINUTE, 10 * MINUTE, HOUR, DAY)
PREFETCH_CHOICES = 3
MIN_TRANSITIONS = 2

_SINGLE_RANGE = r"\Abytes=([0-9]{1,18})-([0-9]{1,18})\z"
_SLICE_BYTES = 1 << 22


def compute_range_coverage(messages_df: DataFrame) -> DataFrame:
    """Compute range request totals and statistics on the merged byte ranges for each object."""
    metric_columns = ["range_requests", "requested_bytes"]
    range_bounds = {
        name: regexp_extract("http_range", _SINGLE_RANGE, group).try_cast("bigint")
        for group, name in enumerate(("first", "last"), start=1)
    }
    longest_ranges_df = materialize(
        get_requests(messages_df)
        .filter((col("status") == 206) & col("http_range").rlike(_SINGLE_RANGE))
        .withColumns(range_bounds)
        .filter("first <= last")
        .groupBy(*OBJECT_KEY, "first")
        .agg(
            expr("max(last) AS last"),
            expr("count(*) AS range_requests"),
            expr(f"sum(cast(last - first + 1 AS {BYTES_TYPE})) AS requested_bytes"),
        )
    )
    merged_ranges_df = merge_intervals(
        longest_ranges_df, OBJECT_KEY, metric_columns, _SLICE_BYTES
    )
    return merged_ranges_df.groupBy(*OBJECT_KEY).agg(
        *sum_columns(*metric_columns),
        expr("sum(last - first + 1) AS distinct_bytes"),
        expr("count(*) AS stretches"),
        expr("max(last - first + 1) AS longest_stretch"),
    )


def compute_reuse_by_ttl(
    messages_df: DataFrame, ttls: Sequence[int] = CACHE_TTLS
) -> DataFrame:
    """Count GET requests that repeat a cache key within the TTL, per channel and TTL.

    Requests are pre-aggregated into time slots as long as the shortest TTL. Every request after a
    slot's first is a reuse under all TTLs, so only the slots need sorting, even for hot keys.
    """
    cache_key = ["sp_channel", "node_tag", *OBJECT_KEY]
    requests_df = deduplicate_lines(
        get_requests(messages_df).filter("request_method = 'GET' AND msec > 0"),
        *cache_key,
        floor("msec").alias("second"),
    )
    previous_request_time = lag("last").over(
        Window.partitionBy(*cache_key).orderBy("slot")
    )
    slots_df = (
        requests_df.groupBy(*cache_key, floor_div("second", min(ttls)).alias("slot"))
        .agg(
            count("*").alias("requests"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
        .withColumn("gap", col("first") - previous_request_time)
    )
    reuse_map_entries = ", ".join(
        f"{ttl}, sum(requests - if(gap <= {ttl}, 0, 1))" for ttl in ttls
    )
    return (
        slots_df.groupBy("sp_channel")
        .agg(*sum_columns("requests"), expr(f"map({reuse_map_entries}) AS reused"))
        .selectExpr("*", "explode(reused) AS (lifetime_seconds, reused_requests)")
        .selectExpr(
            *("sp_channel", "lifetime_seconds", "requests", "reused_requests"),
            "reused_requests / requests AS reuse_ratio",
        )
    )


def build_prefetch_rules(
    messages_df: DataFrame, max_gap_seconds: int = MINUTE
) -> DataFrame:
    """Return the objects that viewers most often request immediately after each object."""
    viewer_key = ["remote_addr", "http_user_agent", "host"]
    # Identical rows sort adjacently and add no transition, so distinct() can safely drop them,
    # which also deduplicates resent lines.
    requests_df = (
        get_requests(messages_df)
        .filter("request_method = 'GET' AND status IN (200, 206) AND msec > 0")
        .filter("client IS NOT NULL")
        .select(*viewer_key, "msec", "path")
        .distinct()
        .withColumn("second", floor("msec"))
    )
    lagged_df = with_bounded_lag(
        requests_df,
        viewer_key,
        "second",
        ["msec", "path"],
        max_gap_seconds,
        previous_path="path",
    )
    transitions_df = lagged_df.filter("previous_path != path").selectExpr(
        "host", "previous_path AS path", "path AS next_path", "1 AS transitions"
    )
    top_transitions_df = top_items_with_total(
        transitions_df, OBJECT_KEY, ["next_path"], ["transitions"], PREFETCH_CHOICES
    )
    return top_transitions_df.filter(col("transitions") >= MIN_TRANSITIONS).selectExpr(
        *OBJECT_KEY,
        "rank AS choice_rank",
        "next_path",
        "transitions",
        "transitions / key_total AS probability",
    )


def byte_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each object's merged byte range coverage, to show how much of it must be cached."""
    return compute_range_coverage(read_table(spark, data_dir, "access_log"))


def object_reuse_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how soon objects are requested again on a node, for tuning each channel's TTL."""
    return compute_reuse_by_ttl(read_table(spark, data_dir, "access_log"))


def next_object_prefetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save cache prefetch rules from client request sequences."""
    rules_df = build_prefetch_rules(read_table(spark, data_dir, "access_log"))
    return save_report(rules_df, new_folder(spark, "prefetch_rules"))

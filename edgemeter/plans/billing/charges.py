"""CDN billing metrics: 95th percentiles, daily peaks and peak traffic shares.

Traffic is pre-aggregated per bucket, so the window partition size for a channel or node is bounded
by the number of buckets (at most 8,928 per month) regardless of traffic volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    ceil,
    count,
    desc,
    expr,
    row_number,
)

from edgemeter.functions.clock import BUCKETS_PER_DAY
from edgemeter.functions.measures import (
    bits_per_second,
    argmax_label,
    zero_if_null,
    safe_divide,
    sum_columns,
)
from edgemeter.sources.tables import read_table
from edgemeter.sources.traffic_store import sum_traffic_by

BUCKETS_PER_PEAK = 20
"""One in 20 buckets is a peak bucket: the 5% above the 95th percentile."""


def p95_bills(traffic_df: DataFrame) -> DataFrame:
    """Compute each channel's monthly 95th-percentile bucket traffic over its active days.

    Missing buckets count as 0 but are not generated. Instead, they offset the rank of negative
    totals, and the result is 0 if the billed rank falls on a missing bucket.
    """
    month_key = ["sp_channel", "billing_month"]
    rank_window = Window.partitionBy(*month_key).orderBy(desc("traffic"))
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_bit = expr("shiftleft(1L, int(substring(record_time, 9, 2)))")
    ranked_df = sum_traffic_by(traffic_df, *month_key, "record_time").withColumns(
        {
            "active_days": bit_count(bit_or(day_bit).over(month_window)),
            "reported": count("*").over(month_window),
            "rank": row_number().over(rank_window),
        }
    )
    bucket_count = f"active_days * {BUCKETS_PER_DAY}"
    adjusted_rank = f"rank + if(traffic < 0, {bucket_count} - reported, 0)"
    is_billed = f"{adjusted_rank} = {bucket_count} div {BUCKETS_PER_PEAK} + 1"
    p95_traffic = zero_if_null(expr(f"max(if({is_billed}, traffic, NULL))"))
    return ranked_df.groupBy(*month_key, "active_days").agg(
        p95_traffic.alias("p95_traffic"),
        bits_per_second(p95_traffic).alias("p95_bps"),
        *sum_columns("traffic"),
    )


def daily_peaks(traffic_df: DataFrame) -> DataFrame:
    """Compute each channel's daily peak, its rank within the month and the monthly mean peak."""
    month_key = ["sp_channel", "billing_month"]
    daily_df = (
        sum_traffic_by(traffic_df, *month_key, "record_date", "record_time")
        .groupBy(*month_key, "record_date")
        .agg(
            *sum_columns("traffic"),
            argmax_label("record_time", "traffic").alias("peak_time"),
            F.max("traffic").alias("peak"),
        )
    )
    rank_window = Window.partitionBy(*month_key).orderBy(desc("peak"), "record_date")
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_df.select(
        "sp_channel",
        "record_date",
        "traffic",
        "peak_time",
        bits_per_second("peak").alias("peak_bps"),
        row_number().over(rank_window).alias("month_rank"),
        avg(bits_per_second("peak")).over(month_window).alias("month_mean_peak_bps"),
    )


def peak_cost_shares(traffic_df: DataFrame) -> DataFrame:
    """Compute each channel's share of the traffic in a node's top 5% of buckets per month."""
    month_key = ["node_tag", "billing_month"]
    channel_buckets_df = sum_traffic_by(
        traffic_df, *month_key, "record_time", "sp_channel"
    )
    rank_window = Window.partitionBy(*month_key).orderBy(
        desc("node_traffic"), "record_time"
    )
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peak_buckets = ceil(count("*").over(month_window) / BUCKETS_PER_PEAK).cast("int")
    peaks_df = (
        channel_buckets_df.groupBy(*month_key, "record_time")
        .agg(F.sum("traffic").alias("node_traffic"))
        .withColumns(
            {"rank": row_number().over(rank_window), "peak_buckets": peak_buckets}
        )
        .filter("rank <= peak_buckets")
        .withColumn("all_peak_traffic", F.sum("node_traffic").over(month_window))
    )
    return (
        channel_buckets_df.join(peaks_df, [*month_key, "record_time"])
        .groupBy(*month_key, "sp_channel", "peak_buckets")
        .agg(
            F.sum("traffic").alias("peak_traffic"),
            safe_divide(F.sum("traffic"), F.max("all_peak_traffic")).alias(
                "cost_share"
            ),
        )
    )


def channel_p95_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's monthly 95th-percentile bandwidth, the standard CDN billing metric."""
    return p95_bills(read_table(spark, data_dir, "traffic_store"))


def channel_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily peak bandwidth and its monthly mean, for peak-based billing."""
    return daily_peaks(read_table(spark, data_dir, "traffic_store"))


def node_peak_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's share of the peak traffic that drives a node's transit cost."""
    return peak_cost_shares(read_table(spark, data_dir, "traffic_store"))

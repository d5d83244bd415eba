"""Device provider and location history, and point-in-time traffic attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    struct,
    unix_micros,
    unix_millis,
)

from edgemeter.functions.clock import BUCKET
from edgemeter.functions.measures import sum_columns
from edgemeter.operators.as_of import sum_by_latest_state
from edgemeter.operators.ordered import with_balanced_slices
from edgemeter.operators.runs import join_sliced_runs, number_runs
from edgemeter.schemas import MESSAGE_ID_COLUMNS, ARRIVAL_ORDER, BLANK_VALUES
from edgemeter.sinks.reports import save_report
from edgemeter.sources.access_log import get_metered_records
from edgemeter.sources.bandwidth_feed import get_valid_events
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize, new_folder


def _get_device_states(feed: DataFrame) -> DataFrame:
    return (
        get_valid_events(feed)
        .filter("uuid IS NOT NULL")
        .withColumn("state", struct("sp", "location"))
    )


def build_state_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's provider and location.

    Consecutive events with the same state form one version. To handle skew, events are sorted in
    equal-sized slices, spreading a high-volume device across tasks; versions that span several
    slices are merged afterwards.
    """
    sort_columns = ["uuid", *ARRIVAL_ORDER]
    events = with_balanced_slices(
        _get_device_states(feed).select(*sort_columns, "state", "bandwidth"),
        sort_columns,
    )
    partial_runs = materialize(
        number_runs(events, ["uuid", "slice_no"], ARRIVAL_ORDER, "state")
        .groupBy("uuid", "slice_no", "run_no", "state")
        .agg(
            unix_millis(F.min("arrived_at")).alias("from_ms"),
            count("*").alias("events"),
            *sum_columns("bandwidth"),
        )
    )
    return (
        join_sliced_runs(partial_runs, ["uuid"], "slice_no", "state", "from_ms")
        .groupBy(
            "uuid", col("run_no").alias("version_no"), "state.sp", "state.location"
        )
        .agg(
            F.min("from_ms").alias("valid_from_ms"),
            max_by("next_start", "slice_no").alias("valid_to_ms"),
            *sum_columns("events"),
            expr("sum(bandwidth) / sum(events) AS mean_bandwidth"),
        )
    )


def compute_traffic_by_location(access_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Sum daily traffic by the device's provider and location as of each record's arrival."""
    arrival_micros = unix_micros("arrived_at").alias("instant")
    device_traffic = (
        get_metered_records(access_log)
        .groupBy("device_id", arrival_micros, "record_date")
        .agg(count("*").alias("records"), *sum_columns("traffic"))
    )
    device_states = (
        _get_device_states(feed)
        .filter(~col("uuid").isin(*BLANK_VALUES))
        .groupBy(col("uuid").alias("device_id"), arrival_micros)
        .agg(max_by("state", struct(*MESSAGE_ID_COLUMNS)).alias("state"))
    )
    traffic_by_state = sum_by_latest_state(
        device_traffic,
        device_states,
        key="device_id",
        groups=["record_date"],
        amounts=["records", "traffic"],
        slice_width=BUCKET * 1_000_000,
    )
    return traffic_by_state.selectExpr(
        "record_date",
        "state IS NOT NULL AS located",
        *("state.sp", "state.location", "records", "traffic"),
    )


def device_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save each device's provider and location history with validity periods."""
    history = build_state_history(read_table(spark, data_dir, "bandwidth_feed"))
    return save_report(history, new_folder(spark, "device_history"))


def traffic_by_device_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metered traffic by the serving device's last reported provider and location."""
    return compute_traffic_by_location(
        read_table(spark, data_dir, "access_log"),
        read_table(spark, data_dir, "bandwidth_feed"),
    )

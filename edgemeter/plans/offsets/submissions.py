"""Audit the batches that wrote the stored traffic, using their submit IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from edgemeter.functions.clock import HOUR
from edgemeter.functions.measures import sum_columns
from edgemeter.functions.submit_ids import IDS_PER_MS, batch_ms, sequence_no
from edgemeter.operators.ordered import with_prefix_max
from edgemeter.schemas import TRAFFIC_KEY
from edgemeter.sources.tables import read_table

_IDS_PER_HOUR = IDS_PER_MS * 1000 * HOUR


def audit_submissions(stored_traffic: DataFrame) -> DataFrame:
    """Return each submit ID's batch time, totals, duplicate key count and gap since the prior batch.

    IDs are ordered in hourly buckets to avoid a global sort in a single task.
    """
    batches = (
        stored_traffic.groupBy("submit_id", *TRAFFIC_KEY)
        .agg(count("*").alias("stored_rows"), *sum_columns("traffic"))
        .groupBy("submit_id")
        .agg(
            *sum_columns("stored_rows", "traffic"),
            expr("sum(stored_rows - 1) AS repeated_keys")
        )
    )
    with_previous_id = with_prefix_max(
        batches, [], "submit_id", _IDS_PER_HOUR, previous=col("submit_id")
    )
    return with_previous_id.select(
        "submit_id",
        batch_ms("submit_id").alias("batch_ms"),
        sequence_no("submit_id").alias("sequence_no"),
        "stored_rows",
        "traffic",
        "repeated_keys",
        (batch_ms("submit_id") - batch_ms("previous")).alias("gap_ms"),
    )


def submit_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stored submit IDs into batch times to detect stalls and duplicate writes."""
    return audit_submissions(read_table(spark, data_dir, "traffic_store"))

"""Pre-restart checks: each partition's resume offset and its next batch's effect on the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from edgemeter.operators.joins import join_aggregate
from edgemeter.operators.ledger import (
    advance_ledger,
    kafka_assignments,
    check_ranges,
    positions,
    resume_points,
)
from edgemeter.schemas import TOPIC_PARTITION_KEY
from edgemeter.sinks.reports import save_report
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize, new_folder


def apply_next_batches(
    ranges: DataFrame, ledger: DataFrame, output_dir: str
) -> DataFrame:
    """Apply each topic's earliest attempt to the ledger atomically and return a verdict per range.

    The updated ledger is saved in ``output_dir``. Rows that match no committed range are unchanged.
    """
    earliest_attempts = ranges.groupBy("topic").agg(
        F.min("attempt_id").alias("attempt_id")
    )
    next_ranges = join_aggregate(
        ranges.drop("batch_time"), earliest_attempts, ["topic", "attempt_id"]
    )
    checked_ranges = materialize(check_ranges(next_ranges, ledger))
    outcomes = checked_ranges.groupBy("topic").agg(
        expr("bool_and(verdict = 'ok') AS committed")
    )
    resolved_ranges = join_aggregate(checked_ranges, outcomes, ["topic"])
    new_ledger = save_report(
        advance_ledger(ledger, resolved_ranges.filter("committed")), output_dir
    )
    return resolved_ranges.select(
        *TOPIC_PARTITION_KEY, "attempt_id", "matched_rows", "verdict", "committed"
    ).join(
        positions(new_ledger).withColumnRenamed("from_offset", "position_after"),
        list(TOPIC_PARTITION_KEY),
        "left",
    )


def offset_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's resume offset, its backlog, and whether its position is lost.

    Also saves each topic's starting offsets in the JSON format the streaming source expects.
    """
    ledger = read_table(spark, data_dir, "offset_ledger")
    save_report(kafka_assignments(ledger), new_folder(spark, "assignments"))
    return resume_points(read_table(spark, data_dir, "access_log"), ledger)


def ledger_compare_and_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each topic's next batch to a ledger copy using compare-and-set, and report conflicts."""
    return apply_next_batches(
        read_table(spark, data_dir, "batch_ranges"),
        read_table(spark, data_dir, "offset_ledger"),
        new_folder(spark, "ledger"),
    )

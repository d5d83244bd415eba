"""Replay batch attempts against the offset ledger to determine which ones commit.

Each outcome depends on all earlier ones, but one Spark job per attempt would be too slow and there
are too many ranges for a single process. Partitions that appear in the same attempts advance
together, so each such *cohort* is reduced to one offset fingerprint per attempt. Scanning the
fingerprints in order resolves a whole chunk of attempts at once. A distributed pass then counts
conflicts on the actual offsets, which also verifies each decision.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    assert_true,
    bit_xor,
    coalesce,
    col,
    expr,
    last,
    max_by,
    xxhash64,
)

from edgemeter.operators.ledger import positions, classify_range_start
from edgemeter.schemas import TOPIC_PARTITION_KEY
from edgemeter.sinks.table_store import TableStore, new_store
from edgemeter.sinks.traffic_target import LEDGER_TABLE
from edgemeter.sources.tables import read_table

OUTCOMES_TABLE = "attempt_outcomes"
MAX_CHUNK_ATTEMPTS = 4096
MAX_FINGERPRINTS = 100_000

_OUTCOME_SCHEMA = (
    "attempt_id bigint, ranges bigint, missing_ranges bigint, replay_ranges bigint, "
    "gap_ranges bigint, committed boolean, offsets_advanced bigint"
)


def replay_attempts(
    ranges: DataFrame,
    ledger: DataFrame,
    store: TableStore,
    max_chunk_attempts: int = MAX_CHUNK_ATTEMPTS,
    max_fingerprints: int = MAX_FINGERPRINTS,
) -> DataFrame:
    """Return each attempt's conflicts and outcome, and save the final ledger in ``store``.

    ``max_fingerprints`` limits the fingerprints collected to the driver. If irregularly overlapping
    attempts push a chunk over the limit, the chunk is halved. This always terminates because a
    single attempt has only one cohort.
    """
    ledger = positions(ledger)
    with store.transaction() as txn:
        txn.declare(OUTCOMES_TABLE, _OUTCOME_SCHEMA)
        while attempt_ids := _get_earliest_attempt_ids(ranges, max_chunk_attempts):
            chunk = ranges.filter(col("attempt_id") <= attempt_ids[-1]).join(
                ledger.withColumnRenamed("from_offset", "start"),
                list(TOPIC_PARTITION_KEY),
                "left",
            )
            fingerprints = _compute_cohort_fingerprints(chunk).take(
                max_fingerprints + 1
            )
            if len(fingerprints) > max_fingerprints:
                max_chunk_attempts = len(attempt_ids) // 2
                continue
            is_committed = col("attempt_id").isin(
                _select_committable_attempts(fingerprints)
            )
            resolved_ranges = chunk.withColumn("committed", is_committed)
            txn.append(OUTCOMES_TABLE, _compute_attempt_outcomes(resolved_ranges))
            txn.replace(LEDGER_TABLE, _advance_ledger(ledger, resolved_ranges))
            ledger = txn.read(LEDGER_TABLE)
            ranges = ranges.filter(col("attempt_id") > attempt_ids[-1])
        if not txn.has_table(LEDGER_TABLE):
            txn.replace(LEDGER_TABLE, ledger)
    return txn.read(OUTCOMES_TABLE)


def _get_earliest_attempt_ids(ranges: DataFrame, limit: int) -> list[int]:
    attempts = ranges.select("attempt_id").distinct().orderBy("attempt_id")
    return [row.attempt_id for row in attempts.take(limit)]


def _compute_cohort_fingerprints(chunk: DataFrame) -> DataFrame:
    """Hash the ledger positions, start offsets and end offsets per attempt and cohort."""
    cohort = bit_xor(xxhash64("attempt_id")).over(
        Window.partitionBy(*TOPIC_PARTITION_KEY)
    )
    return (
        chunk.withColumn("cohort", cohort)
        .groupBy("attempt_id", "cohort")
        .agg(
            *(
                bit_xor(xxhash64(*TOPIC_PARTITION_KEY, offset_col)).alias(offset_col)
                for offset_col in ("start", "from_offset", "until_offset")
            )
        )
    )


def _select_committable_attempts(fingerprints: Sequence[Row]) -> list[int]:
    """Return the IDs of attempts whose ranges start at each cohort's current ledger position."""
    committed_ids, cohort_positions = [], {}
    for attempt_id, rows in groupby(
        sorted(fingerprints), key=lambda row: row.attempt_id
    ):
        cohorts = list(rows)
        if all(
            row.from_offset == cohort_positions.get(row.cohort, row.start)
            for row in cohorts
        ):
            committed_ids.append(attempt_id)
            cohort_positions.update((row.cohort, row.until_offset) for row in cohorts)
    return committed_ids


def _compute_attempt_outcomes(resolved_ranges: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*TOPIC_PARTITION_KEY)
        .orderBy("attempt_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    committed_offset = last(
        expr("if(committed, until_offset, NULL)"), ignorenulls=True
    ).over(preceding_window)
    outcomes = (
        resolved_ranges.withColumn("position", coalesce(committed_offset, "start"))
        .withColumn("verdict", classify_range_start())
        .groupBy("attempt_id")
        .agg(
            expr("count(*) AS ranges"),
            *(
                expr(f"count_if(verdict = '{conflict}') AS {conflict}_ranges")
                for conflict in ("missing", "replay", "gap")
            ),
            expr("bool_and(committed) AS committed"),
            expr(
                "sum(if(committed, until_offset - from_offset, 0)) AS offsets_advanced"
            ),
        )
    )
    is_consistent = expr(
        "committed = (missing_ranges + replay_ranges + gap_ranges = 0)"
    )
    return outcomes.filter(
        assert_true(is_consistent, "Two offset fingerprints collided.").isNull()
    )


def _advance_ledger(ledger: DataFrame, resolved_ranges: DataFrame) -> DataFrame:
    commits_by_partition = resolved_ranges.filter("committed").groupBy(
        *TOPIC_PARTITION_KEY
    )
    latest_offsets = commits_by_partition.agg(
        max_by("until_offset", "attempt_id").alias("moved_to")
    )
    return ledger.join(latest_offsets, list(TOPIC_PARTITION_KEY), "left").selectExpr(
        *TOPIC_PARTITION_KEY, "coalesce(moved_to, from_offset) AS from_offset"
    )


def ledger_commit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batch attempts commit or roll back when applied to the ledger in order."""
    return replay_attempts(
        read_table(spark, data_dir, "batch_ranges"),
        read_table(spark, data_dir, "offset_ledger"),
        new_store(spark, "replay"),
    )

"""The offset ledger: per-partition resume offsets and compare-and-set updates.

The ledger grows with the number of partitions, so it stays a DataFrame throughout. Spark
broadcasts it only if its measured size is small enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    struct,
    when,
)

from edgemeter.schemas import MESSAGE_ID_COLUMNS, TOPIC_PARTITION_KEY

LEDGER_KEY = (*TOPIC_PARTITION_KEY, "from_offset")
RANGE_COLUMNS = (*LEDGER_KEY, "until_offset")
_MAX_EXAMPLES = 10


def positions(ledger: DataFrame) -> DataFrame:
    """Return the largest ``from_offset`` per partition, ignoring rows with a null key or offset."""
    valid_entries = ledger.dropna(subset=LEDGER_KEY)
    return valid_entries.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.max("from_offset").alias("from_offset")
    )


def positions_after(ranges: DataFrame) -> DataFrame:
    """Return the ledger positions that result from committing ``ranges``."""
    return ranges.selectExpr(*TOPIC_PARTITION_KEY, "until_offset AS from_offset")


def kafka_assignments(ledger: DataFrame) -> DataFrame:
    """Build each topic's ``assign`` and ``starting_offsets`` JSON options for the Kafka source.

    The source takes all of a topic's partitions in one option, so they are collected into one row.
    """
    starting_offsets = array_sort(collect_list(struct("partition_num", "from_offset")))
    return (
        positions(ledger)
        .groupBy("topic")
        .agg(starting_offsets.alias("starts"))
        .selectExpr(
            "topic",
            "to_json(map(topic, starts.partition_num)) AS assign",
            "to_json(map(topic, map_from_entries(starts))) AS starting_offsets",
        )
    )


def resume_points(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each partition's position, retained offset range, backlog and ``state``.

    The state is ``unassigned`` without a position, ``idle`` without messages, ``expired`` or
    ``ahead`` if the position is below or above the retained range, and otherwise ``ready``.
    """
    resume_offsets = positions(ledger).withColumnRenamed("from_offset", "resume_offset")
    retained_offsets = (
        messages.join(resume_offsets, list(TOPIC_PARTITION_KEY), "left")
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            expr("min(msg_offset) AS earliest_offset"),
            expr("max(msg_offset) + 1 AS end_offset"),
            expr("count_if(msg_offset >= resume_offset) AS pending"),
        )
    )
    return resume_offsets.join(
        retained_offsets, list(TOPIC_PARTITION_KEY), "full"
    ).selectExpr(
        *TOPIC_PARTITION_KEY,
        "resume_offset",
        "earliest_offset",
        "end_offset",
        "if(resume_offset IS NULL, NULL, coalesce(pending, 0)) AS pending_messages",
        """CASE WHEN resume_offset IS NULL THEN 'unassigned'
                WHEN earliest_offset IS NULL THEN 'idle'
                WHEN resume_offset < earliest_offset THEN 'expired'
                WHEN resume_offset > end_offset THEN 'ahead'
                ELSE 'ready' END AS state""",
    )


def find_out_of_range_offsets(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the positions outside their partition's retained offset range."""
    return (
        messages.select(*MESSAGE_ID_COLUMNS)
        .unionByName(ledger, allowMissingColumns=True)
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            expr("max(from_offset) AS position"),
            expr("min(msg_offset) AS earliest_offset"),
            expr("max(msg_offset) + 1 AS end_offset"),
        )
        .filter("position NOT BETWEEN earliest_offset AND end_offset")
    )


def find_incomplete_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the ranges whose ``retained`` message count, starting at ``position``, exceeds the
    number of ``messages`` read. Offset gaps are excluded from both counts."""
    return (
        messages.join(ranges, list(TOPIC_PARTITION_KEY))
        .filter("msg_offset >= position AND msg_offset < until_offset")
        .groupBy(*TOPIC_PARTITION_KEY, "position", "until_offset", "messages")
        .agg(count("*").alias("retained"))
        .filter("retained > messages")
    )


def classify_range_start() -> Column:
    """Classify a range's ``from_offset`` relative to its partition's ``position``."""
    return expr("""CASE WHEN position IS NULL THEN 'missing'
                WHEN from_offset < position THEN 'replay'
                WHEN from_offset > position THEN 'gap'
                ELSE 'ok' END""")


def check_ranges(ranges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Annotate each offset range with the result of a compare-and-set check against the ledger.

    ``matched_rows`` counts the ledger rows at the range's start offset, and ``position`` is the
    partition's current position. ``verdict`` is ``ok`` for exactly one match, ``ambiguous`` for
    several, and ``missing``, ``replay`` or ``gap`` for none.
    """
    entry_counts = ledger.groupBy(
        *TOPIC_PARTITION_KEY, col("from_offset").alias("entry")
    ).count()
    range_matches = (
        ranges.join(entry_counts, list(TOPIC_PARTITION_KEY), "left")
        .groupBy(*ranges.columns)
        .agg(
            expr("sum(if(entry = from_offset, `count`, 0)) AS matched_rows"),
            expr("max(entry) AS position"),
        )
    )
    match_count = col("matched_rows")
    verdict = (
        when(match_count == 1, "ok")
        .when(match_count > 1, "ambiguous")
        .otherwise(classify_range_start())
    )
    return range_matches.withColumn("verdict", verdict)


def is_at_range_ends(ledger: DataFrame, ranges: DataFrame) -> bool:
    """Return whether the ledger matches every range's end offset, as it does right after commit."""
    return (
        check_ranges(positions_after(ranges), ledger)
        .filter("verdict != 'ok'")
        .isEmpty()
    )


def advance_ledger(ledger: DataFrame, ranges: DataFrame) -> DataFrame:
    """Advance ledger rows matching a range's start offset to its end; leave the rest unchanged."""
    updates = ranges.select(*LEDGER_KEY, "until_offset")
    return ledger.join(updates, list(LEDGER_KEY), "left").select(
        *TOPIC_PARTITION_KEY,
        coalesce("until_offset", "from_offset").alias("from_offset"),
    )


def describe_conflicts(ranges: DataFrame, ledger: DataFrame) -> str:
    """Describe the ranges whose start does not match exactly one ledger row; empty if none."""
    return describe_rows(check_ranges(ranges, ledger).filter("verdict != 'ok'"))


def describe_rows(df: DataFrame) -> str:
    """Format the first few per-partition rows for a log or error message; empty if none."""
    rows = df.orderBy(*TOPIC_PARTITION_KEY).take(_MAX_EXAMPLES + 1)
    examples = [str(row.asDict()) for row in rows[:_MAX_EXAMPLES]]
    return ", ".join(examples + ["and more"] * (len(rows) > _MAX_EXAMPLES))

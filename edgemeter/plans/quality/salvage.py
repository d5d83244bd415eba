"""Repair rejected log lines whose metered fields are intact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from edgemeter.functions.clock import format_timestamp
from edgemeter.schemas import MESSAGE_ID_COLUMNS, LOG_FIELD_NAMES
from edgemeter.sources.access_log import (
    FIELD_COUNT,
    METERED_FIELDS,
    get_valid_records,
    get_rejected_messages,
    split_lines,
    valid_at_position_sql,
)
from edgemeter.sources.tables import read_table

_METERED_FIELD_POSITIONS = tuple(LOG_FIELD_NAMES.index(name) for name in METERED_FIELDS)

# A truncated line needs a field after the last metered one, which could otherwise be incomplete.
_MIN_FIELD_COUNT = max(_METERED_FIELD_POSITIONS) + 2


def repair_lines(rejected: DataFrame) -> DataFrame:
    """Recover records from rejected messages and return them as payloads to resend.

    Concatenated lines are split on line breaks and identified by ``line_no``. Missing trailing
    fields and invalid numbers that do not affect billing are set to ``-``. Metered byte counts,
    timestamps and segment types are never imputed. ``repair`` is the most severe repair applied to
    the line, and ``traffic`` is the billable traffic that resending it would add.
    """
    split_sql = (
        rf"if(size(fields) > {FIELD_COUNT}, split(payload, r'[\r\n]+'), array(payload))"
    )
    lines = split_lines(rejected).selectExpr(
        *MESSAGE_ID_COLUMNS, f"posexplode({split_sql}) AS (line_no, payload)"
    )
    keep_field_sql = f"place IN {_METERED_FIELD_POSITIONS} OR {valid_at_position_sql('place', 'text')}"
    repaired = (
        split_lines(lines)
        .filter(size("fields").between(_MIN_FIELD_COUNT, FIELD_COUNT))
        .withColumn(
            "kept",
            expr(
                f"transform(fields, (text, place) -> if({keep_field_sql}, text, '-'))"
            ),
        )
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "line_no",
            f"""CASE WHEN size(fields) < {FIELD_COUNT} THEN 'padded'
                     WHEN kept != fields THEN 'number_blanked'
                     ELSE 'parted' END AS repair""",
            # A short line with an invalid number probably lost a middle field, not a trailing one.
            f"""array_join(if(size(fields) < {FIELD_COUNT},
                concat(fields, array_repeat('-', {FIELD_COUNT} - size(fields))), kept), '|')
                AS payload""",
        )
    )
    return get_valid_records(repaired).select(
        *MESSAGE_ID_COLUMNS,
        *("line_no", "repair", "sp_channel", "node_tag"),
        format_timestamp("bucket").alias("record_time"),
        expr("if(is_metered, traffic, 0) AS traffic"),
        "payload",
    )


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejected log lines that can be safely repaired and the traffic they would add."""
    rejected = get_rejected_messages(read_table(spark, data_dir, "access_log"))
    return repair_lines(rejected.hint("rebalance"))

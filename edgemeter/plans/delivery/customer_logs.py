"""Deliver per-customer access logs, stripped of tokens, query strings and full client addresses.

The line format is ``msec|network|method|host|path|status|is_hit|traffic``. Files are gzipped text,
partitioned by channel and date. Customers receive the directories listed in the manifest, which is
committed only after the files have been read back and validated.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit, struct

from edgemeter.errors import TotalsMismatchError
from edgemeter.schemas import BLANK_VALUES, BYTES_TYPE, LOG_FIELD_NAMES
from edgemeter.sinks.table_store import TableStore, new_store
from edgemeter.sources.access_log import get_metered_records
from edgemeter.sources.tables import read_table
from edgemeter.workspace import materialize_and_count

MANIFEST_TABLE = "log_manifest"

_PARTITION_COLUMNS = ["channel", "record_date"]
_MANIFEST_METRICS = {
    "lines": "count(*)",
    "traffic": f"sum(cast(substring_index(value, '|', -1) AS {BYTES_TYPE}))",
    "text_bytes": "sum(octet_length(value))",
    "checksum": f"sum(cast(crc32(value) AS {BYTES_TYPE}))",
}
# A readable prefix plus a hash, to avoid collisions between names a file system treats as equal.
_CHANNEL_FOLDER_SQL = """left(regexp_replace(sp_channel, '[^A-Za-z0-9]', '_'), 40)
    || '-' || left(sha2(sp_channel, 256), 32) AS channel"""


def format_customer_log_lines(messages: DataFrame) -> DataFrame:
    """Return each metered record's channel, date and log line ``value``, skipping blank channels."""
    msec, status = (
        f"fields[{LOG_FIELD_NAMES.index(name)}]" for name in ("msec", "status")
    )
    network = r"coalesce(regexp_substr(remote_addr, r'\A(?:[^.:]*+[.:]){3}'), '-')"
    fields_sql = f"{msec}, {network}, request_method, host, path, {status}, is_hit, string(traffic)"
    line_sql = rf"replace(replace(concat_ws('|', {fields_sql}), '\n', '%0A'), '\r', '%0D') AS value"
    channel_records = get_metered_records(messages).filter(
        ~col("sp_channel").isin(*BLANK_VALUES)
    )
    return channel_records.selectExpr("sp_channel", "record_date", line_sql)


def deliver_logs(messages: DataFrame, store: TableStore, delivery_id: str) -> DataFrame:
    """Write the log files for a delivery, such as one arrival date, and return its manifest.

    This is idempotent: a delivery already in the manifest is skipped, and an interrupted one is
    rewritten to a new directory, so no line is listed twice.
    """
    with store.transaction() as txn:
        if f"delivery:{delivery_id}" not in txn.marks:
            output_dir = f"{store.root}/files/{uuid.uuid4().hex}"
            manifest = _write_files(format_customer_log_lines(messages), output_dir)
            delivery_manifest = manifest.withColumn("delivery", lit(delivery_id))
            txn.append(MANIFEST_TABLE, delivery_manifest, "delivery")
            txn.marks[f"delivery:{delivery_id}"] = output_dir
    return txn.read(MANIFEST_TABLE, [delivery_id])


def _write_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the log files, validate them against the input and return their manifest.

    Rebalancing writes a small channel/date partition as one file and splits a large one into many.
    """
    lines, line_count = materialize_and_count(
        lines.selectExpr("*", _CHANNEL_FOLDER_SQL)
    )
    output = lines.select("value", *_PARTITION_COLUMNS)
    if line_count:
        rebalanced = output.hint("rebalance", *_PARTITION_COLUMNS)
        rebalanced.write.partitionBy(*_PARTITION_COLUMNS).text(
            output_dir, compression="gzip"
        )
        output = lines.sparkSession.read.schema(output.schema).text(
            output_dir, lineSep="\n"
        )

    metrics = struct(
        *(expr(sql).alias(name) for name, sql in _MANIFEST_METRICS.items())
    )
    actual = output.groupBy(*_PARTITION_COLUMNS).agg(metrics.alias("found"))
    expected = lines.groupBy("sp_channel", *_PARTITION_COLUMNS).agg(
        metrics.alias("meant")
    )
    comparison, mismatch_count = materialize_and_count(
        expected.join(actual, _PARTITION_COLUMNS, "full"), "NOT found <=> meant"
    )
    if mismatch_count:
        raise TotalsMismatchError(
            f"{mismatch_count} folders under {output_dir} do not hold what was written."
        )
    partition_path = format_string(
        "%s/channel=%s/record_date=%s", lit(output_dir), *_PARTITION_COLUMNS
    )
    return comparison.select(
        "sp_channel", "record_date", "found.*", partition_path.alias("folder")
    )


def customer_log_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate each customer's daily log files, and return the manifest."""
    store = new_store(spark, "customer_logs")
    manifest = deliver_logs(
        read_table(spark, data_dir, "access_log"), store, "retained"
    )
    return manifest.select("sp_channel", "record_date", *_MANIFEST_METRICS)

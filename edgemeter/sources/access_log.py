"""Parse pipe-delimited access-log lines into typed records.

Parsing uses only projections and filters, so the same code serves batch and streaming jobs. It
runs in generated JVM code, and Catalyst prunes the fields that a job does not use.

A *record* is a line with exactly 39 fields whose 15 numeric fields are all valid. A record is
*metered* unless it is a HEAD, a PURGE or a summary that repeats a download's total. A *request* is
the metered record that closes a download.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, translate, xxhash64

from edgemeter.functions.clock import BUCKET, DAY
from edgemeter.functions.columns import ColumnOrName, evaluate_once
from edgemeter.functions.numerals import NUMERIC_PATTERNS
from edgemeter.schemas import (
    MESSAGE_ID_COLUMNS,
    LOG_FIELD_NAMES,
    LOG_FIELDS,
    NUMERIC_LOG_FIELDS,
    LogField,
)

FIELD_COUNT = len(LOG_FIELDS)
MAX_EPOCH_SECONDS = 1e10

METERED_FIELDS = (
    *("sp_channel", "msec", "request_method", "segment_bytes_sent"),
    *("device_node", "request_length", "segment_type"),
)
"""The fields that billing depends on."""

REJECT_REASONS = ("null_payload", "too_few_fields", "too_many_fields", "bad_number")
FATAL_REASONS = ("null_payload", "bad_number")
"""Reasons that fail a strict job. A wrong field count is routine transit corruption and never fatal."""

# Trimming is expensive and rarely needed, so only trim lines that end in a pipe.
_SPLIT_FIELDS_SQL = r"split(if(endswith(payload, '|'), trim(TRAILING '|' FROM payload), payload), r'\|')"

_BUCKET_SQL = f"try_cast(msec AS bigint) div {BUCKET} * {BUCKET}"
FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")

# Derived business columns added to every record alongside its parsed fields.
_DERIVED_COLUMNS = {
    "node_tag": "device_node",
    "is_metered": "is_record AND request_method NOT IN ('HEAD', 'PURGE') AND segment_type != 0",
    "is_closing": "segment_type = 2",
    "traffic": "segment_bytes_sent + if(segment_type = 2, request_length, 0)",
    "bucket": _BUCKET_SQL,
    "record_date": f"string(date_from_unix_date(try_cast(floor({_BUCKET_SQL} / {DAY}) AS int)))",
    "client": "if(remote_addr IN ('-', ''), NULL, remote_addr)",
    "path": "substring_index(request_uri, '?', 1)",
    "upstream": r"regexp_replace(upstream_addr, r':[0-9]+\z', '')",
    "cache_hit": r"is_hit RLIKE r'\A[Hh][Ii][Tt]\z'",
    "is_server_error": "status BETWEEN 500 AND 599",
}


def _raw_field_sql(field: LogField) -> str:
    return f"get(fields, {field.position})"


def _numeric_field_sql(field: LogField, value_sql: str) -> str:
    return f"try_cast(if({value_sql} = '-', '0', {value_sql}) AS {field.kind})"


def _typed_field_sql(field: LogField) -> str:
    if field.kind == "string":
        return _raw_field_sql(field)
    return f"cast({_numeric_field_sql(field, _raw_field_sql(field))} AS {field.column_type})"


def valid_numbers_sql(sql_by_field: Mapping[LogField, str]) -> str:
    """Build a SQL predicate that checks each expression is ``-`` or valid for its numeric field.

    A single regex validates them all. Casting each one would more than double the size of the
    generated method, and the JVM does not JIT-compile methods over 8,000 bytes.
    """
    pattern = "".join(
        rf"(?>(?:-|{NUMERIC_PATTERNS[field.kind]})\|)" for field in sql_by_field
    )
    conditions = [
        rf"concat_ws('|', {', '.join(sql_by_field.values())}, '') RLIKE r'\A{pattern}'"
    ]
    conditions += [
        f"(abs({_numeric_field_sql(field, value_sql)}) < {MAX_EPOCH_SECONDS}D) IS TRUE"
        for field, value_sql in sql_by_field.items()
        if field.name == "msec"
    ]
    return " AND ".join(conditions)


def valid_at_position_sql(position_sql: str, value_sql: str) -> str:
    """Build a SQL predicate that validates a value by field position; string fields always pass."""
    numeric_cases = " ".join(
        f"WHEN {field.position} THEN {valid_numbers_sql({field: value_sql})}"
        for field in NUMERIC_LOG_FIELDS
    )
    return f"CASE {position_sql} {numeric_cases} ELSE true END"


def split_lines(messages_df: DataFrame) -> DataFrame:
    """Add ``fields``: the payload split on pipes, with trailing empty fields removed."""
    return messages_df.withColumn("fields", evaluate_once(expr(_SPLIT_FIELDS_SQL)))


def parse_lines(messages_df: DataFrame) -> DataFrame:
    """Add ``is_record``, the 39 typed fields and the derived columns, keeping every message.

    The typed fields and derived columns are only meaningful where ``is_record`` is true.
    """
    numeric_check_sql = valid_numbers_sql(
        {field: _raw_field_sql(field) for field in NUMERIC_LOG_FIELDS}
    )
    typed_df = split_lines(messages_df).selectExpr(
        "*",
        f"fields IS NOT NULL AND size(fields) = {FIELD_COUNT} AND {numeric_check_sql} AS is_record",
        *(f"{_typed_field_sql(field)} AS `{field.name}`" for field in LOG_FIELDS),
    )
    return typed_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _DERIVED_COLUMNS.items())
    )


def get_valid_records(messages_df: DataFrame) -> DataFrame:
    """Parse the messages and return the well-formed records."""
    return parse_lines(messages_df).filter("is_record")


def get_metered_records(messages_df: DataFrame) -> DataFrame:
    """Return the records that count toward traffic."""
    return parse_lines(messages_df).filter("is_metered")


def get_requests(messages_df: DataFrame) -> DataFrame:
    """Return the metered records that close a download, one per request served."""
    return parse_lines(messages_df).filter("is_metered AND is_closing")


def get_typed_records(messages_df: DataFrame) -> DataFrame:
    """Return each record's message ID columns and its 39 fields in log order."""
    return get_valid_records(messages_df).select(*MESSAGE_ID_COLUMNS, *LOG_FIELD_NAMES)


def get_rejected_messages(messages_df: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with their columns unchanged."""
    return parse_lines(messages_df).filter("NOT is_record").select(*messages_df.columns)


def explain_rejects(rejected_df: DataFrame) -> DataFrame:
    """Add rejection details: ``reason``, ``field_count``, ``bad_field`` and ``bad_value``.

    The other columns of ``rejected_df`` come first and ``payload`` comes last.
    """
    invalid_number_cases = " ".join(
        f"WHEN NOT ({valid_numbers_sql({field: _raw_field_sql(field)})}) "
        f"THEN array('{field.name}', {_raw_field_sql(field)})"
        for field in NUMERIC_LOG_FIELDS
    )
    diagnostics_df = split_lines(rejected_df).selectExpr(
        "*",
        "if(fields = array(''), 0, array_size(fields)) AS field_count",
        f"if(array_size(fields) = {FIELD_COUNT}, CASE {invalid_number_cases} END, NULL) AS fault",
    )
    return diagnostics_df.selectExpr(
        *(f"`{name}`" for name in rejected_df.columns if name != "payload"),
        f"""CASE WHEN payload IS NULL THEN 'null_payload'
                 WHEN field_count < {FIELD_COUNT} THEN 'too_few_fields'
                 WHEN field_count > {FIELD_COUNT} THEN 'too_many_fields'
                 ELSE 'bad_number' END AS reason""",
        "field_count",
        "get(fault, 0) AS bad_field",
        "get(fault, 1) AS bad_value",
        "payload",
    )


def is_fatal() -> Column:
    """Return whether a parsed line is rejected for one of the :data:`FATAL_REASONS`."""
    return expr(f"fields IS NULL OR (size(fields) = {FIELD_COUNT} AND NOT is_record)")


def line_fingerprint() -> list[Column]:
    """Return a 128-bit payload hash as two columns, so deduplication need not shuffle payloads.

    The probability of any collision among a trillion distinct lines is about one in 10**15.
    """
    return [xxhash64(lit(name), "payload").alias(name) for name in FINGERPRINT_COLUMNS]


def deduplicate_lines(lines_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the given columns from parsed lines, deduplicated by payload."""
    return (
        lines_df.select(*line_fingerprint(), *columns)
        .distinct()
        .drop(*FINGERPRINT_COLUMNS)
    )


def ascii_lower(column: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, for comparing host names and URL schemes."""
    return translate(column, ascii_uppercase, ascii_lowercase)

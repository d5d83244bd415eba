"""Decode and encode the JSON messages in which servers report their own bandwidth.

An *event* is a message whose payload is a single standard JSON object with a finite ``bandwidth``,
given as a number or a numeric string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    split,
    struct,
    to_json,
    when,
)

from edgemeter.functions.columns import evaluate_once

REPORT_FIELDS = ("uuid", "sp", "bandwidth", "location")
TEXT_FIELDS = ("uuid", "sp", "location")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_ENVELOPE_SCHEMA = (
    "sealed array<struct<uuid: string, sp: string, bandwidth: string, location: string, "
    "seal: string>>, damage string"
)

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?=\s*[,\]}}])'
)
_UNUSUAL_TEXT_FIELD_PATTERN = r'"(?:uuid|sp|location)"\s*+:\s*+(?!"|\[[0-9, ]*\])'

# The JSON parser rejects numbers over 1,000 characters and field names over 50,000.
_LONG_NUMBER_PATTERN = "[0-9]{300}"
_LONG_NAME_CHARS = 25_000
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_NAME_PATTERN = rf'"{_CHARACTER_PATTERN}{{{_LONG_NAME_CHARS},}}+"(?=\s*:)'
_NEXT_LONG_NAME_PATTERN = (
    rf'\G((?:(?!{_LONG_NAME_PATTERN}){_STRING_PATTERN}|[^"]++)*+){_LONG_NAME_PATTERN}'
)

# Matches nearly all reports: the four fields in any order, with no escaped, nested or empty values.
_UNESCAPED_TEXT_PATTERN = r'[^"\\\x00-\x1f]++'
_COORDINATE_PATTERN = r"(?:0|[1-9][0-9]*+)"
_FAST_PATH_REPORT_PATTERN = (
    rf'\A\{{(?:(?:"uuid": ?"({_UNESCAPED_TEXT_PATTERN})"|"sp": ?"({_UNESCAPED_TEXT_PATTERN})"|"bandwidth": ?({_NUMBER_PATTERN})'
    rf'|"location": ?(\[{_COORDINATE_PATTERN},) ?({_COORDINATE_PATTERN}\]))(?:, ?(?=")|\}}\z)){{4}}\z'
)


def _parse_fast_path(payload: Column) -> Column:
    """Extract a typical report's :data:`REPORT_FIELDS` as a string array; null for other payloads.

    A single regex validates and parses such a report at a fraction of the JSON parser's cost.
    """
    delimited_fields = regexp_replace(
        payload, _FAST_PATH_REPORT_PATTERN, '$1"$2"$3"$4$5'
    )
    return split(nullif(delimited_fields, payload), '"')


def _parse_strict_json(payload: Column) -> Column:
    """Parse any payload with Spark's JSON parser, enforcing strict syntax and exact values.

    ``from_json`` ignores anything after the first value. The payload is therefore parsed as the
    first element of an array that ends in a sentinel (``seal``), so concatenated or trailing text
    fails the sentinel check. A malformed field, which the parser just skips, is reported in the
    corrupt-record column ``damage``.

    The parser also normalizes numbers it reads as strings, turning provider 2.10 into 2.1. Where
    that could happen, numbers are quoted and wrapped in markers. The markers contain the sentinel,
    a hash of the payload, so the payload cannot forge them. Numbers too long for the parser are
    wrapped the same way, and field names too long for it are replaced with empty strings.
    """
    may_be_normalized = payload.rlike(_UNUSUAL_TEXT_FIELD_PATTERN) | payload.contains(
        r"\u"
    )
    needs_markers = may_be_normalized | payload.rlike(_LONG_NUMBER_PATTERN)
    without_long_names = regexp_replace(payload, _NEXT_LONG_NAME_PATTERN, '$1""')
    report = when(
        octet_length(payload) > _LONG_NAME_CHARS, without_long_names
    ).otherwise(payload)
    replacement = concat(lit('$1"<'), "seal", lit("<$2>"), "seal", lit('>"'))
    report = when(
        needs_markers, regexp_replace(report, _NEXT_NUMBER_PATTERN, replacement)
    ).otherwise(report)
    envelope_parts = (
        lit('{"sealed":['),
        report,
        lit(',{"seal":"'),
        "seal",
        lit('"}]}'),
    )
    return from_json(concat(*envelope_parts), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def _report_field_sql(name: str) -> str:
    """Build SQL for a field's string value from the fast path, falling back to the JSON parser."""
    fast_path_sql = f"nullif(get(everyday, {REPORT_FIELDS.index(name)}), '')"
    fallback_sql = f"get(parsed.sealed, 0).{name}"
    for marker in (
        """'"<', seal, '<'""",
        """'>', seal, '>"'""",
        "'<', seal, '<'",
        "'>', seal, '>'",
    ):
        fallback_sql = f"replace({fallback_sql}, concat({marker}))"
    return f"coalesce({fast_path_sql}, {fallback_sql})"


def decode_reports(messages_df: DataFrame) -> DataFrame:
    """Add ``is_object`` and the report fields ``uuid``, ``sp``, ``bandwidth`` and ``location``.

    ``bandwidth`` is null unless it is a finite number. The other fields are strings: JSON strings
    are unquoted and other values become compact JSON, so ``[3, 4]`` and ``"[3,4]"`` are equal.
    """
    payload = col("payload")
    is_valid_envelope = """parsed.damage IS NULL AND size(parsed.sealed) = 2
        AND get(parsed.sealed, 0) IS NOT NULL AND get(parsed.sealed, 1).seal = seal"""
    is_number = rf"everyday IS NOT NULL OR {_report_field_sql('bandwidth')} RLIKE r'\A{_NUMBER_PATTERN}\z'"
    bandwidth = expr(
        f"if({is_number}, try_cast({_report_field_sql('bandwidth')} AS double), NULL)"
    )
    return (
        messages_df.withColumn("everyday", evaluate_once(_parse_fast_path(payload)))
        .withColumn(
            "seal",
            evaluate_once(
                expr("if(everyday IS NULL, string(xxhash64(payload)), NULL)")
            ),
        )
        .withColumn(
            "parsed",
            evaluate_once(when(isnull("everyday"), _parse_strict_json(payload))),
        )
        .withColumn("number", evaluate_once(bandwidth))
        .selectExpr(
            "*",
            f"(everyday IS NOT NULL OR {is_valid_envelope}) IS TRUE AS is_object",
            *(f"{_report_field_sql(name)} AS {name}" for name in TEXT_FIELDS),
            "if(abs(number) < double('Infinity'), number, NULL) AS bandwidth",
        )
        .drop("everyday", "seal", "parsed", "number")
    )


def verdict() -> Column:
    """Return a decoded report's validation status: ``ok`` or the rejection reason."""
    return expr("""CASE WHEN NOT is_object THEN 'not_object'
                WHEN bandwidth IS NULL THEN 'bad_bandwidth'
                ELSE 'ok' END""")


def get_valid_events(messages_df: DataFrame) -> DataFrame:
    """Decode the messages and return the valid reports."""
    return decode_reports(messages_df).filter("is_object AND bandwidth IS NOT NULL")


def encode_readings(readings_df: DataFrame, topic: str) -> DataFrame:
    """Encode each device reading as a message: ``topic``, a null ``msg_key`` and a JSON ``payload``.

    Null fields are omitted. JSON cannot represent NaN or infinity, so those are treated as null.
    """
    finite_bandwidth = when(F.abs("bandwidth") < float("inf"), col("bandwidth"))
    report = struct("uuid", "sp", finite_bandwidth.alias("bandwidth"), "location")
    return readings_df.select(
        lit(topic).alias("topic"),
        lit(None).cast("string").alias("msg_key"),
        to_json(report, {"ignoreNullFields": "true"}).alias("payload"),
    )

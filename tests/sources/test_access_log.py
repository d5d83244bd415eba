"""Test access log parsing. The malformed lines are synthetic."""

import math

import pytest

from edgemeter.plans.quality.parsing import register_records_view
from edgemeter.schemas import LOG_FIELD_NAMES, NUMERIC_LOG_FIELDS
from edgemeter.sources.access_log import (
    explain_rejects,
    get_valid_records,
    get_rejected_messages,
    get_typed_records,
    deduplicate_lines,
)
from tests.support.rows import (
    LONG_MAX,
    make_log_line,
    make_messages_df,
    collect_sorted_rows,
)

NUMERIC_NAMES = [field.name for field in NUMERIC_LOG_FIELDS]
INVALID_INTEGERS = [
    "",
    " 12 ",
    "12\n",
    "1.0",
    "1e3",
    "+",
    "--1",
    "0x10",
    "1_0",
    "٣",
    "1L",
]


def parse_accepted_values(spark, field: str, raw_values: list[str]) -> dict:
    """Map each raw value of ``field`` to its parsed value, omitting those that fail validation."""
    messages_df = make_messages_df(
        spark, *(make_log_line(**{field: raw}) for raw in raw_values)
    )
    return {
        raw_values[offset]: value
        for offset, value in collect_sorted_rows(
            get_valid_records(messages_df), "msg_offset", field
        )
    }


def test_fields_are_parsed_in_line_order(spark):
    record = get_typed_records(
        make_messages_df(spark, "|".join(map(str, range(39))))
    ).first()
    assert [int(record[name]) for name in LOG_FIELD_NAMES] == list(range(39))


def test_dash_is_zero_in_numeric_fields_and_preserved_in_string_fields(spark):
    record = get_typed_records(make_messages_df(spark, "|".join("-" * 39))).first()
    assert [record[name] for name in LOG_FIELD_NAMES] == [
        0 if name in NUMERIC_NAMES else "-" for name in LOG_FIELD_NAMES
    ]


def test_string_fields_are_preserved_verbatim(spark):
    raw_values = ["", " A ", "a\r\nb", '"quoted', "back\\", "\U0001f600", "x" * 30_000]
    assert parse_accepted_values(spark, "request_uri", raw_values) == {
        raw: raw for raw in raw_values
    }


@pytest.mark.parametrize(("field", "bits"), [("status", 32), ("bytes_sent", 64)])
def test_integer_fields_validate_format_and_range(spark, field, bits):
    limit = 2 ** (bits - 1)
    magnitudes = {
        limit + step * 10**exponent
        for step in (-1, 0, 1)
        for exponent in range(len(str(limit)))
    }
    raw_values = [
        f"{prefix}{magnitude}"
        for magnitude in magnitudes | {0, 7}
        for prefix in ("", "+", "-", "000", "-000")
    ]
    assert parse_accepted_values(spark, field, raw_values + INVALID_INTEGERS) == {
        raw: int(raw) for raw in raw_values if -limit <= int(raw) < limit
    }


def test_double_fields_follow_java_syntax(spark):
    valid = {
        **{
            " 0.25 ": 0.25,
            ".5": 0.5,
            "5.": 5.0,
            "1.5e-2": 0.015,
            "1d": 1.0,
            "+2F": 2.0,
        },
        **{
            "0x1p3": 8.0,
            "Infinity": math.inf,
            "-Infinity": -math.inf,
            "1e999": math.inf,
        },
    }
    invalid = [
        "",
        " ",
        ".",
        "nan",
        "inf",
        "infinity",
        "1e",
        "0x10",
        "1,5",
        "1dd",
        "NaNd",
        " -",
    ]
    values = parse_accepted_values(spark, "duration", [*valid, *invalid, "NaN", "-NaN"])
    assert math.isnan(values.pop("NaN")) and math.isnan(values.pop("-NaN"))
    assert values == valid


def test_timestamp_must_be_finite_and_in_range(spark):
    raw_values = ["-301", "9999999999.9", "1e10", "-1e10", "NaN", "Infinity"]
    assert parse_accepted_values(spark, "msec", raw_values) == {
        "-301": -301.0,
        "9999999999.9": 9999999999.9,
    }


def test_trailing_empty_fields_are_ignored(spark):
    payloads = [
        make_log_line(),
        make_log_line() + "||",
        make_log_line(unknown=""),
        make_log_line() + "||x",
        "",
        "|||",
        None,
    ]
    messages_df = make_messages_df(spark, *payloads)
    assert collect_sorted_rows(get_valid_records(messages_df), "msg_offset") == [
        (0,),
        (1,),
    ]
    rejected_df = explain_rejects(get_rejected_messages(messages_df))
    assert collect_sorted_rows(
        rejected_df, "msg_offset", "reason", "field_count", "payload"
    ) == [
        (2, "too_few_fields", 38, payloads[2]),
        (3, "too_many_fields", 41, payloads[3]),
        (4, "too_few_fields", 0, ""),
        (5, "too_few_fields", 0, "|||"),
        (6, "null_payload", None, None),
    ]


def test_invalid_number_rejects_line_and_reports_first_bad_field(spark):
    payloads = [
        make_log_line(**{"request_time": "late", name: "x"}) for name in NUMERIC_NAMES
    ]
    rejected_df = explain_rejects(
        get_rejected_messages(make_messages_df(spark, *payloads))
    )
    assert collect_sorted_rows(
        rejected_df, "msg_offset", "reason", "bad_field", "bad_value"
    ) == [
        (offset, "bad_number", name, "x") for offset, name in enumerate(NUMERIC_NAMES)
    ]


def test_valid_records_include_derived_columns(spark):
    payload = make_log_line(
        request_uri="/a?b?c",
        upstream_addr="[::1]:80",
        is_hit="hIt",
        remote_addr="",
        segment_bytes_sent=LONG_MAX,
        request_length=5,
    )
    derived_columns = (
        "path",
        "upstream",
        "cache_hit",
        "client",
        "traffic",
        "record_date",
    )
    assert collect_sorted_rows(
        get_valid_records(make_messages_df(spark, payload)), *derived_columns
    ) == [("/a", "[::1]", True, None, LONG_MAX + 5, "2021-11-05")]


def test_deduplicates_only_identical_payloads(spark):
    records_df = get_valid_records(
        make_messages_df(spark, make_log_line(), make_log_line(), make_log_line() + "|")
    )
    assert deduplicate_lines(records_df, "sp_channel").count() == 2


def test_records_can_be_queried_with_sql(spark):
    register_records_view(
        make_messages_df(spark, make_log_line(status=404), "junk"), "some_records"
    )
    assert collect_sorted_rows(spark.sql("SELECT status FROM some_records")) == [(404,)]

"""Test bandwidth report decoding. The malformed reports are synthetic."""

import json
import math
from random import Random

import pyarrow.parquet as pq

from edgemeter.plans.quality.parsing import validate_reports
from edgemeter.streaming.device_bandwidth import bandwidth_event_publish
from tests.support.rows import (
    make_messages_df,
    make_bandwidth_report,
    collect_sorted_rows,
)


def decode_column(spark, column: str, payloads) -> list:
    reports_df = validate_reports(make_messages_df(spark, *payloads))
    return [value for _, value in collect_sorted_rows(reports_df, "msg_offset", column)]


def test_payload_must_be_single_valid_json_object(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            f"[{make_bandwidth_report()}]",
            make_bandwidth_report()[:-1],
        ),
        *(
            make_bandwidth_report() * 2,
            f"{make_bandwidth_report()},{make_bandwidth_report()}",
            make_bandwidth_report() + "]",
            make_bandwidth_report() + " x",
        ),
        *(
            "{'bandwidth': 1}",
            "{bandwidth: 1}",
            '{"bandwidth": 1,}',
            '{"bandwidth": NaN}',
        ),
        *(
            '{"bandwidth": 01}',
            '{"bandwidth": +1}',
            '{"bandwidth": 1, "uuid": "raw\ttab"}',
        ),
        *(
            '{"bandwidth": 1, "sp": 01}',
            '{"bandwidth": 1, "more": [1,]}',
            '{"sp": 1, 2: 3}',
        ),
        *('{"location": [3:, 0], "bandwidth": 1}', make_bandwidth_report() + "]}"),
    ]
    assert decode_column(spark, "verdict", payloads) == ["not_object"] * len(payloads)


def test_bandwidth_must_be_finite_number_or_numeric_string(spark):
    valid = {"2": 2.0, "-0.5": -0.5, "1E+2": 100.0, '"3.25"': 3.25, '"\\u0034"': 4.0}
    invalid = [
        "null",
        "true",
        "[1]",
        "{}",
        "1e999",
        '""',
        '" 1"',
        '"1d"',
        '"NaN"',
        '"01"',
        '".5"',
    ]
    payloads = [f' {{"bandwidth": {raw}}}\n' for raw in (*valid, *invalid)]
    payloads += ["{}", '{"Bandwidth": 1}', '{"inner": {"bandwidth": 1}}']
    num_invalid = len(payloads) - len(valid)
    assert (
        decode_column(spark, "bandwidth", payloads)
        == [*valid.values()] + [None] * num_invalid
    )
    assert (
        decode_column(spark, "verdict", payloads)
        == ["ok"] * len(valid) + ["bad_bandwidth"] * num_invalid
    )


def test_other_fields_decode_to_strings_preserving_number_format(spark):
    expected_by_input = {
        **{
            "[3, 4]": "[3,4]",
            '"[3, 4]"': "[3, 4]",
            "[ ]": "[]",
            "null": None,
            "true": "true",
        },
        **{
            "2": "2",
            "2.10": "2.10",
            "[1e2, -0]": "[1e2,-0]",
            '" \\u00e9\\"\\n"': ' é"\n',
        },
        '{"x": 1.50, "y": "a b"}': '{"x":1.50,"y":"a b"}',
    }
    payloads = [f'{{"location": {raw}, "bandwidth": 1}}' for raw in expected_by_input]
    assert decode_column(spark, "location", payloads) == list(
        expected_by_input.values()
    )


def test_accepts_very_long_numbers_and_field_names(spark):
    long_string = "n" * 60_000
    long_name_fields = {long_string: 1, "é" * 60_000: {long_string: 2}}
    payloads = [
        make_bandwidth_report(extra=10**1200),
        make_bandwidth_report(**long_name_fields),
        make_bandwidth_report(sp=long_string),
    ]
    assert decode_column(spark, "sp", payloads) == ["p", "p", long_string]


def test_strings_resembling_decoder_sentinels_are_preserved(spark):
    uuids = ["\ufdd0\ufdd112\ufdd0\ufdd1", '"<1<12>1>"']
    assert (
        decode_column(
            spark, "uuid", [make_bandwidth_report(uuid=uuid, sp=2.5) for uuid in uuids]
        )
        == uuids
    )


def test_duplicate_json_keys_use_last_value(spark):
    payloads = [
        '{"bandwidth": "x", "bandwidth": 2}',
        '{"bandwidth": 2, "bandwidth": null}',
    ]
    assert decode_column(spark, "bandwidth", payloads) == [2.0, None]


def test_decoder_matches_reference_json_parser_on_fuzzed_reports(spark):
    rng = Random(1)
    fields = [
        '"uuid":"d"',
        '"sp": "p"',
        '"bandwidth":-10.5',
        '"location": [30, 0]',
        '"sp":"q"',
    ]
    payloads = []
    for _ in range(3000):
        text = "{" + rng.choice([",", ", "]).join(rng.sample(fields, 4)) + "}"
        position = rng.randrange(len(text) + 1)
        mutation = rng.choice(["", "", *'{}[]:,"\\ \t\n\x000e.-é'])
        payloads.append(
            text[:position] + mutation + text[position + rng.randint(0, 1) :]
        )

    def parse_expected(payload: str) -> tuple:
        try:
            report = json.loads(payload)
        except ValueError:
            return "not_object", None, None, None
        if "bandwidth" not in report:
            return "bad_bandwidth", None, None, None
        return "ok", report.get("uuid"), report.get("sp"), report["bandwidth"]

    for row in validate_reports(make_messages_df(spark, *payloads)).collect():
        payload = payloads[row.msg_offset]
        assert (row.verdict, row.uuid, row.sp, row.bandwidth) == parse_expected(
            payload
        ), payload
        if row.verdict == "ok":
            assert json.loads(row.location or "null") == json.loads(payload).get(
                "location"
            )


def test_long_values_are_not_truncated(spark):
    uuid = 'é"' * 15_000
    assert decode_column(
        spark,
        "uuid",
        [make_bandwidth_report(uuid=uuid, sp=1.5, more=list(range(9000)))],
    ) == [uuid]

"""Test the repair of quarantined lines. The malformed lines in this module are synthetic."""

from random import Random
from edgemeter.plans.quality.salvage import quarantine_salvage, repair_lines
from edgemeter.sources.access_log import get_rejected_messages
from tests.support.rows import make_log_line, make_messages_df, collect_sorted_rows


def repair_payloads(spark, *payloads):
    return repair_lines(get_rejected_messages(make_messages_df(spark, *payloads)))


def test_each_repair_restores_original_line(spark):
    malformed_lines = (
        make_log_line(unknown=""),
        make_log_line()[:-19],
        make_log_line(remote_port="80a"),
        f"{make_log_line()}\r\n{make_log_line()}",
    )
    assert collect_sorted_rows(
        repair_payloads(spark, *malformed_lines),
        "msg_offset",
        "line_no",
        "repair",
        "payload",
    ) == [
        (0, 0, "padded", make_log_line()),
        (1, 0, "padded", make_log_line()),
        (2, 0, "number_blanked", make_log_line()),
        (3, 0, "parted", make_log_line()),
        (3, 1, "parted", make_log_line()),
    ]


def test_never_imputes_billing_fields(spark):
    shifted_fields = make_log_line(request_uri="/a|b")
    missing_middle_field = make_log_line(is_hit="HIT").replace("|200|", "|")
    truncated_segment_type = "|".join(make_log_line(segment_type=21).split("|")[:28])[
        :-1
    ]
    invalid_numbers = [
        make_log_line(segment_bytes_sent="1e3"),
        make_log_line(msec="NaN"),
        make_log_line(request_length=""),
    ]
    assert repair_payloads(
        spark, None, "", shifted_fields, missing_middle_field, truncated_segment_type
    ).isEmpty()
    assert repair_payloads(spark, *invalid_numbers).isEmpty()

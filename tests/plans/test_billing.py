"""Test billing jobs on small synthetic inputs against hand-computed results."""

from decimal import Decimal

from edgemeter.functions.clock import DAY
from tests.support.rows import MIDNIGHT, to_utc_datetime, make_log_line, make_messages

MEGABIT_BUCKET_BYTES = 37_500_000
NOVEMBER_START = MIDNIGHT - 4 * DAY


def make_tariff(
    tariff_id,
    channel,
    method,
    price,
    minimum=None,
    time_zone="UTC",
    start=NOVEMBER_START,
    end=None,
):
    amounts = (
        None if amount is None else Decimal(amount) for amount in (price, minimum)
    )
    return (
        tariff_id,
        channel,
        method,
        *amounts,
        time_zone,
        to_utc_datetime(start),
        end and to_utc_datetime(end),
    )


def test_assigns_first_matching_outcome_to_each_message(run_job):
    log = make_messages(
        None,
        make_log_line(request_method="HEAD", segment_type=0),
        make_log_line(request_method="PURGE", request_length=3),
        make_log_line(segment_type=0, request_length=3),
        make_log_line(request_method="head", request_length=3),
        make_log_line(segment_type=1, request_length=3),
    )
    assert [row[1:] for row in run_job("metering_reconciliation", access_log=log)] == [
        (None, "malformed", 1, 0, 0),
        ("news", "head", 1, 100, 0),
        ("news", "metered", 2, 200, 3),
        ("news", "purge", 1, 100, 3),
        ("news", "summary", 1, 100, 0),
    ]
    assert run_job("metered_line_items", "msg_offset", "traffic") == [
        (4, 103),
        (5, 100),
    ]


def test_line_with_trailing_pipe_is_not_a_duplicate(run_job):
    log = make_messages(
        make_log_line(), make_log_line(), make_log_line() + "|"
    ) + make_messages(make_log_line(), topic="other")
    assert run_job("resent_line_overbilling", access_log=log) == [
        ("news", "2021-11-05", 4, 2, 400, 200, 3)
    ]

"""Test the device bandwidth stream. The malformed reports are synthetic."""

import json

import pytest

from edgemeter.errors import MalformedBatchError
from edgemeter.streaming.device_bandwidth import (
    BANDWIDTH_TOPIC,
    QUARANTINE_TABLE,
    SUMS_TABLE,
    read_device_totals,
    start_bandwidth_sums,
)
from edgemeter.streaming.runner import UNTIL_DRAINED
from tests.support.faults import SimulatedCrash, CrashingStore
from tests.support.rows import (
    MIDNIGHT,
    MIDNIGHT_TEXT,
    make_messages,
    make_bandwidth_report,
    collect_sorted_rows,
)


@pytest.fixture
def run(inbox, checkpoint):
    def drain(store, **options):
        start_bandwidth_sums(
            inbox.broker, store, checkpoint, batch_interval=UNTIL_DRAINED, **options
        ).wait()

    return drain


def test_sums_are_written_as_json_lines_without_null_fields(
    spark, run, inbox, store, capsys
):
    reports = (
        make_bandwidth_report(sp=None),
        make_bandwidth_report(sp=None, bandwidth="2", location="[3,4]"),
        "junk",
    )
    inbox.deliver(make_messages(*reports, topic=BANDWIDTH_TOPIC, at=MIDNIGHT + 59.9))
    inbox.deliver(make_messages(make_bandwidth_report(), topic="device_trial"))
    run(store, echo_lines=5)

    ((json_line,),) = spark.read.text(store.read(SUMS_TABLE).inputFiles()).collect()
    assert json.loads(json_line) == {
        "batch_minute": MIDNIGHT_TEXT,
        "uuid": "d",
        "bandwidth": 3.5,
        "location": "[3,4]",
        "events": 2,
    }
    assert capsys.readouterr().out == f"{json_line}\n"
    assert collect_sorted_rows(store.read(QUARANTINE_TABLE), "verdict", "payload") == [
        ("not_object", "junk")
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_aggregated_exactly_once_after_crash(run, inbox, store, after_commit):
    inbox.deliver(
        make_messages(
            make_bandwidth_report(uuid=""),
            make_bandwidth_report(uuid=None),
            topic=BANDWIDTH_TOPIC,
        )
    )
    with pytest.raises(SimulatedCrash):
        run(CrashingStore(store, after_commit))
    inbox.deliver(
        make_messages(make_bandwidth_report(uuid=""), topic=BANDWIDTH_TOPIC, offset=2)
    )
    run(store)
    totals = collect_sorted_rows(
        read_device_totals(store), "uuid", "bandwidth", "events"
    )
    assert totals == [(None, 1.5, 1), ("", 3.0, 2)]


def test_strict_parsing_fails_malformed_batch(run, inbox, store):
    inbox.deliver(
        make_messages(
            make_bandwidth_report(),
            make_bandwidth_report(bandwidth=None),
            topic=BANDWIDTH_TOPIC,
        )
    )
    with pytest.raises(MalformedBatchError, match="bad_bandwidth"):
        run(store, strict=True)
    assert not store.snapshot().has_table(SUMS_TABLE)

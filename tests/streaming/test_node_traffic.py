"""Test the node traffic stream. Any malformed lines are synthetic."""

import logging
import os
import time
from dataclasses import replace

import pytest

from edgemeter.errors import OffsetOutOfRangeError
from edgemeter.schemas import OFFSET_LEDGER_SCHEMA
from tests.support.rows import make_df, make_log_line, make_messages

COMMITTED_OFFSETS = [("edge_access", 0, 10), ("edge_access", 1, 5)]


def make_messages_with_sizes(*sizes: int, **message_kwargs) -> list:
    return make_messages(
        *(make_log_line(segment_bytes_sent=size) for size in sizes), **message_kwargs
    )


def test_every_out_of_range_offset_is_reported(spark, inbox, caplog):
    inbox.deliver(
        [
            message
            for n in range(25)
            for message in make_messages_with_sizes(1, partition=n, offset=5)
        ]
    )
    ledger_df = make_df(
        spark, OFFSET_LEDGER_SCHEMA, [("edge_access", n, 0) for n in range(25)]
    )
    with pytest.raises(OffsetOutOfRangeError, match="25 positions"):
        inbox.broker.assign("edge_access", ledger_df)
    assert caplog.text.count("'earliest_offset': 5") == 25

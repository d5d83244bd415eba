"""Test the access log archive stream. The malformed lines are synthetic."""

from edgemeter.sources.access_log import get_typed_records
from edgemeter.streaming.archive import (
    read_archive,
    read_archive_quarantine,
    start_archive,
)
from edgemeter.streaming.runner import UNTIL_DRAINED
from tests.support.rows import make_log_line, make_messages, collect_sorted_rows


def test_every_message_is_archived_or_quarantined_once(
    spark, inbox, checkpoint, tmp_path
):
    archive_path = str(tmp_path / "archive")
    batches = (
        make_messages(
            make_log_line(), make_log_line(msec="-", request_method="HEAD"), None
        ),
        make_messages(make_log_line(), "junk", offset=3),
        [],
    )
    for batch in batches:
        inbox.deliver(batch)
        query = start_archive(
            inbox.broker, archive_path, checkpoint, batch_interval=UNTIL_DRAINED
        )
        query.awaitTermination()

    archived_df = read_archive(spark, archive_path)
    assert collect_sorted_rows(archived_df.drop("record_date")) == collect_sorted_rows(
        get_typed_records(inbox.broker.retained())
    )
    assert collect_sorted_rows(archived_df, "msg_offset", "record_date") == [
        (0, "2021-11-05"),
        (1, "1970-01-01"),
        (3, "2021-11-05"),
    ]
    quarantined_df = read_archive_quarantine(spark, archive_path)
    assert collect_sorted_rows(quarantined_df, "msg_offset", "payload") == [
        (2, None),
        (4, "junk"),
    ]

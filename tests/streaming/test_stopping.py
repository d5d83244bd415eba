import signal
import threading
import time

import pytest
from edgemeter.streaming.runner import UNTIL_DRAINED, StreamJob
from edgemeter.streaming.service import supervise
from tests.support.faults import SimulatedCrash
from tests.support.rows import make_messages

TRIGGER_INTERVAL = "100 milliseconds"


def test_stop_waits_for_running_batch_to_commit(inbox, checkpoint):
    batch_started, counts = threading.Event(), []

    def process_slowly(batch_df, _):
        batch_started.set()
        time.sleep(1)
        counts.append(batch_df.count())

    inbox.deliver(make_messages("a", "b"))
    job = StreamJob(
        inbox.broker.subscribe(), process_slowly, checkpoint, TRIGGER_INTERVAL
    )
    assert batch_started.wait(60)
    inbox.deliver(make_messages("c", offset=2))
    job.stop()
    assert counts == [2]

    StreamJob(
        inbox.broker.subscribe(), process_slowly, checkpoint, UNTIL_DRAINED
    ).wait()
    assert counts == [2, 1]


def test_sigterm_stops_streams(inbox, checkpoint):
    job = StreamJob(
        inbox.broker.subscribe(), lambda *_: None, checkpoint, TRIGGER_INTERVAL
    )
    original_handler = signal.getsignal(signal.SIGTERM)
    supervise([job], should_stop=lambda: signal.raise_signal(signal.SIGTERM))
    assert not job.query.isActive
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_stream_failure_stops_other_streams_and_propagates(inbox, checkpoint):
    def fail(*_):
        raise SimulatedCrash

    inbox.deliver(make_messages("a"))
    healthy_job = StreamJob(
        inbox.broker.subscribe(),
        lambda *_: None,
        f"{checkpoint}/healthy",
        TRIGGER_INTERVAL,
    )
    failing_job = StreamJob(
        inbox.broker.subscribe(), fail, f"{checkpoint}/failing", TRIGGER_INTERVAL
    )
    with pytest.raises(SimulatedCrash):
        supervise([healthy_job, failing_job])
    assert not healthy_job.query.isActive

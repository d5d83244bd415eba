"""Run the metering and bandwidth streams concurrently until shutdown is requested."""

import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from edgemeter.sinks.table_store import TableStore
from edgemeter.sinks.traffic_target import TrafficTarget
from edgemeter.sources.brokers import Broker
from edgemeter.streaming.device_bandwidth import BANDWIDTH_TOPIC, start_bandwidth_sums
from edgemeter.streaming.node_traffic import ACCESS_TOPIC, start_metering
from edgemeter.streaming.runner import StreamJob

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class MeteringService:
    """Runs both streams, storing checkpoints, quarantine and bandwidth sums under ``root``."""

    spark: SparkSession
    log_broker: Broker
    feed_broker: Broker
    target: TrafficTarget
    root: str
    log_topic: str = ACCESS_TOPIC
    feed_topic: str = BANDWIDTH_TOPIC
    log_interval: str = "10 seconds"
    feed_interval: str = "60 seconds"
    strict: bool = False
    skip_lost: bool = False
    zone: str = "UTC"

    @property
    def bandwidth(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/bandwidth")

    @property
    def log_quarantine(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/log_quarantine")

    @contextmanager
    def running(self) -> Iterator[list[StreamJob]]:
        """Run both streams on processing-time triggers; on exit, each finishes its current batch."""
        with ExitStack() as stack:
            metering_job = start_metering(
                self.log_broker,
                self.target,
                self.log_quarantine,
                f"{self.root}/checkpoints/metering",
                topic=self.log_topic,
                batch_interval=self.log_interval,
                strict=self.strict,
                skip_lost=self.skip_lost,
                zone=self.zone,
            )
            stack.callback(metering_job.stop)
            bandwidth_job = start_bandwidth_sums(
                self.feed_broker,
                self.bandwidth,
                f"{self.root}/checkpoints/bandwidth",
                topic=self.feed_topic,
                batch_interval=self.feed_interval,
                strict=self.strict,
            )
            stack.callback(bandwidth_job.stop)
            yield [metering_job, bandwidth_job]


def supervise(
    jobs: Sequence[StreamJob], should_stop: Callable[[], bool] = lambda: False
) -> None:
    """Wait for SIGTERM, SIGINT, ``should_stop`` or any job to end, then stop all jobs gracefully.

    Must be called from the main thread, which is the only one that receives signals.
    """
    shutdown_event = threading.Event()
    with ExitStack() as stack:
        for signum in (signal.SIGTERM, signal.SIGINT):
            previous_handler = signal.signal(signum, lambda *_: shutdown_event.set())
            stack.callback(signal.signal, signum, previous_handler)
        for job in jobs:
            stack.callback(job.stop)
        while all(job.query.isActive for job in jobs) and not should_stop():
            if shutdown_event.wait(_POLL_SECONDS):
                break

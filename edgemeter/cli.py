"""Command-line interface. Arguments can be read from a file: ``edgemeter meter @metering.args``."""

import argparse
import inspect
import logging
import shlex
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from edgemeter.catalog import JOBS, LIVE_TABLES
from edgemeter.errors import MeteringError
from edgemeter.operators.ledger import positions
from edgemeter.plans.billing.invoices import issue_invoices
from edgemeter.plans.delivery.customer_logs import deliver_logs
from edgemeter.plans.metering.backfill import backfill, backfill_files
from edgemeter.plans.metering.upkeep import compact_table
from edgemeter.schemas import (
    DEVICE_READINGS_SCHEMA,
    MESSAGE_SCHEMA,
    OFFSET_LEDGER_SCHEMA,
)
from edgemeter.sinks.database import Database, DatabaseTarget
from edgemeter.sinks.files import Files
from edgemeter.sinks.reports import save_report
from edgemeter.sinks.table_store import TableStore
from edgemeter.sinks.traffic_target import (
    LEDGER_TABLE,
    TRAFFIC_TABLE,
    FileTarget,
    TrafficTarget,
)
from edgemeter.sources.brokers import Broker, open_broker
from edgemeter.sources.log_files import read_log_files
from edgemeter.sources.tables import read_table
from edgemeter.streaming.archive import start_archive
from edgemeter.streaming.device_bandwidth import (
    BANDWIDTH_TOPIC,
    publish_readings,
    start_bandwidth_sums,
)
from edgemeter.streaming.node_traffic import ACCESS_TOPIC, start_metering
from edgemeter.streaming.recovery import reset_out_of_range_offsets
from edgemeter.streaming.runner import UNTIL_DRAINED
from edgemeter.streaming.service import MeteringService, supervise

Parser = argparse.ArgumentParser
Options = argparse.Namespace

_BROKER_HELP = "kafka://host:port[/topic pattern], or a folder of Parquet messages"


def _init_ledger(spark: SparkSession, options: Options) -> None:
    """Create the traffic table and initialize the ledger with the starting offsets."""
    _open_target(spark, options).create(_read_positions(spark, options))


def _seek(spark: SparkSession, options: Options) -> None:
    """Upsert offsets in the ledger of a file-based target."""
    target = FileTarget(
        TableStore(spark, options.store), ledger_table=options.ledger_table
    )
    target.seek(_read_positions(spark, options))


def _reset_lost_offsets(spark: SparkSession, options: Options) -> None:
    """Reset a topic's out-of-range offsets to the nearest retained offset and record the resets."""
    broker = _open_broker(spark, options, options.source)
    audit_store = TableStore(spark, options.quarantine)
    reset_count = reset_out_of_range_offsets(
        broker, _open_target(spark, options), audit_store, options.topic
    )
    print(f"Moved {reset_count} positions.")


def _meter(spark: SparkSession, options: Options) -> None:
    """Aggregate the access-log stream into five-minute traffic buckets, exactly once."""
    job = start_metering(
        _open_broker(spark, options, options.source),
        _open_target(spark, options),
        TableStore(spark, options.quarantine),
        options.checkpoint,
        topic=options.topic,
        batch_interval=options.batch_interval,
        strict=options.strict,
        skip_lost=options.skip_lost,
        zone=options.zone,
    )
    supervise([job], _make_stop_check(spark, options))


def _bandwidth(spark: SparkSession, options: Options) -> None:
    """Sum device-reported bandwidth and write the totals as JSON lines."""
    job = start_bandwidth_sums(
        _open_broker(spark, options, options.source),
        TableStore(spark, options.output),
        options.checkpoint,
        topic=options.topic,
        batch_interval=options.batch_interval,
        strict=options.strict,
        echo_lines=options.echo,
    )
    supervise([job], _make_stop_check(spark, options))


def _serve(spark: SparkSession, options: Options) -> None:
    """Run the metering and bandwidth streams in one application."""
    service = MeteringService(
        spark,
        _open_broker(spark, options, options.log_source),
        _open_broker(spark, options, options.feed_source),
        _open_target(spark, options),
        options.root,
        log_topic=options.log_topic,
        feed_topic=options.feed_topic,
        strict=options.strict,
        skip_lost=options.skip_lost,
        zone=options.zone,
    )
    with service.running() as jobs:
        supervise(jobs, _make_stop_check(spark, options))


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish typed device readings as JSON messages."""
    readings = spark.read.schema(DEVICE_READINGS_SCHEMA).parquet(options.input)
    publish_readings(
        readings, _open_broker(spark, options, options.destination), options.topic
    )


def _archive(spark: SparkSession, options: Options) -> None:
    """Archive the access-log stream as typed records, partitioned by day."""
    broker = _open_broker(spark, options, options.source)
    query = start_archive(
        broker,
        options.output,
        options.checkpoint,
        batch_interval=options.batch_interval,
    )
    should_stop = _make_stop_check(spark, options)
    while not query.awaitTermination(timeout=1):
        if should_stop():
            query.stop()


def _update_live_table(spark: SparkSession, options: Options) -> None:
    """Run the streaming job that updates a live table."""
    live_job = LIVE_TABLES[options.name]
    if len(options.source) != len(live_job.inputs):
        raise MeteringError(
            f"{options.name} needs a --source for each of {live_job.inputs}."
        )
    brokers = [_open_broker(spark, options, address) for address in options.source]
    store = TableStore(spark, options.output)
    job = live_job.start(
        *brokers, store, options.checkpoint, batch_interval=options.batch_interval
    )
    supervise([job], _make_stop_check(spark, options))


def _backfill(spark: SparkSession, options: Options) -> None:
    """Recompute full days of five-minute traffic in one run."""
    store = TableStore(spark, options.output)
    if options.text_files:
        backfill_files(read_log_files(spark, options.input), store, options.zone)
    else:
        backfill(
            spark.read.schema(MESSAGE_SCHEMA).parquet(options.input),
            store,
            options.zone,
        )


def _deliver_logs(spark: SparkSession, options: Options) -> None:
    """Write each customer's daily log files and their manifest."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(options.input)
    deliver_logs(messages, TableStore(spark, options.output), options.delivery)


def _invoice(spark: SparkSession, options: Options) -> None:
    """Write monthly invoices, along with invalid tariffs and traffic with no matching tariff."""
    traffic = read_table(spark, options.data, "traffic_store")
    tariffs = read_table(spark, options.data, "channel_tariffs")
    issue_invoices(traffic, tariffs, TableStore(spark, options.output))


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact appended traffic into one row per channel, node and bucket."""
    compact_table(TableStore(spark, options.store), options.table, options.day)


def _repack(spark: SparkSession, options: Options) -> None:
    """Merge the small files that a stream has appended to any table."""
    TableStore(spark, options.store).repack(options.table, options.partition)


def _read(spark: SparkSession, options: Options) -> None:
    """Show or export a table written by a stream or a backfill."""
    store = TableStore(spark, options.store)
    live_job = LIVE_TABLES.get(options.table)
    _output_report(
        live_job.read(store) if live_job else store.read(options.table), options
    )


def _list_unused(spark: SparkSession, options: Options) -> None:
    """List the directories in a store that are no longer referenced by any table."""
    for folder in TableStore(spark, options.store).unused_folders():
        print(folder)


def _report(spark: SparkSession, options: Options) -> None:
    """Run a report on a directory of tables."""
    _output_report(JOBS[options.name](spark, options.data), options)


def _open_broker(spark: SparkSession, options: Options, address: str) -> Broker:
    return open_broker(spark, address, options.batch_limit, dict(options.kafka_option))


def _open_target(spark: SparkSession, options: Options) -> TrafficTarget:
    tables = (options.traffic_table, options.ledger_table)
    if options.target.startswith("jdbc:"):
        return DatabaseTarget(
            Database(spark, options.target, dict(options.jdbc_option)), *tables
        )
    return FileTarget(TableStore(spark, options.target), *tables)


def _read_positions(spark: SparkSession, options: Options) -> DataFrame:
    reader = spark.read.schema(OFFSET_LEDGER_SCHEMA).options(
        header=True, mode="FAILFAST"
    )
    return positions(reader.load(options.positions, options.format))


def _make_stop_check(spark: SparkSession, options: Options) -> Callable[[], bool]:
    """Return a callable that checks whether the stop file exists.

    A file is used because signals rarely reach this process on a cluster.
    """
    path = options.stop_file
    return lambda: bool(path) and Files(spark, path).exists(path)


def _output_report(df: DataFrame, options: Options) -> None:
    if options.output:
        save_report(df, options.output)
    else:
        df.show(truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _add_key_value_option(parser: Parser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_runtime_options(parser: Parser) -> None:
    parser.add_argument(
        "--batch-limit", type=int, help="most messages (or files) in one batch"
    )
    parser.add_argument("--stop-file", help="stop gently as soon as this file exists")
    _add_key_value_option(
        parser, "--kafka-option", "a Kafka client setting; may be repeated"
    )


def _add_stream_options(parser: Parser, interval: str) -> None:
    _add_runtime_options(parser)
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--batch-interval", default=interval, help="default: %(default)s"
    )
    trigger_group.add_argument(
        "--drain",
        dest="batch_interval",
        action="store_const",
        const=UNTIL_DRAINED,
        default=interval,
        help="work off what the source holds now, then stop",
    )


def _add_target_options(parser: Parser) -> None:
    parser.add_argument("--target", required=True, help="a folder, or a jdbc: URL")
    parser.add_argument("--traffic-table", default=TRAFFIC_TABLE)
    parser.add_argument("--ledger-table", default=LEDGER_TABLE)
    _add_key_value_option(
        parser, "--jdbc-option", "a connection setting such as user; may be repeated"
    )


def _add_positions_options(parser: Parser) -> None:
    parser.add_argument(
        "--positions", required=True, help="topic, partition_num, from_offset"
    )
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")


def _add_zone_option(parser: Parser) -> None:
    parser.add_argument("--zone", default="UTC", help="time zone of record_time")


def _add_strict_option(parser: Parser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail rather than quarantine"
    )


def _add_skip_lost_option(parser: Parser) -> None:
    parser.add_argument(
        "--skip-lost", action="store_true", help="only warn of lost positions"
    )


def _add_metering_commands(add_command: Callable[..., Parser]) -> None:
    command = add_command("init-ledger", _init_ledger)
    _add_positions_options(command)
    _add_target_options(command)

    command = add_command("seek", _seek)
    _add_positions_options(command)
    command.add_argument("--store", required=True)
    command.add_argument("--ledger-table", default=LEDGER_TABLE)

    command = add_command("reset-lost", _reset_lost_offsets)
    command.add_argument("--source", required=True, help=_BROKER_HELP)
    command.add_argument("--topic", default=ACCESS_TOPIC)
    command.add_argument(
        "--quarantine", required=True, help="folder that records the moves"
    )
    _add_target_options(command)
    _add_key_value_option(
        command, "--kafka-option", "a Kafka client setting; may be repeated"
    )
    command.set_defaults(batch_limit=None)

    command = add_command("meter", _meter)
    command.add_argument("--source", required=True, help=_BROKER_HELP)
    command.add_argument("--topic", default=ACCESS_TOPIC)
    command.add_argument(
        "--quarantine", required=True, help="folder for rejects and the journal"
    )
    _add_target_options(command)
    _add_stream_options(command, "10 seconds")
    _add_strict_option(command)
    _add_skip_lost_option(command)
    _add_zone_option(command)

    command = add_command("serve", _serve)
    command.add_argument("--log-source", required=True, help=_BROKER_HELP)
    command.add_argument("--log-topic", default=ACCESS_TOPIC)
    command.add_argument("--feed-source", required=True, help=_BROKER_HELP)
    command.add_argument("--feed-topic", default=BANDWIDTH_TOPIC)
    command.add_argument(
        "--root", required=True, help="folder for checkpoints, sums and rejects"
    )
    _add_target_options(command)
    _add_runtime_options(command)
    _add_strict_option(command)
    _add_skip_lost_option(command)
    _add_zone_option(command)


def _add_stream_commands(add_command: Callable[..., Parser]) -> None:
    command = add_command("bandwidth", _bandwidth)
    command.add_argument("--source", required=True, help=_BROKER_HELP)
    command.add_argument("--topic", default=BANDWIDTH_TOPIC)
    command.add_argument("--output", required=True)
    command.add_argument(
        "--echo", type=int, default=0, help="print this many sums of each batch"
    )
    _add_stream_options(command, "60 seconds")
    _add_strict_option(command)

    command = add_command("publish", _publish)
    command.add_argument("--input", required=True, help="Parquet device readings")
    command.add_argument("--destination", required=True, help=_BROKER_HELP)
    command.add_argument("--topic", default=BANDWIDTH_TOPIC)
    _add_key_value_option(
        command, "--kafka-option", "a Kafka client setting; may be repeated"
    )
    command.set_defaults(batch_limit=None)

    command = add_command("archive", _archive)
    command.add_argument("--source", required=True, help=_BROKER_HELP)
    command.add_argument("--output", required=True)
    _add_stream_options(command, "5 minutes")

    command = add_command("follow", _update_live_table)
    command.add_argument("name", choices=LIVE_TABLES)
    command.add_argument("--source", required=True, action="append", help=_BROKER_HELP)
    command.add_argument("--output", required=True)
    _add_stream_options(command, "1 minute")


def _add_batch_commands(add_command: Callable[..., Parser]) -> None:
    export_help = (
        "a new folder for the result as Parquet; without it, the first rows are shown"
    )

    command = add_command("backfill", _backfill)
    command.add_argument("--input", required=True, help="Parquet messages")
    command.add_argument(
        "--text-files", action="store_true", help="the input is raw log files"
    )
    command.add_argument("--output", required=True)
    _add_zone_option(command)

    command = add_command("deliver-logs", _deliver_logs)
    command.add_argument(
        "delivery", help="a name for these messages; a repeated name is skipped"
    )
    command.add_argument("--input", required=True, help="Parquet messages")
    command.add_argument("--output", required=True)

    command = add_command("invoice", _invoice)
    command.add_argument(
        "--data", required=True, help="folder with a <table>.parquet per table"
    )
    command.add_argument("--output", required=True)

    command = add_command("compact", _compact)
    command.add_argument("--store", required=True)
    command.add_argument("--table", default=TRAFFIC_TABLE)
    command.add_argument(
        "--day", action="append", help="may be repeated; default: all days"
    )

    command = add_command("repack", _repack)
    command.add_argument("table")
    command.add_argument("--store", required=True)
    command.add_argument(
        "--partition", action="append", help="may be repeated; default: all"
    )

    command = add_command("read", _read)
    command.add_argument("table")
    command.add_argument("--store", required=True)
    command.add_argument("--output", help=export_help)

    command = add_command("unused", _list_unused)
    command.add_argument("--store", required=True)

    command = add_command("report", _report)
    command.add_argument("name", choices=JOBS, metavar="name")
    command.add_argument(
        "--data", required=True, help="folder with a <table>.parquet per table"
    )
    command.add_argument("--output", help=export_help)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "reports:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(JOBS[name]).splitlines()[0]}"
        for name in sorted(JOBS)
    )


def build_parser() -> Parser:
    """Build the argument parser. Each subcommand stores its handler in ``options.run``."""
    parser = Parser(prog="edgemeter", description=__doc__, fromfile_prefix_chars="@")
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], None]
    ) -> Parser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, command=name)
        return command

    _add_metering_commands(add_command)
    _add_stream_commands(add_command)
    _add_batch_commands(add_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command on the configured Spark cluster and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("edgemeter").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"edgemeter {options.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        options.run(spark, options)
    except MeteringError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0

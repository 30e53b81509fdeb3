"""Flag risky card payments: run the consumer, maintain its tables, or run a built-in query."""

from __future__ import annotations

import inspect
import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.config import RuleConfig, parse_duration
from paysieve.functions.times import dates_between
from paysieve.maintenance.erasure import get_deleted_users, erase_users
from paysieve.maintenance.outputs import (
    DEAD_LETTERS,
    OUTPUT_NAMES,
    TRANSACTIONS,
    backfill,
    repair_late_windows,
)
from paysieve.maintenance.transactions import compact, merge_verdicts, rescore_dates
from paysieve.plans import (
    consumer,
    detection,
    ingest,
    learning,
    networks,
    profiles,
    reporting,
    streams,
    tables,
    tuning,
)
from paysieve.schemas import EVENT, FRAUD_REPORT, PROFILE_CHANGE
from paysieve.session import build_session
from paysieve.sources.files import to_stream_glob
from paysieve.sources.tables import TABLE_FORMATS, ParquetTable
from paysieve.sources.topics import ArchiveTopic
from paysieve.streaming.consumer import Consumer, ConsumerConfig
from paysieve.streaming.monitor import ConsumerMonitor
from paysieve.streaming.runner import StreamRun
from paysieve.streaming.sender import MAX_RETRIES, send_events, start_publishing

logger = logging.getLogger("paysieve")

_QUERY_MODULES = (
    consumer,
    detection,
    ingest,
    profiles,
    streams,
    tables,
    reporting,
    tuning,
    networks,
    learning,
)
_QUERY_OPTIONS = ("work_dir", "lateness", "salts", "buckets")
_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in :mod:`paysieve.plans`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job failures propagate as exceptions."""
    arguments = _build_parser().parse_args(argv)
    file_handlers = (
        [logging.FileHandler(arguments.log_file)] if arguments.log_file else []
    )
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s",
        handlers=[logging.StreamHandler(), *file_handlers],
    )
    logger.setLevel(arguments.log_level)
    arguments.command(arguments)


def _consume(arguments: Namespace) -> None:
    """Consume the topic and write flagged transactions, alerts and dead letters."""
    job = Consumer(*_open(arguments))
    query = job.start(monitored=bool(arguments.status_every))
    monitor, last_reported_at = ConsumerMonitor(job, query), datetime.now(timezone.utc)

    def report_status_if_due() -> None:
        nonlocal last_reported_at
        monitor.poll()
        if (
            arguments.status_every
            and datetime.now(timezone.utc) - last_reported_at >= arguments.status_every
        ):
            last_reported_at = datetime.now(timezone.utc)
            for (status_json,) in (
                monitor.status().select(F.to_json(F.struct("*"))).collect()
            ):
                logger.info("status: %s", status_json)

    _await_termination(query, report_status_if_due)


def _send(arguments: Namespace) -> None:
    """Publish stored events to the consumer's source topic."""
    spark, config = _open(arguments)
    quarantine = arguments.quarantine and TABLE_FORMATS[config.outputs.table_format](
        spark, arguments.quarantine
    )
    if not arguments.checkpoint:
        send_events(
            config.source,
            spark.read.schema(EVENT).parquet(arguments.events),
            quarantine,
            arguments.retries,
        )
        return
    events_df = spark.readStream.schema(EVENT).parquet(to_stream_glob(arguments.events))
    run_config = StreamRun(arguments.checkpoint, config.run.trigger)
    _await_termination(
        start_publishing(
            config.source, events_df, run_config, quarantine, arguments.retries
        )
    )


def _backfill(arguments: Namespace) -> None:
    """Rebuild all four outputs for the period covered by a message archive."""
    spark, config = _open(arguments)
    backfill(config.outputs, ArchiveTopic(arguments.archive).read(spark))


def _rescore(arguments: Namespace) -> None:
    """Recompute flags for a date range using the configured rules."""
    spark, config = _open(arguments)
    table = config.outputs.table(spark, TRANSACTIONS)
    rescore_dates(
        table,
        arguments.first,
        arguments.last,
        config.outputs.rules,
        arguments.rule_version,
    )


def _repair(arguments: Namespace) -> None:
    """Correct velocity alerts for past dates to include late rows that the stream missed."""
    spark, config = _open(arguments)
    repair_late_windows(
        spark, config.outputs, dates_between(arguments.first, arguments.last)
    )


def _relabel(arguments: Namespace) -> None:
    """Update stored transaction labels with fraud report verdicts."""
    spark, config = _open(arguments)
    reports_df = spark.read.schema(FRAUD_REPORT).parquet(arguments.reports)
    merge_verdicts(config.outputs.table(spark, TRANSACTIONS), reports_df)


def _erase(arguments: Namespace) -> None:
    """Delete the transactions and alerts of users whose profile was deleted."""
    spark, config = _open(arguments)
    deleted_users_df = get_deleted_users(
        spark.read.schema(PROFILE_CHANGE).parquet(arguments.changes)
    )
    for name in sorted(config.outputs.paths.keys() - {DEAD_LETTERS}):
        erased_count = (
            erase_users(config.outputs.table(spark, name), deleted_users_df)
            .agg(F.sum("erased_count"))
            .first()[0]
        )
        logger.info("erased %d rows from %s", erased_count or 0, name)


def _compact(arguments: Namespace) -> None:
    """Compact small files in the Parquet outputs and list directories left by interrupted jobs."""
    spark, config = _open(arguments)
    for name in config.outputs.paths:
        table = config.outputs.table(spark, name)
        if not isinstance(table, ParquetTable):
            raise SystemExit("Delta tables are compacted with Delta's own OPTIMIZE")
        compact(table)
        for orphaned_dir in table.leftovers():
            print(orphaned_dir)


def _export(arguments: Namespace) -> None:
    """Export a snapshot of an output table to a new, plain Parquet directory for other tools."""
    spark, config = _open(arguments)
    table = config.outputs.table(spark, arguments.name)
    table.read().write.parquet(arguments.output, partitionBy=table.partition_by)


def _query(arguments: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    query = get_builtin_queries()[arguments.name]
    settings = _settings(arguments)
    provided_options = (
        {"rules": RuleConfig.from_mapping(settings["rules"])}
        if settings.get("rules")
        else {}
    )
    provided_options |= {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    query_kwargs = {
        name: value
        for name, value in provided_options.items()
        if name in inspect.signature(query).parameters
    }
    result_df = query(
        build_session(settings.get("spark")), arguments.data_dir, **query_kwargs
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _queries(arguments: Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name:<33}{_get_docstring_summary(query)}")


def _await_termination(
    query: StreamingQuery, on_poll: Callable[[], None] = lambda: None
) -> None:
    """Block until the streaming query ends or fails, stopping it gracefully on SIGINT or SIGTERM."""
    received_signals = []
    previous_handlers = {
        signum: signal.signal(signum, lambda signum, _: received_signals.append(signum))
        for signum in _STOP_SIGNALS
    }
    try:
        while not received_signals and not query.awaitTermination(1):
            try:
                on_poll()
            except Exception:
                logger.exception("could not report on the stream, which goes on")
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
        query.stop()


def _settings(arguments: Namespace) -> dict[str, Any]:
    return (
        yaml.safe_load(Path(arguments.config).read_text(encoding="utf-8"))
        if arguments.config
        else {}
    )


def _open(arguments: Namespace) -> tuple[SparkSession, ConsumerConfig]:
    """Return the Spark session and config, validating the config before the expensive session startup."""
    settings = _settings(arguments)
    spark_conf = settings.pop("spark", None) or {}
    config = ConsumerConfig.from_mapping(settings)
    return (
        build_session(
            {
                **TABLE_FORMATS[config.outputs.table_format].session_settings,
                **spark_conf,
            }
        ),
        config,
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="paysieve", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument("--log-file", help="also append the log to this file")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], needs_config: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(command=handler)
        if needs_config:
            subparser.add_argument("config", help="the consumer's YAML file")
        return subparser

    def add_date_range_args(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "first", type=date.fromisoformat, help="first UTC date, as YYYY-MM-DD"
        )
        subparser.add_argument(
            "last", type=date.fromisoformat, help="last UTC date, included"
        )
        return subparser

    consume = add_command("consume", _consume)
    consume.add_argument(
        "--status-every",
        type=parse_duration,
        help="log lag, state and latency, e.g. '10 minutes'",
    )
    send = add_command("send", _send)
    send.add_argument("events", help="Parquet file or folder of events")
    send.add_argument(
        "--checkpoint",
        help="follow the folder on the configured trigger, keeping progress here",
    )
    send.add_argument(
        "--quarantine",
        help="table for the events that are invalid or that the topic does not take",
    )
    send.add_argument(
        "--retries",
        type=int,
        default=MAX_RETRIES,
        help="how often a failed send is tried again",
    )
    add_command("backfill", _backfill).add_argument(
        "archive", help="Parquet file or folder of raw messages"
    )
    rescore = add_date_range_args(add_command("rescore", _rescore))
    rescore.add_argument(
        "--rule-version", type=int, required=True, help="noted on every rescored row"
    )
    add_date_range_args(add_command("repair", _repair))
    add_command("relabel", _relabel).add_argument(
        "reports", help="Parquet file or folder of fraud reports"
    )
    add_command("erase", _erase).add_argument(
        "changes", help="Parquet file or folder of profile changes"
    )
    add_command("compact", _compact)
    export = add_command("export", _export)
    export.add_argument("name", choices=OUTPUT_NAMES)
    export.add_argument("output", help="folder to create")
    query = add_command("query", _query, needs_config=False)
    query.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="name",
        help="see the command 'queries'",
    )
    query.add_argument(
        "data_dir", help="folder with one <table>.parquet for each input table"
    )
    query.add_argument(
        "--config", help="YAML file; its sections 'rules' and 'spark' apply"
    )
    query.add_argument(
        "--work-dir",
        help="where the query keeps its tables and checkpoint between runs",
    )
    query.add_argument(
        "--lateness",
        type=parse_duration,
        help="how long a stream join waits for late rows",
    )
    query.add_argument(
        "--salts", type=int, help="over how many tasks a stream join spreads one key"
    )
    query.add_argument(
        "--buckets", type=int, help="into how many folders a keyed table is split"
    )
    query.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of a preview",
    )
    add_command("queries", _queries, needs_config=False)
    return parser

"""Tests for the consumer across batches, restarts and failures. The malformed payloads are synthetic."""

import json
from dataclasses import replace
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paysieve.maintenance.outputs import (
    DEAD_LETTERS,
    OUTPUT_NAMES,
    TRANSACTIONS,
    UNIFIED_ALERTS,
    VELOCITY_ALERTS,
    Outputs,
    backfill,
)
from paysieve.operators.audit import profile_payload_fields
from paysieve.plans.consumer import publish_consume_round_trip
from paysieve.schemas import MESSAGE
from paysieve.session import scoped_conf
from paysieve.sources import topics
from paysieve.sources.datasets import EVENTS
from paysieve.sources.topics import EARLIEST, LATEST, ArchiveTopic
from paysieve.streaming.consumer import Consumer, ConsumerConfig
from paysieve.streaming.monitor import ConsumerMonitor, get_consumer_lag
from paysieve.streaming.runner import StreamRun, running
from tests.support import (
    timestamp_at,
    collect_sorted_column,
    add_parquet_file,
    make_event,
    make_messages,
    payload,
    collect_sorted_rows,
)


class Deployment:
    """Test harness with a topic, checkpoint and outputs that persist across consumer restarts."""

    def __init__(
        self, spark, root, names=OUTPUT_NAMES, start_position=EARLIEST, **settings
    ):
        self.spark, self.next_offset = spark, 0
        topic = ArchiveTopic(f"{root}/topic")
        run_config = StreamRun(f"{root}/checkpoint")
        self.config = ConsumerConfig(
            topic,
            Outputs.under(str(root), names),
            run_config,
            start_position,
            **settings,
        )

    def deliver(self, *payloads):
        add_parquet_file(
            self.config.source.path, make_messages(payloads, self.next_offset), MESSAGE
        )
        self.next_offset += len(payloads)

    def consume(self):
        Consumer(self.spark, self.config).run()

    def read(self, name):
        return self.config.outputs.table(self.spark, name).read()

    def row_counts(self):
        return {name: self.read(name).count() for name in self.config.outputs.paths}


def test_open_windows_survive_restart_and_closed_windows_ignore_late_rows(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path)
    job.deliver(
        *[payload()] * 6,
        *[payload(event_time=timestamp_at(21))] * 3,
        payload(event_time=timestamp_at(33)),
        "garbage",
    )
    job.consume()
    assert collect_sorted_rows(
        job.read(VELOCITY_ALERTS), "window_start", "transaction_count"
    ) == [(timestamp_at(0), 6)]

    late_payloads = [
        payload(user_id="bob", country="RU", event_time=timestamp_at(6))
    ] * 7
    job.deliver(
        *late_payloads,
        *[payload(event_time=timestamp_at(21))] * 4,
        payload(event_time=timestamp_at(35)),
    )
    job.consume()
    job.consume()
    assert collect_sorted_rows(
        job.read(VELOCITY_ALERTS), "window_start", "transaction_count"
    ) == [(timestamp_at(0), 6), (timestamp_at(20), 7)]
    assert (
        collect_sorted_column(job.read(UNIFIED_ALERTS), "rule_name")
        == ["geo_anomaly"] * 7 + ["velocity_fraud"] * 2
    )
    assert job.row_counts() == {
        TRANSACTIONS: 22,
        VELOCITY_ALERTS: 2,
        UNIFIED_ALERTS: 9,
        DEAD_LETTERS: 1,
    }


@pytest.mark.parametrize(
    "trigger", [timedelta(0), timedelta(milliseconds=100)], ids=["continuous", "timed"]
)
def test_long_running_consumer_counts_all_windows_in_out_of_order_backlog(
    spark, tmp_path, monkeypatch, trigger
):
    monkeypatch.setattr(topics, "_FILE_BATCH_BYTES", 1)
    job = Deployment(spark, tmp_path, (VELOCITY_ALERTS,))
    job.deliver(payload(event_time=timestamp_at(days=6)))
    for minute in (40, 20, 0):
        job.deliver(*[payload(event_time=timestamp_at(minute))] * 6)
    long_running_config = replace(
        job.config, run=replace(job.config.run, trigger=trigger)
    )
    with running(Consumer(spark, long_running_config).start()) as query:
        query.processAllAvailable()
    windows = collect_sorted_rows(
        job.read(VELOCITY_ALERTS), "window_start", "transaction_count"
    )
    assert windows == [
        (timestamp_at(0), 6),
        (timestamp_at(20), 6),
        (timestamp_at(40), 6),
    ]


@pytest.mark.parametrize("failing", [TRANSACTIONS, VELOCITY_ALERTS])
def test_sink_failure_stops_job_and_restart_writes_exactly_once(
    spark, tmp_path, failing_commit, failing
):
    job = Deployment(spark, tmp_path)
    job.deliver(
        *[payload()] * 6, payload(amount=2000.0, event_time=timestamp_at(15)), None
    )
    with failing_commit(job.config.outputs.paths[failing]), pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        job.consume()
    assert not spark.streams.active
    job.consume()
    assert job.row_counts() == {
        TRANSACTIONS: 7,
        VELOCITY_ALERTS: 1,
        UNIFIED_ALERTS: 2,
        DEAD_LETTERS: 1,
    }


@pytest.mark.parametrize("backlog", [6, 0], ids=["backlog", "empty topic"])
def test_latest_start_position_applies_only_to_first_run(spark, tmp_path, backlog):
    job = Deployment(spark, tmp_path, (TRANSACTIONS, VELOCITY_ALERTS), LATEST)
    if backlog:
        job.deliver(*[payload(transaction_id="old")] * backlog)
    job.consume()
    job.deliver(
        *[payload(transaction_id="new")] * 6,
        payload(transaction_id="new", event_time=timestamp_at(15)),
    )
    job.consume()
    assert (
        collect_sorted_column(job.read(TRANSACTIONS), "transaction_id") == ["new"] * 7
    )
    assert collect_sorted_column(job.read(VELOCITY_ALERTS), "transaction_count") == [6]


def test_schema_evolution_on_restart_allows_new_field_but_rejects_type_change(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, (TRANSACTIONS,))

    def consume_with(**extra_fields):
        job.config = replace(
            job.config, outputs=replace(job.config.outputs, extra_fields=extra_fields)
        )
        job.deliver(payload(channel="app"))
        job.consume()

    consume_with()
    consume_with(channel="string")
    with pytest.raises(StreamingQueryException, match="column channel is string"):
        consume_with(channel="int")
    assert collect_sorted_rows(job.read(TRANSACTIONS), "msg_offset", "channel") == [
        (0, None),
        (1, "app"),
    ]


def test_pathological_payloads_do_not_fail_stream_or_field_profiling(spark, tmp_path):
    def payload_with_field(name, raw_json):
        return f'{{"transaction_id": "t", "is_fraud": NaN, "{name}": {raw_json}}}'

    parseable = [
        payload_with_field("amount", "[" * 900 + "]" * 900),
        payload_with_field("amount", '{"a": 1, "a": 2}'),
        payload_with_field("amount", "1e999999"),
        payload_with_field("city", '"' + r"\"" * 50_000 + '"'),
        payload_with_field("user_id", r'"\ud800\u0000"'),
        payload_with_field("timestamp", '"0001-01-01 00:00:00"'),
        payload_with_field("timestamp", '"9999-12-31T23:59:59-05:00"'),
        payload_with_field("timestamp", '"2025-03-03T10:00:00+99:99"'),
    ]
    unparseable = ["[" * 100_000, '{"a":' * 100_000, bytes(range(256))]
    job = Deployment(spark, tmp_path)
    job.deliver(*parseable, *unparseable)
    job.consume()
    assert (job.read(TRANSACTIONS).count(), job.read(DEAD_LETTERS).count()) == (
        len(parseable),
        len(unparseable),
    )
    field_profile = collect_sorted_rows(
        profile_payload_fields(job.config.source.read(spark)),
        "field_name",
        "message_count",
    )
    assert ("transaction_id", len(parseable)) in field_profile


def deliver_and_get_report(job, *payloads):
    """Send payloads to a long-running consumer and, once it is idle, return the monitor status by output name."""
    run_config = replace(job.config.run, trigger=timedelta(milliseconds=100))
    consumer = Consumer(job.spark, replace(job.config, run=run_config))
    with running(consumer.start(monitored=True)) as query:
        monitor = ConsumerMonitor(consumer, query)
        assert set(collect_sorted_column(monitor.status(), "row_count")) == {0}
        job.deliver(*payloads)
        query.processAllAvailable()
        return {
            row["output_name"]: row for row in monitor.status().toArrow().to_pylist()
        }


def test_long_running_consumer_publishes_dead_letters_and_reports_metrics(
    spark, tmp_path
):
    dead_letter_topic = ArchiveTopic(str(tmp_path / "letters"))
    job = Deployment(
        spark,
        tmp_path,
        (TRANSACTIONS, VELOCITY_ALERTS, UNIFIED_ALERTS),
        dead_letter_topic=dead_letter_topic,
    )
    status = deliver_and_get_report(
        job,
        *[payload()] * 6,
        payload(country="IR", event_time=timestamp_at(15)),
        "garbage",
    )
    assert [
        json.loads(value)["raw_message"]
        for value in collect_sorted_column(dead_letter_topic.read(spark), "msg_value")
    ] == ["garbage"]
    assert {name: row["row_count"] for name, row in status.items()} == {
        **job.row_counts(),
        DEAD_LETTERS: 1,
    }
    velocity_status = status[VELOCITY_ALERTS]
    assert (
        velocity_status["is_active"],
        velocity_status["watermark"],
        velocity_status["state_rows"],
    ) == (True, timestamp_at(5), 1)
    assert (
        velocity_status["consumer_lag_seconds"],
        velocity_status["output_lag_seconds"],
    ) == (0, pytest.approx(7))
    assert (
        0
        < velocity_status["latency_p50_seconds"]
        <= velocity_status["latency_max_seconds"]
    )


def test_monitor_includes_empty_outputs(spark, tmp_path):
    status = deliver_and_get_report(
        Deployment(spark, tmp_path, (TRANSACTIONS, DEAD_LETTERS)), payload()
    )
    metrics = {
        name: (row["row_count"], row["output_lag_seconds"])
        for name, row in status.items()
    }
    assert metrics == {TRANSACTIONS: (1, 0), DEAD_LETTERS: (0, None)}


def test_consumer_lag_is_computed_from_source_offsets():
    def make_progress(end_offset, latest_offset):
        return SimpleNamespace(
            json=json.dumps(
                {"sources": [{"endOffset": end_offset, "latestOffset": latest_offset}]}
            )
        )

    assert (
        get_consumer_lag(
            make_progress(
                {"topic": {"0": 5, "1": 9}}, {"topic": {"0": 8, "1": 9, "2": 4}}
            )
        )
        == 7
    )
    assert get_consumer_lag(make_progress({"logOffset": 0}, None)) is None


def test_republished_dead_letter_has_same_key(spark, tmp_path, failing_commit):
    dead_letter_topic = ArchiveTopic(str(tmp_path / "letters"))
    job = Deployment(
        spark, tmp_path, (TRANSACTIONS,), dead_letter_topic=dead_letter_topic
    )
    job.deliver(payload(), "garbage")
    with failing_commit(job.config.outputs.paths[TRANSACTIONS]), pytest.raises(
        StreamingQueryException
    ):
        job.consume()
    job.consume()
    assert (
        collect_sorted_column(dead_letter_topic.read(spark), "msg_key") == [b"0:1"] * 2
    )


def test_large_single_date_batch_is_written_by_multiple_tasks_without_caching(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "persist",
        lambda *_: pytest.fail("a single output needs no cache"),
    )
    job = Deployment(spark, tmp_path, (TRANSACTIONS,))
    job.deliver(*(payload(transaction_id=str(index)) for index in range(4000)))
    with scoped_conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        job.consume()
    assert job.read(TRANSACTIONS).count() == 4000
    assert len(job.read(TRANSACTIONS).inputFiles()) > 1


def test_max_clock_lead_prevents_far_future_event_from_closing_all_windows(
    spark, tmp_path
):
    job = Deployment(
        spark, tmp_path, (VELOCITY_ALERTS,), max_clock_lead=timedelta(hours=1)
    )
    job.deliver(payload(event_time=timestamp_at(days=10**6)))
    job.consume()
    job.deliver(*[payload()] * 7, payload(event_time=timestamp_at(15)))
    job.consume()
    assert collect_sorted_column(job.read(VELOCITY_ALERTS), "transaction_count") == [7]


def test_backfill_scans_archive_once_and_preserves_rows_from_other_arrival_times(
    spark, tmp_path
):
    outputs = Outputs.under(str(tmp_path / "outputs"))
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda value: rows_read.add(1) or value, "binary"
    ).asNondeterministic()
    earlier_messages = make_messages(
        [payload(event_time=timestamp_at(days=-1)), *[payload()] * 3, "garbage"]
    )
    later_messages = make_messages([*[payload()] * 3, "more garbage"], first_offset=10)
    for index, messages in enumerate(
        [earlier_messages, later_messages, later_messages]
    ):
        topic = ArchiveTopic(
            str(add_parquet_file(tmp_path / str(index), messages, MESSAGE))
        )
        backfill(
            outputs,
            topic.read(spark).withColumn("msg_value", count_reads_udf("msg_value")),
        )
    counts = {
        name: spark.read.parquet(path).count() for name, path in outputs.paths.items()
    }
    assert counts == {
        TRANSACTIONS: 7,
        VELOCITY_ALERTS: 1,
        UNIFIED_ALERTS: 1,
        DEAD_LETTERS: 2,
    }
    assert rows_read.value == len(earlier_messages) + 2 * len(later_messages)


def test_round_trip_is_idempotent(spark, tmp_path):
    add_parquet_file(EVENTS.path(tmp_path), [make_event()] * 3, EVENTS.schema)
    results = (
        publish_consume_round_trip(spark, tmp_path, work_dir=tmp_path / "work")
        for _ in range(2)
    )
    assert [df.count() for df in results] == [3, 3]

"""Tests for the streaming detectors that run alongside the consumer, with restarts between input batches."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from paysieve import schemas
from paysieve.maintenance.transactions import EVENT_DATE, compact, with_event_date
from paysieve.operators.rules import flag_transactions
from paysieve.operators.velocity import detect_velocity_windows
from paysieve.plans import streams
from paysieve.session import scoped_conf
from paysieve.sources.datasets import EVENTS, FRAUD_REPORTS, MESSAGES, PROFILES
from paysieve.sources.workspace import Workspace
from paysieve.streaming import correlation
from paysieve.streaming.overview import start_weekly_pattern
from paysieve.streaming.runner import StreamRun, await_streams, get_recent_progress
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    collect_sorted_column,
    add_parquet_file,
    make_event,
    frame,
    make_messages,
    payload,
    collect_sorted_rows,
    run_sql,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


def deliver(input_dir, dataset, rows):
    add_parquet_file(dataset.path(input_dir), rows, dataset.schema)


def run_stateful_stream(work_dir, stream_df):
    """Run a stateful stream on new input and return its cumulative output and state row count."""
    workspace = Workspace(stream_df.sparkSession, work_dir)
    table = workspace.table("findings")
    query = StreamRun(workspace.checkpoint).write_to(table, stream_df)
    await_streams(query)
    return table.read(), sum(
        operator.numRowsTotal
        for operator in get_recent_progress(query)[-1].stateOperators
    )


@pytest.mark.parametrize(
    "query, statement, dataset, comes_first",
    [
        (
            streams.dedupe_transactions_stream,
            streams.DISTINCT_EVENTS_SQL,
            EVENTS,
            "row_number() OVER () % 2 = 0",
        ),
        (
            streams.hourly_alert_counts_stream,
            streams.HOURLY_ALERT_COUNTS_SQL,
            EVENTS,
            "row_number() OVER () % 2 = 0",
        ),
        (
            streams.home_country_stream,
            streams.AWAY_MESSAGES_SQL,
            MESSAGES,
            "broker_time < '2025-04-02'",
        ),
        (
            streams.spike_vs_running_average_stream,
            streams.SPIKES_VS_RUNNING_AVERAGE_SQL,
            EVENTS,
            "received_at < '2025-03-10'",
        ),
    ],
    ids=["dedupe", "hourly counts", "home country", "running average"],
)
def test_incremental_results_match_batch_sql(
    spark, awkward_dir, inbox, work_dir, query, statement, dataset, comes_first
):
    rows = run_sql(
        f"SELECT *, {comes_first} AS comes_first FROM {dataset.name}", awkward_dir
    ).to_pylist()
    for is_first_batch in (True, False):
        deliver(
            inbox,
            dataset,
            [row for row in rows if row["comes_first"] == is_first_batch],
        )
        result = query(spark, inbox, work_dir=work_dir)
    assert_matches_sql(result, statement, awkward_dir)


def test_batch_replayed_after_write_is_counted_once(
    spark, inbox, work_dir, monkeypatch
):
    original_each_batch = StreamRun.each_batch

    def failing_each_batch(run_config, stream_df, write_batch):
        def write_then_fail(batch_df, idempotency_key):
            write_batch(batch_df, idempotency_key)
            raise OSError("killed")

        return original_each_batch(run_config, stream_df, write_then_fail)

    deliver(inbox, EVENTS, [make_event(country="NG")] * 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(StreamRun, "each_batch", failing_each_batch)
        streams.hourly_alert_counts_stream(spark, inbox, work_dir=work_dir)
    assert collect_sorted_column(
        streams.hourly_alert_counts_stream(spark, inbox, work_dir=work_dir),
        "alert_count",
    ) == [2]


def test_session_window_continues_after_restart(spark, inbox, work_dir):
    for minutes in ([0, 5, 10], [15, 20, 25, 40]):
        deliver(
            inbox,
            EVENTS,
            [make_event(event_time=timestamp_at(minute)) for minute in minutes],
        )
        sessions = streams.burst_sessions_stream(spark, inbox, work_dir=work_dir)
    assert collect_sorted_rows(sessions) == [
        ("ann", timestamp_at(0), timestamp_at(30), 6, 50.0)
    ]


def test_closed_sliding_windows_are_written_once_and_evicted_from_state(
    spark, inbox, work_dir
):
    for minutes in ([4, 4, 4, 7], [7, 7, 60]):
        deliver(
            inbox,
            EVENTS,
            [make_event(event_time=timestamp_at(minute)) for minute in minutes],
        )
        with scoped_conf(
            spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
        ):
            windows, num_state_rows = run_stateful_stream(
                work_dir,
                detect_velocity_windows(
                    EVENTS.stream(spark, inbox), slide=timedelta(minutes=1)
                ),
            )
    assert (collect_sorted_column(windows, "window_start"), num_state_rows) == (
        [timestamp_at(3), timestamp_at(4)],
        5,
    )


def test_profile_checks_use_latest_profiles_for_each_batch(spark, inbox, work_dir):
    for offset, user_id in enumerate(["bob", "ann"]):
        deliver(
            inbox,
            PROFILES,
            [{"user_id": user_id, "home_country": "de", "avg_amount": 1.0}],
        )
        deliver(inbox, MESSAGES, make_messages([payload()], offset))
        checks = streams.profile_checks_stream(spark, inbox, work_dir=work_dir)
    flags = collect_sorted_rows(
        checks, "msg_offset", "has_profile", "spike_flag", "away_flag"
    )
    assert flags == [(0, False, False, False), (1, True, True, True)]


def test_escalation_join_matches_across_batches_and_evicts_expired_state(
    spark, inbox, work_dir
):
    geo_event = make_event(transaction_id="geo", country="NG")
    high_amount_event = make_event(
        transaction_id="high", amount=1e4, event_time=timestamp_at(60)
    )
    unmatched_events = [
        make_event(user_id=f"user{i}", country="NG", amount=1e4) for i in range(20)
    ]
    watermark_event = make_event(
        user_id="bob", country="NG", amount=1e4, event_time=timestamp_at(days=20)
    )
    for batch in (
        [geo_event, *unmatched_events],
        [geo_event, high_amount_event, high_amount_event, watermark_event],
    ):
        deliver(inbox, EVENTS, batch)
        escalations, num_state_rows = run_stateful_stream(
            work_dir, correlation.detect_escalations(EVENTS.stream(spark, inbox))
        )
    assert collect_sorted_rows(escalations) == [
        ("ann", "geo", timestamp_at(0), "high", timestamp_at(60))
    ]
    assert num_state_rows < len(unmatched_events)


def test_confirmed_alerts_join_matches_across_batches_and_evicts_expired_state(
    spark, inbox, work_dir
):
    def make_report(report_id, transaction_id, reported_at):
        return dict(
            zip(
                schemas.FRAUD_REPORT.names,
                (report_id, transaction_id, True, None, reported_at),
            )
        )

    weeks_later = timestamp_at(days=30)
    batches = [
        ([make_event(country="NG")] * 2, [make_report(1, "t", timestamp_at(-1))]),
        (
            [make_event(transaction_id="later", country="NG", event_time=weeks_later)],
            [
                make_report(2, "t", timestamp_at(days=7)),
                make_report(3, "t", timestamp_at(days=7, microseconds=1)),
                make_report(4, "other", weeks_later),
            ],
        ),
    ]
    for events, reports in batches:
        deliver(inbox, EVENTS, events)
        deliver(inbox, FRAUD_REPORTS, reports)
        joined_df = correlation.join_confirmed_alerts(
            EVENTS.stream(spark, inbox), FRAUD_REPORTS.stream(spark, inbox)
        )
        confirmed_df, num_state_rows = run_stateful_stream(work_dir, joined_df)
    assert (collect_sorted_column(confirmed_df, "report_id"), num_state_rows) == (
        [2, 2],
        1 + correlation.SALTS,
    )


def test_await_streams_stops_other_queries_on_failure(spark, inbox, work_dir):
    def fail_batch(batch_df, idempotency_key):
        raise OSError("disk full")

    deliver(inbox, EVENTS, [make_event()])
    events = EVENTS.stream(spark, inbox)
    healthy_query = StreamRun(f"{work_dir}/healthy", timedelta(seconds=1)).each_batch(
        events, lambda batch_df, idempotency_key: None
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_streams(
            healthy_query,
            StreamRun(f"{work_dir}/failing").each_batch(events, fail_batch),
        )
    assert not healthy_query.isActive


def test_stream_joins_include_rows_with_epoch_timestamp(spark, inbox):
    after_epoch = EPOCH + timedelta(minutes=1)
    high_amount_event = make_event(
        transaction_id="u", amount=1e4, event_time=after_epoch
    )
    deliver(
        inbox, EVENTS, [make_event(country="NG", event_time=EPOCH), high_amount_event]
    )
    deliver(
        inbox,
        FRAUD_REPORTS,
        [
            {
                "report_id": 1,
                "transaction_id": "t",
                "is_fraud": True,
                "reported_at": EPOCH,
            }
        ],
    )
    assert collect_sorted_rows(
        streams.geo_then_high_amount_stream(spark, inbox, salts=2)
    ) == [("ann", "t", EPOCH, "u", after_epoch)]
    confirmed_df = streams.confirmed_alerts_stream(spark, inbox, salts=1)
    assert collect_sorted_rows(confirmed_df) == [
        ("geo_anomaly", "t", "ann", EPOCH, 1, EPOCH)
    ]


def test_pre_epoch_burst_is_not_dropped_as_late(spark, inbox):
    start = EPOCH - timedelta(days=9)
    deliver(inbox, EVENTS, [*[make_event(event_time=start)] * 6, make_event()])
    sessions = streams.burst_sessions_stream(spark, inbox)
    assert collect_sorted_rows(sessions) == [
        ("ann", start, start + timedelta(minutes=5), 6, 50.0)
    ]
    window_starts = collect_sorted_column(
        streams.velocity_sliding_stream(spark, inbox), "window_start"
    )
    assert window_starts == [
        start + timedelta(minutes=minutes) for minutes in range(-4, 1)
    ]


def test_rows_dropped_by_join_watermark_are_counted(spark, inbox, work_dir):
    workspace = Workspace(spark, work_dir)
    dropped_counts = []
    deliver(
        inbox,
        FRAUD_REPORTS,
        [
            {
                "report_id": 1,
                "transaction_id": "t",
                "is_fraud": True,
                "reported_at": timestamp_at(120),
            }
        ],
    )
    for minute in (120, 0):
        deliver(
            inbox, EVENTS, [make_event(country="NG", event_time=timestamp_at(minute))]
        )
        events = EVENTS.stream(spark, inbox)
        reports = FRAUD_REPORTS.stream(spark, inbox)
        joined_df = correlation.join_confirmed_alerts(
            events, reports, lateness=timedelta(hours=1)
        )
        dropped_counts.append(
            await_streams(
                StreamRun(workspace.checkpoint).write_to(
                    workspace.table("pairs"), joined_df
                )
            )
        )
    assert dropped_counts == [0, 1]


def test_overview_counts_transactions_once_across_restarts_and_compaction(
    spark, work_dir
):
    workspace = Workspace(spark, work_dir)
    transactions = workspace.table("transactions", EVENT_DATE)
    overview = workspace.table("overview")
    for batch in (
        [make_event(), make_event(country="NG")],
        [make_event(), make_event(), make_event(event_time=None)],
    ):
        transactions.append(with_event_date(flag_transactions(frame(spark, batch))))
        await_streams(
            start_weekly_pattern(
                transactions, overview, StreamRun(workspace.checkpoint)
            )
        )
        compact(transactions)
    assert collect_sorted_rows(overview.read()) == [
        (None, None, 1, 0, 0.0),
        (1, 10, 4, 1, 0.25),
    ]

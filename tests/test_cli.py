"""End-to-end CLI tests, from configuration file to output tables."""

from types import SimpleNamespace

import pytest
import yaml

from paysieve import cli, schemas
from paysieve.maintenance.outputs import (
    OUTPUT_NAMES,
    TRANSACTIONS,
    UNIFIED_ALERTS,
    VELOCITY_ALERTS,
)
from paysieve.sources.datasets import EVENTS
from paysieve.sources.tables import ParquetTable
from tests.support import (
    timestamp_at,
    collect_sorted_column,
    add_parquet_file,
    make_event,
    collect_sorted_rows,
)


@pytest.fixture
def configure(spark, tmp_path):
    def write_config(**rules):
        settings = {
            "source": {"kind": "archive", "path": str(tmp_path / "topic")},
            "start_position": "earliest",
            "trigger": "available_now",
            "checkpoint": str(tmp_path / "checkpoint"),
            "outputs": {"paths": {name: str(tmp_path / name) for name in OUTPUT_NAMES}},
            "rules": rules,
        }
        path = tmp_path / "consumer.yaml"
        path.write_text(yaml.safe_dump(settings))
        return path

    return write_config


def run(*args):
    cli.main([str(arg) for arg in args])


def test_deployment_lifecycle(spark, tmp_path, configure):
    def read_table(name):
        return ParquetTable(spark, tmp_path / name).read()

    config = configure(velocity_threshold=1)
    on_time_events = [
        make_event(transaction_id="a"),
        make_event(transaction_id="b"),
        make_event(transaction_id="c", event_time=timestamp_at(days=1)),
    ]
    late_events = [
        make_event(transaction_id="late", user_id=user)
        for user in ("ann", "bob", "bob")
    ]
    for events in (on_time_events, late_events):
        add_parquet_file(tmp_path / "events", events, schemas.EVENT)
        run("send", config, tmp_path / "events", "--checkpoint", tmp_path / "sent")
        run("consume", config)
    assert collect_sorted_column(read_table(VELOCITY_ALERTS), "transaction_count") == [
        2
    ]

    run("repair", config, "2025-03-03", "2025-03-03")
    assert collect_sorted_column(read_table(VELOCITY_ALERTS), "transaction_count") == [
        2,
        3,
    ]
    assert collect_sorted_column(read_table(UNIFIED_ALERTS), "user_id") == [
        "ann",
        "bob",
    ]

    run("compact", config)
    assert len(read_table(TRANSACTIONS).inputFiles()) == 2
    assert spark.read.parquet(str(tmp_path / TRANSACTIONS)).count() == 6

    report = {
        "report_id": 1,
        "transaction_id": "b",
        "is_fraud": True,
        "reported_at": timestamp_at(days=2),
    }
    run(
        "relabel",
        config,
        add_parquet_file(tmp_path / "reports", [report], schemas.FRAUD_REPORT),
    )
    config = configure(high_amount_threshold=10, velocity_threshold=2)
    run("rescore", config, "2025-03-04", "2025-03-09", "--rule-version", 2)
    run("export", config, TRANSACTIONS, tmp_path / "export")
    exported = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "export")),
        "transaction_id",
        "is_fraud",
        "fraud_flag",
    )
    assert exported == [
        ("a", False, False),
        ("b", True, False),
        ("c", False, True),
        *[("late", False, False)] * 3,
    ]

    run("backfill", config, tmp_path / "topic")
    assert (read_table(TRANSACTIONS).count(), read_table(VELOCITY_ALERTS).count()) == (
        6,
        1,
    )
    assert collect_sorted_column(read_table(UNIFIED_ALERTS), "rule_name") == [
        "high_amount"
    ] * 6 + ["velocity_fraud"]

    tombstone = {
        "change_id": 1,
        "user_id": "ann",
        "is_deleted": True,
        "changed_at": timestamp_at(),
    }
    run(
        "erase",
        config,
        add_parquet_file(tmp_path / "changes", [tombstone], schemas.PROFILE_CHANGE),
    )
    assert [
        collect_sorted_column(read_table(name), "user_id")
        for name in (TRANSACTIONS, VELOCITY_ALERTS)
    ] == [["bob"] * 2, []]


def test_send_publishes_valid_events_and_quarantines_invalid_ones(
    spark, tmp_path, configure
):
    events_path = add_parquet_file(
        tmp_path / "events", [make_event(), make_event(amount=None)], schemas.EVENT
    )
    run("send", configure(), events_path, "--quarantine", tmp_path / "unsent")
    assert collect_sorted_column(
        spark.read.parquet(str(tmp_path / "topic")), "msg_key"
    ) == [b"ann"]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unsent")), "outcome", "error"
    ) == [("invalid", "missing amount")]


def test_report_failure_does_not_stop_stream():
    termination_results = iter([False, False, True])
    cli._await_termination(
        SimpleNamespace(
            awaitTermination=lambda _: next(termination_results), stop=lambda: None
        ),
        lambda: 1 / 0,
    )
    assert not list(termination_results)


def test_query_uses_rules_from_config(spark, tmp_path, configure):
    add_parquet_file(
        EVENTS.path(tmp_path),
        [make_event(amount=5.0), make_event(amount=50.0)],
        EVENTS.schema,
    )
    config = configure(high_amount_threshold=10)
    output = str(tmp_path / "flags")
    run("query", "flag_high_amount", tmp_path, "--config", config, "--output", output)
    assert collect_sorted_rows(spark.read.parquet(output), "amount", "fraud_flag") == [
        (5.0, False),
        (50.0, True),
    ]


def test_every_query_is_listed_with_description(capsys):
    run("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == cli.get_builtin_queries().keys()
        >= {"unified_alerts", "consume_transactions_stream"}
    )

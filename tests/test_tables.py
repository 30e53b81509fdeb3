"""Tests for Parquet tables and their maintenance jobs, including failure recovery and idempotency."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paysieve import RuleConfig, schemas
from paysieve.maintenance import alerts, profiles, transactions
from paysieve.maintenance.erasure import erase_users
from paysieve.maintenance.merge import insert_distinct, insert_new
from paysieve.maintenance.replay import replay_letters
from paysieve.maintenance.transactions import EVENT_DATE, with_event_date
from paysieve.sources.datasets import DEAD_LETTER_LOG
from paysieve.sources.tables import (
    ParquetTable,
    IdempotencyKey,
    SchemaConflictError,
    WriteConflictError,
)
from paysieve.sources.workspace import Workspace
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    collect_sorted_column,
    make_event,
    frame,
    collect_sorted_rows,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
THREE_DAY_EVENTS = [
    make_event(transaction_id="monday", amount=800.0),
    make_event(transaction_id="tuesday", amount=800.0, event_time=timestamp_at(days=1)),
    make_event(transaction_id="undated", amount=800.0, event_time=None),
]


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def table(workspace):
    return workspace.table("transactions", EVENT_DATE)


@pytest.fixture
def events(spark):
    return with_event_date(frame(spark, THREE_DAY_EVENTS))


def files(table, partitions=None):
    return sorted(table.read(partitions).inputFiles())


def read_raw_rows(table, *columns):
    """Return sorted rows read directly from the table's Parquet path, as an external reader would see them."""
    return collect_sorted_rows(
        table.spark.read.parquet(table.path), *(columns or table.read().columns)
    )


def test_append_skips_duplicate_idempotency_key_after_reopening(spark, table, events):
    table.append(events, IdempotencyKey("stream", 4))
    reopened_table = ParquetTable(spark, table.path)
    reopened_table.append(events, IdempotencyKey("stream", 4))
    reopened_table.append(events, IdempotencyKey("another stream", 0))
    assert (
        read_raw_rows(table)
        == collect_sorted_rows(table.read())
        == collect_sorted_rows(events.union(events))
    )


def test_append_retry_after_failed_commit_writes_rows_once(
    table, events, failing_commit
):
    table.append(events, IdempotencyKey("stream", 0))
    with failing_commit(table.path), pytest.raises(OSError):
        table.append(events, IdempotencyKey("stream", 1))
    table.append(events, IdempotencyKey("stream", 1))
    assert read_raw_rows(table) == collect_sorted_rows(events.union(events))


def test_orphan_files_from_killed_append_do_not_create_duplicates(table, events):
    table.append(events, IdempotencyKey("stream", 0))
    # Simulate the files left by a completed task whose job was killed before committing.
    orphan_dir = f"{table.path}/_temporary/0/task_20250303100000_0001_m_000000"
    events.withColumn("_receipt", F.lit("stream/1")).write.parquet(
        orphan_dir, partitionBy=EVENT_DATE
    )
    ParquetTable(table.spark, table.path).append(events, IdempotencyKey("stream", 1))
    assert read_raw_rows(table) == collect_sorted_rows(events.union(events))


def test_overwrite_rejects_directory_with_unmanaged_files(table, events):
    events.write.parquet(table.path, partitionBy=EVENT_DATE)
    with pytest.raises(FileExistsError):
        table.overwrite(events)


def test_read_prunes_partitions(table, events):
    table.append(events)
    assert collect_sorted_column(table.read([TUESDAY, None]), "transaction_id") == [
        "tuesday",
        "undated",
    ]
    assert [f"event_date={MONDAY}" in path for path in files(table, [MONDAY])] == [True]
    assert table.read([date(1999, 1, 1)]).count() == 0


def test_append_adds_columns_without_rewrite_and_rejects_type_changes(table, events):
    table.append(events)
    original_files = files(table)
    table.append(events.withColumn("channel", F.lit("app")))
    with pytest.raises(SchemaConflictError):
        table.append(events.withColumn("amount", F.lit("text")))
    assert collect_sorted_column(table.read(), "channel") == [None] * 3 + ["app"] * 3
    assert set(original_files) < set(files(table))


def test_failed_rewrite_leaves_table_unchanged(table, events):
    table.append(events)
    with pytest.raises(PySparkException, match="out of luck"):
        table.rewrite(
            lambda df: df.withColumn(
                "city", F.raise_error("out of luck").cast("string")
            )
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(events)


def test_rewrite_rejects_writes_outside_selected_partitions(table, events):
    table.append(events)
    with pytest.raises(ValueError, match="its own partitions"):
        table.rewrite(lambda df: df.withColumn(EVENT_DATE, F.lit(TUESDAY)), [MONDAY])
    assert read_raw_rows(table) == collect_sorted_rows(events)


def test_rewrite_fails_on_concurrent_append_or_overwrite(spark, table, events):
    concurrent_writer = ParquetTable(spark, table.path, EVENT_DATE)
    table.append(events)
    with pytest.raises(WriteConflictError):
        table.rewrite(lambda df: concurrent_writer.append(events) or df)
    assert table.read().count() == 6
    with pytest.raises(WriteConflictError):
        table.rewrite(lambda df: concurrent_writer.overwrite(events) or events.limit(1))
    assert (table.read().count(), table.leftovers()) == (3, [])


def test_compaction_recovers_from_failed_commit_and_preserves_rows(
    table, events, failing_commit
):
    for batch_id in range(3):
        table.append(events, IdempotencyKey("stream", batch_id))
    original_rows = collect_sorted_rows(table.read())
    with failing_commit(table.path), pytest.raises(OSError):
        transactions.compact(table)
    transactions.compact(table)
    table.append(events, IdempotencyKey("stream", 2))
    assert collect_sorted_rows(
        transactions.get_file_stats(table), EVENT_DATE, "files"
    ) == [(None, 1), (MONDAY, 1), (TUESDAY, 1)]
    assert read_raw_rows(table) == collect_sorted_rows(table.read()) == original_rows
    assert len(table.leftovers()) == 1


def test_compaction_and_merge_support_dates_after_year_9999(spark, table):
    far_future_df = spark.sql(
        "SELECT 't' AS transaction_id, TIMESTAMP '9999-12-31T23:59:59-05:00' AS event_time"
    )
    far_future_df = with_event_date(far_future_df)
    for _ in range(2):
        table.append(far_future_df)
    transactions.compact(table)
    insert_new(table, far_future_df, ["transaction_id"])
    assert (len(files(table)), table.read().count()) == (1, 2)


@pytest.mark.parametrize("time", [timestamp_at(), None], ids=["dated", "undated"])
def test_compaction_splits_large_partition_into_multiple_files(spark, table, time):
    rows = [make_event(transaction_id=str(i), event_time=time) for i in range(60)]
    table.append(with_event_date(frame(spark, rows)).repartition(6))
    transactions.compact(
        table, target_bytes=transactions.get_file_stats(table).first()["bytes"] - 1
    )
    assert (len(files(table)), table.read().count()) == (2, 60)


def test_rescoring_rewrites_only_selected_dates(table, events):
    for _ in range(2):
        transactions.store_flagged(table, events)
    unaffected_files = files(table, [MONDAY, None])
    for _ in range(2):
        transactions.rescore_dates(
            table,
            TUESDAY,
            TUESDAY,
            RuleConfig(high_amount_threshold=750),
            rule_version=2,
        )
    stored_rows = read_raw_rows(table, "transaction_id", "fraud_flag", "rule_version")
    assert stored_rows == [
        ("monday", False, 1),
        ("tuesday", True, 2),
        ("undated", False, 1),
    ]
    assert files(table, [MONDAY, None]) == unaffected_files


def test_stale_or_duplicate_verdict_does_not_rewrite_files(spark, table, events):
    older_report = {
        "report_id": 9,
        "transaction_id": "undated",
        "is_fraud": False,
        "reported_at": timestamp_at(1),
    }
    newer_report = {
        "report_id": 2,
        "transaction_id": "undated",
        "is_fraud": True,
        "reported_at": timestamp_at(2),
    }
    transactions.store_events(table, events)
    transactions.merge_verdicts(
        table, frame(spark, [newer_report], schemas.FRAUD_REPORT)
    )
    files_after_merge = files(table)
    transactions.merge_verdicts(
        table, frame(spark, [older_report], schemas.FRAUD_REPORT)
    )
    transactions.merge_verdicts(
        table, frame(spark, [newer_report], schemas.FRAUD_REPORT)
    )
    assert collect_sorted_rows(table.read(), "is_fraud", "report_id") == [
        (False, None),
        (False, None),
        (True, 2),
    ]
    assert files(table) == files_after_merge


def test_valid_and_quarantined_events_reconcile_with_input(spark, workspace):
    valid_table = workspace.table("valid")
    quarantine_table = workspace.table("quarantine")
    events = frame(
        spark,
        [
            make_event(amount=NAN, city="", is_fraud=None),
            make_event(event_time=None, user_id=None),
        ],
    )
    transactions.store_validated(valid_table, quarantine_table, events)
    assert collect_sorted_column(quarantine_table.read(), "missing_fields") == [
        "user_id,event_time"
    ]
    assert_same_rows(
        collect_sorted_rows(valid_table.read())
        + collect_sorted_rows(quarantine_table.read(), *events.columns),
        collect_sorted_rows(events),
    )


def test_stale_change_does_not_restore_deleted_profile(spark, workspace):
    profile_table = workspace.table("profiles")
    profiles.load_profiles(
        profile_table,
        frame(spark, [{"user_id": "ann"}, {"user_id": "bob"}], schemas.PROFILE),
    )
    for change_id, user_id, is_deleted, minute in [
        (1, "ann", True, 9),
        (2, "ann", False, 5),
        (3, "cy", False, 5),
    ]:
        change = {
            "change_id": change_id,
            "user_id": user_id,
            "is_deleted": is_deleted,
            "changed_at": timestamp_at(minute),
        }
        profiles.apply_changes(
            profile_table, frame(spark, [change, change], schemas.PROFILE_CHANGE)
        )
    assert collect_sorted_rows(
        profiles.current_profiles(profile_table), "user_id", "change_id"
    ) == [("bob", None), ("cy", 3)]


def test_duplicate_and_out_of_order_loads_are_counted_once(spark, workspace):
    averages_table = workspace.table("averages")
    for load_id, amount in [(2, 10.0), (1, 30.0), (2, 10.0)]:
        profiles.add_load(
            averages_table,
            frame(spark, [make_event(amount=amount), make_event(amount=NAN)]),
            load_id,
        )
    assert collect_sorted_rows(
        averages_table.read(), "amount_count", "avg_amount", "last_load"
    ) == [(2, 20.0, 2)]


def test_overlapping_loads_upsert_single_alert_with_stable_id(spark, workspace):
    table = workspace.table("alerts", "rule_name")
    alert_ids = set()
    for minute in (5, 1, 5):
        alerts.merge_alerts(
            table,
            frame(spark, [make_event(country="KP", received_at=timestamp_at(minute))]),
        )
        alert_ids.update(collect_sorted_column(table.read(), "alert_id"))
    assert collect_sorted_rows(
        table.read(), "severity", "first_received_at", "last_received_at"
    ) == [("MEDIUM", timestamp_at(1), timestamp_at(5))]
    assert len(alert_ids) == 1


def test_repair_windows_is_idempotent(spark, workspace):
    def make_burst(user_id, num_on_time, num_late):
        return [
            make_event(user_id=user_id, received_at=timestamp_at(14.9))
        ] * num_on_time + [
            make_event(user_id=user_id, received_at=timestamp_at(15))
        ] * num_late

    table = workspace.table("velocity", alerts.WINDOW_DATE)
    events = frame(
        spark,
        make_burst("ann", 6, 0)
        + make_burst("bob", 6, 2)
        + make_burst("cy", 5, 2)
        + make_burst("di", 3, 2),
    )
    alerts.store_on_time_windows(table, events)
    for _ in range(2):
        alerts.repair_windows(table, events)
        stored_rows = collect_sorted_rows(
            table.read(), "user_id", "transaction_count", "repair"
        )
        assert stored_rows == [
            ("ann", 6, "unchanged"),
            ("bob", 8, "updated"),
            ("cy", 7, "inserted"),
        ]


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_insert_new_skips_existing_keys(spark, workspace, max_broadcast):
    table = workspace.table("users")
    for user_ids in ([None, "ann"], [None, "ann", "bob"]):
        insert_new(
            table,
            frame(spark, [make_event(user_id=user_id) for user_id in user_ids]),
            ["user_id"],
            max_broadcast,
        )
    assert collect_sorted_column(table.read(), "user_id") == [None, "ann", "bob"]


def test_dead_letter_replay_is_idempotent(spark, workspace, awkward_dir):
    recovered_table = workspace.table("recovered")
    quarantine_table = workspace.table("quarantine")

    def replay():
        replay_letters(
            recovered_table, quarantine_table, DEAD_LETTER_LOG.read(spark, awkward_dir)
        )
        return collect_sorted_column(
            recovered_table.read(), "letter_id"
        ), collect_sorted_rows(quarantine_table.read())

    recovered_ids, quarantined_rows = replay()
    assert replay() == (recovered_ids, quarantined_rows)
    assert (
        recovered_ids
        and quarantined_rows
        and set(recovered_ids).isdisjoint(dict(quarantined_rows))
    )
    assert set(quarantined_rows) < set(
        collect_sorted_rows(DEAD_LETTER_LOG.read(spark, awkward_dir))
    )


def test_merge_rewrites_only_files_with_updated_keys(spark, workspace):
    def merge_and_count_file_changes(*events):
        original_files = set(files(table)) if table.exists() else set()
        alerts.merge_alerts(table, frame(spark, events))
        return len(original_files - set(files(table))), len(
            set(files(table)) - original_files
        )

    table = workspace.table("alerts", "rule_name", ["transaction_id"], buckets=4)
    assert merge_and_count_file_changes(
        *(make_event(transaction_id=str(i), country="KP") for i in range(40))
    ) == (0, 4)
    assert merge_and_count_file_changes(
        make_event(transaction_id="7", country="KP")
    ) == (0, 0)
    assert merge_and_count_file_changes(
        make_event(transaction_id="7", country="KP", received_at=timestamp_at(1))
    ) == (1, 1)
    assert merge_and_count_file_changes(
        make_event(transaction_id="new", country="KP")
    ) == (0, 1)
    assert len(read_raw_rows(table)) == 41


def test_insert_distinct_deduplicates_without_reading_all_columns(spark, table, events):
    insert_distinct(table, events)
    insert_distinct(table, events.union(events))
    assert table.read().count() == 3
    # Write a file with the wrong type for city so that any read of that column fails.
    wrong_type_df = spark.createDataFrame(
        table.read([MONDAY]).withColumn("city", F.lit(1.5)).toArrow()
    )
    wrong_type_df.write.parquet(table.path, "append", EVENT_DATE)
    insert_distinct(table, events.withColumn("amount", F.lit(1.0)))
    assert table.read().count() == 7


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_erasure_purges_user_from_all_files_and_recovers_from_failed_commit(
    spark, table, failing_commit, max_broadcast
):
    users_by_day = {0: ["gone", "ann", "bob", None], 1: ["gone"], 2: ["GONE"]}
    rows = [
        make_event(user_id=user_id, event_time=timestamp_at(days=day))
        for day, user_ids in users_by_day.items()
        for user_id in user_ids
    ]
    table.append(with_event_date(frame(spark, rows)))
    users_to_erase = spark.sql("VALUES ('gone'), (NULL) AS users(user_id)")
    unaffected_files = files(table, [date(2025, 3, 5)])
    with failing_commit(table.path), pytest.raises(OSError):
        erase_users(table, users_to_erase, max_broadcast)
    erase_users(table, users_to_erase, max_broadcast)
    files_after_erasure = files(table)
    assert set(
        collect_sorted_column(
            erase_users(table, users_to_erase, max_broadcast), "erased_count"
        )
    ) == {0}
    assert read_raw_rows(table, "user_id") == [(None,), ("GONE",), ("ann",), ("bob",)]
    assert files(table) == files_after_erasure and set(unaffected_files) < set(
        files_after_erasure
    )
    all_files_df = spark.read.parquet(
        *map(str, Path(table.path).rglob("*.parquet")), recursiveFileLookup=True
    )
    assert "gone" not in collect_sorted_column(all_files_df, "user_id")

"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from paysieve.plans import detection, ingest, reporting, tuning


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_row_level_rule_prunes_columns_and_avoids_shuffle(plan_of):
    plan = plan_of(detection.flag_high_amount)
    assert "ReadSchema: struct<transaction_id:string,amount:double>" in plan
    assert count_plan_nodes(plan, "Exchange") == 0


def test_velocity_uses_filter_pushdown_partial_aggregation_and_one_shuffle(plan_of):
    plan = plan_of(detection.velocity_windows)
    assert "PushedFilters: [IsNotNull(event_time)]" in plan and "partial_count" in plan
    assert count_plan_nodes(plan, "Exchange") == 1


def test_row_level_alerts_share_one_scan(plan_of):
    plan = plan_of(detection.unified_alerts)
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (2, 1)


def test_filter_on_decoded_fields_does_not_reparse_payload(plan_of):
    assert (
        plan_of(ingest.dead_letter_reasons).count(
            "from_json(StructField(transaction_id"
        )
        == 1
    )


def test_backtest_scans_history_and_settings_once_per_rule(plan_of):
    assert count_plan_nodes(plan_of(tuning.backtest_rule_settings), "Scan parquet") == 8


def test_daily_ranking_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(reporting.top_alerted_users_daily)
    )


@pytest.mark.parametrize(
    "query", [tuning.amount_threshold_curve, tuning.lateness_tradeoff]
)
def test_global_running_total_is_partitioned(plan_of, query):
    assert "hashpartitioning(_slice" in plan_of(query)

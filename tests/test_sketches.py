"""Tests that compare approximate aggregations with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from paysieve.plans import reporting
from paysieve.plans import sql_parts as sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    statement = "SELECT merchant_category, list(amount) FROM txn_events WHERE isfinite(amount) GROUP BY ALL"
    amounts_by_category = dict(collect_sorted_rows(run_sql(statement, data_dir)))
    estimates = collect_sorted_rows(reporting.approx_amount_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (category, len(amounts)) for category, amounts in amounts_by_category.items()
    ]
    for category, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert estimate in amounts_by_category[category]
            assert (
                sum(amount < estimate for amount in amounts_by_category[category])
                <= (probability + 0.001) * count
            )
            assert (
                sum(amount <= estimate for amount in amounts_by_category[category])
                >= (probability - 0.001) * count
            )


def test_approx_distinct_user_counts_are_within_five_percent(spark, data_dir):
    statement = f"SELECT rule_name, {sql.utc_date('event_time')}, user_id FROM {sql.rule_matches(sql.TIMED_EVENTS)}"
    flagged_users = defaultdict(list)
    for rule, day, user_id in collect_sorted_rows(run_sql(statement, data_dir)):
        flagged_users[rule, day].append(user_id)
    estimates = collect_sorted_rows(reporting.approx_flagged_users(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*key, len(user_ids)) for key, user_ids in flagged_users.items()
    ]
    for rule, day, _, daily_estimate, weekly_estimate in estimates:
        weekly_users = {
            user_id
            for days_ago in range(7)
            for user_id in flagged_users[rule, day - timedelta(days=days_ago)]
        }
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(set(flagged_users[rule, day])), len(weekly_users)), rel=0.05, abs=2
        )


def test_approx_hot_keys_includes_frequent_keys_and_excludes_rare_keys(spark, data_dir):
    payments = collect_sorted_rows(
        run_sql("SELECT user_id, merchant_id FROM txn_events", data_dir)
    )
    exact_counts = Counter(
        key
        for payment in payments
        for key in zip(("user", "merchant"), payment)
        if key[1] is not None
    )
    estimates = {
        (key_type, value): count
        for key_type, value, count in collect_sorted_rows(
            reporting.approx_hot_keys(spark, data_dir)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(payments)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[key])
            <= 0.005 * len(payments)
            <= exact_counts[key]
        )

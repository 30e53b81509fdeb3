"""Tests that compare each built-in query with its reference SQL, excluding approximate queries."""

import pytest

from paysieve.plans import (
    consumer,
    detection,
    ingest,
    networks,
    profiles,
    reporting,
    streams,
    tables,
    tuning,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    consumer.consume_transactions_stream: consumer.OUTPUT_ROWS_PER_USER_SQL,
    consumer.consume_live_topic: consumer.OUTPUT_ROWS_SQL,
    consumer.flagged_transactions_stream: consumer.FLAGGED_MESSAGES_SQL,
    consumer.velocity_alerts_stream: consumer.CLOSED_WINDOWS_SQL,
    consumer.unified_alerts_stream: consumer.STREAMED_ALERT_CONTENTS_SQL,
    consumer.dead_letters_stream: consumer.DEAD_LETTER_CONTENTS_SQL,
    consumer.backfill_from_archive: consumer.OUTPUT_ROWS_PER_DATE_SQL,
    consumer.publish_consume_round_trip: consumer.FLAGGED_EVENTS_SQL,
    detection.flag_high_amount: detection.HIGH_AMOUNT_FLAGS_SQL,
    detection.flag_risky_country: detection.RISKY_COUNTRY_FLAGS_SQL,
    detection.flag_amount_spike: detection.AMOUNT_SPIKE_FLAGS_SQL,
    detection.flag_transactions: detection.ALL_FLAGS_SQL,
    detection.flag_watchlist_country: detection.WATCHLIST_FLAGS_SQL,
    detection.velocity_windows: detection.VELOCITY_WINDOWS_SQL,
    detection.unified_alerts: detection.ALERT_CONTENTS_SQL,
    detection.velocity_alert_transactions: detection.VELOCITY_ALERT_TRANSACTIONS_SQL,
    detection.velocity_trailing: detection.TRAILING_VELOCITY_SQL,
    detection.split_payments: detection.SPLIT_PAYMENTS_SQL,
    detection.card_testing: detection.CARD_TESTS_SQL,
    detection.home_country_mismatch: detection.AWAY_FROM_HOME_SQL,
    detection.country_hops: detection.COUNTRY_HOPS_SQL,
    ingest.decode_messages: ingest.DECODED_MESSAGES_SQL,
    ingest.validate_events: ingest.INCOMPLETE_EVENTS_SQL,
    ingest.dead_letter_reasons: ingest.REJECTION_REASONS_SQL,
    ingest.replay_dead_letters: ingest.RECOVERED_TRANSACTIONS_SQL,
    ingest.offset_gaps: ingest.OFFSET_GAPS_SQL,
    ingest.ingest_reconciliation: ingest.INGEST_RECONCILIATION_SQL,
    ingest.payload_field_census: ingest.FIELD_CENSUS_SQL,
    ingest.partition_balance: ingest.PARTITION_BALANCE_SQL,
    ingest.duplicate_transaction_ids: ingest.DUPLICATE_IDS_SQL,
    profiles.build_user_profiles: profiles.USER_PROFILES_SQL,
    profiles.merge_profile_updates: profiles.CURRENT_PROFILES_SQL,
    profiles.profile_history: profiles.PROFILE_VERSIONS_SQL,
    profiles.spike_vs_profile_as_of: profiles.SPIKES_VS_PROFILE_SQL,
    profiles.client_average_audit: profiles.CLIENT_AVERAGE_AUDIT_SQL,
    profiles.spike_vs_prior_average: profiles.SPIKES_VS_PRIOR_AVERAGE_SQL,
    profiles.spike_vs_trailing_week: profiles.SPIKES_VS_TRAILING_WEEK_SQL,
    profiles.spike_free_average: profiles.SPIKE_FREE_AVERAGES_SQL,
    streams.dedupe_transactions_stream: streams.DISTINCT_EVENTS_SQL,
    streams.hourly_alert_counts_stream: streams.HOURLY_ALERT_COUNTS_SQL,
    streams.velocity_sliding_stream: streams.SLIDING_WINDOWS_SQL,
    streams.burst_sessions_stream: streams.BURST_SESSIONS_SQL,
    streams.geo_then_high_amount_stream: streams.ESCALATIONS_SQL,
    streams.confirmed_alerts_stream: streams.CONFIRMED_ALERTS_SQL,
    streams.profile_checks_stream: streams.PROFILE_CHECKS_SQL,
    streams.home_country_stream: streams.AWAY_MESSAGES_SQL,
    streams.spike_vs_running_average_stream: streams.SPIKES_VS_RUNNING_AVERAGE_SQL,
    tables.partition_flagged_transactions: tables.FLAGS_PER_DATE_SQL,
    tables.rescore_date_range: tables.RESCORED_FLAGS_SQL,
    tables.merge_fraud_reports: tables.RELABELLED_EVENTS_SQL,
    tables.repair_velocity_alerts: tables.REPAIRED_WINDOWS_SQL,
    tables.erase_deleted_users: tables.ERASED_ROWS_SQL,
    reporting.alert_cases: reporting.ALERT_CASES_SQL,
    reporting.alert_cooldown: reporting.NOTIFICATIONS_SQL,
    reporting.top_alerted_users_daily: reporting.TOP_ALERTED_USERS_SQL,
    reporting.flag_rates_by_segment: reporting.FLAG_RATES_SQL,
    reporting.merchant_risk: reporting.MERCHANT_RISK_SQL,
    reporting.fraud_losses_daily: reporting.FRAUD_LOSSES_SQL,
    reporting.amount_drift: reporting.AMOUNT_DRIFT_SQL,
    tuning.rule_overlap: tuning.RULE_OVERLAP_SQL,
    tuning.rule_precision_recall: tuning.PRECISION_RECALL_SQL,
    tuning.backtest_rule_settings: tuning.BACKTEST_SQL,
    tuning.amount_threshold_curve: tuning.THRESHOLD_CURVE_SQL,
    tuning.lateness_tradeoff: tuning.LATENESS_TRADEOFF_SQL,
    tuning.verdict_delays: tuning.VERDICT_DELAYS_SQL,
    tuning.mine_rule_candidates: tuning.RULE_CANDIDATES_SQL,
    networks.fraud_rings: networks.FRAUD_RINGS_SQL,
    networks.risk_propagation: networks.PROPAGATED_RISK_SQL,
}

# IDs and processing timestamps are covered by the alert and dead-letter tests.
COLUMNS_NOT_IN_SQL = {
    consumer.unified_alerts_stream: ("alert_id", "triggered_at"),
    consumer.dead_letters_stream: ("failed_at",),
    detection.unified_alerts: ("alert_id", "triggered_at"),
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql_on_typical_data(spark, small_dir, query):
    assert_matches_sql(
        query(spark, small_dir),
        SQL_BY_QUERY[query],
        small_dir,
        COLUMNS_NOT_IN_SQL.get(query, ()),
    )


@parametrize_queries
@pytest.mark.usefixtures("eager_salting", "foreign_time_zone")
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir),
        SQL_BY_QUERY[query],
        awkward_dir,
        COLUMNS_NOT_IN_SQL.get(query, ()),
    )

"""Queries that decode, validate, audit and replay messages ingested from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.maintenance.replay import replay_letters
from paysieve.maintenance.transactions import store_validated
from paysieve.operators import audit, decode
from paysieve.operators.dead_letters import explain_rejections
from paysieve.operators.rules import FLAG_COLUMNS
from paysieve.plans import sql_parts as sql
from paysieve.schemas import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS
from paysieve.sources.datasets import DEAD_LETTER_LOG, EVENTS, MESSAGES, archived_topic
from paysieve.sources.files import repartition_small_input
from paysieve.sources.workspace import Workspace


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived messages into typed columns; malformed payloads yield nulls instead of raising."""
    decoded = decode.decode_messages(archived_topic(data_dir).read(spark))
    return decoded.select(
        *MESSAGE_POSITION_COLUMNS, *EVENT_FIELDS, "raw_value", "accepted"
    )


DECODED_MESSAGES_SQL = f"""{sql.WITH_MESSAGES}
SELECT topic_partition, msg_offset, {sql.EVENT_FIELDS}, raw_value, transaction_id IS NOT NULL AS accepted
FROM decoded"""


def validate_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store valid events, quarantine incomplete ones, and return each quarantined event's missing fields."""
    workspace = Workspace(spark, work_dir)
    quarantine = workspace.table("quarantine")
    store_validated(
        workspace.table("valid_events"), quarantine, EVENTS.read(spark, data_dir)
    )
    return quarantine.read().select("transaction_id", "received_at", "missing_fields")


INCOMPLETE_EVENTS_SQL = """
SELECT transaction_id, received_at, concat_ws(',',
    if(transaction_id IS NULL, 'transaction_id', NULL), if(user_id IS NULL, 'user_id', NULL),
    if(amount IS NULL, 'amount', NULL), if(currency IS NULL, 'currency', NULL),
    if(merchant_id IS NULL, 'merchant_id', NULL), if(merchant_category IS NULL, 'merchant_category', NULL),
    if(country IS NULL, 'country', NULL), if(city IS NULL, 'city', NULL),
    if(event_time IS NULL, 'event_time', NULL)) AS missing_fields
FROM txn_events WHERE missing_fields <> ''"""


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure reason, sender and payload size of each rejected message."""
    return explain_rejections(archived_topic(data_dir).read(spark))


REJECTION_REASONS_SQL = rf"""{sql.WITH_MESSAGES}
SELECT topic_partition, msg_offset, decode(msg_key) AS sender,
    CASE WHEN regexp_full_match(coalesce(raw_value, ''), '[ \t\r\n]*') THEN 'empty_payload'
        WHEN payload IS NOT NULL THEN 'missing_transaction_id' ELSE 'parse_failed' END AS reason,
    coalesce(octet_length(msg_value), 0) AS payload_bytes
FROM decoded WHERE transaction_id IS NULL"""


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Recover and flag transactions from dead letters with double-encoded or array-wrapped payloads."""
    workspace = Workspace(spark, work_dir)
    recovered = workspace.table("recovered")
    dead_letters = repartition_small_input(DEAD_LETTER_LOG.read(spark, data_dir))
    replay_letters(recovered, workspace.table("quarantine"), dead_letters, rules)
    return recovered.read().select(
        "transaction_id", "letter_id", "user_id", "amount", "event_time", *FLAG_COLUMNS
    )


RECOVERED_TRANSACTIONS_SQL = f"""
WITH letters AS (SELECT letter_id, ({sql.json_of_type("envelope")}) ->> 'raw_message' AS message FROM dlq_backlog),
lists AS (
    SELECT letter_id, coalesce(
        json_extract({sql.json_of_type("message", "ARRAY")}, '$[*]')::VARCHAR[],
        [coalesce(({sql.json_of_type("message", "VARCHAR")}) ->> '$', message)]) AS texts
    FROM letters),
candidates AS (SELECT letter_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM lists),
decoded AS (SELECT *, {sql.PAYLOAD_FIELDS} FROM (SELECT *, {sql.json_of_type("text")} AS payload FROM candidates))
SELECT transaction_id, letter_id, user_id, amount, event_time, {sql.FLAGS}
FROM decoded WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY letter_id, place) = 1"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic, which the consumer silently skips."""
    return audit.find_offset_gaps(MESSAGES.read(spark, data_dir))


OFFSET_GAPS_SQL = """
SELECT topic_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER log - 1 AS missing_count,
    lag(broker_time) OVER log AS time_before, broker_time AS time_after
FROM txn_messages WINDOW log AS (PARTITION BY topic_partition ORDER BY msg_offset) QUALIFY missing_count > 0"""


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message counts per partition and hour."""
    return audit.reconcile_ingest(archived_topic(data_dir).read(spark))


INGEST_RECONCILIATION_SQL = f"""{sql.WITH_MESSAGES}
SELECT topic_partition, time_bucket(INTERVAL 1 HOUR, broker_time) AS hour_start, count(*) AS message_count,
    count(transaction_id) AS accepted_count, count(*) - count(transaction_id) AS rejected_count,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(transaction_id) FILTER (user_id IS NULL) AS no_user,
    count(transaction_id) FILTER (amount IS NULL) AS no_amount,
    count(transaction_id) FILTER (country IS NULL) AS no_country,
    count(transaction_id) FILTER (event_time IS NULL) AS no_event_time,
    count(transaction_id) FILTER (user_avg_amount IS NULL) AS no_average
FROM decoded GROUP BY ALL"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types observed in payloads to detect schema drift."""
    return audit.profile_payload_fields(archived_topic(data_dir).read(spark))


FIELD_CENSUS_SQL = f"""{sql.WITH_MESSAGES}
SELECT key AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    key IN ('transaction_id', 'user_id', 'amount', 'currency', 'merchant_id', 'merchant_category',
        'country', 'city', 'timestamp', 'is_fraud', 'fraud_type', 'user_avg_amount') AS in_schema
FROM decoded, json_each(payload) GROUP BY ALL"""


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure topic partition skew from keying by user, and report each partition's most frequent key."""
    return audit.measure_partition_skew(MESSAGES.read(spark, data_dir))


PARTITION_BALANCE_SQL = """
SELECT topic_partition, count(*) AS message_count, count(DISTINCT msg_key) AS sender_count,
    decode(first(msg_key ORDER BY sent DESC, msg_key)) AS busiest_sender,
    nullif(max(sent), 0) / count(*) AS busiest_share
FROM (SELECT *, count(msg_key) OVER (PARTITION BY topic_partition, msg_key) AS sent FROM txn_messages)
GROUP BY ALL"""


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, distinguishing redeliveries from IDs reused with different content."""
    return audit.find_duplicate_ids(EVENTS.read(spark, data_dir))


DUPLICATE_IDS_SQL = f"""
SELECT transaction_id, count(*) AS row_count, count(DISTINCT ({sql.EVENT_FIELDS})) AS version_count,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM txn_events GROUP BY ALL HAVING row_count > 1"""

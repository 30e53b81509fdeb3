"""DuckDB SQL fragments shared by the ``_SQL`` statements of several queries."""

HIGH_AMOUNT = "coalesce(amount > 1000, false)"
GEO_ANOMALY = "coalesce(country IN ('NG', 'RU', 'KP', 'IR'), false)"
AMOUNT_SPIKE = "coalesce(amount > 3 * user_avg_amount, false)"
FLAGGED = f"({HIGH_AMOUNT} OR {GEO_ANOMALY} OR {AMOUNT_SPIKE})"
FLAGS = f"{HIGH_AMOUNT} AS fraud_flag, {GEO_ANOMALY} AS geo_flag, {AMOUNT_SPIKE} AS amount_spike_flag"
FLAGS_AND_REASONS = f"""
    {HIGH_AMOUNT} AS fraud_flag, if(fraud_flag, 'high_amount', NULL) AS fraud_reason,
    {GEO_ANOMALY} AS geo_flag, if(geo_flag, 'high_risk_country', NULL) AS geo_reason,
    {AMOUNT_SPIKE} AS amount_spike_flag,
    if(amount_spike_flag, 'amount_spike_3x_average', NULL) AS amount_spike_reason"""
SEVERITY = "if(rule_name = 'geo_anomaly', 'MEDIUM', 'HIGH')"

EVENT_FIELDS = """transaction_id, user_id, amount, currency, merchant_id, merchant_category,
    country, city, event_time, is_fraud, fraud_type, user_avg_amount"""
CENTS = (
    "CAST(CAST(if(isfinite(amount), amount, NULL) AS DECIMAL(26, 2)) * 100 AS HUGEINT)"
)
WINDOW_START = (
    "time_bucket(INTERVAL 5 MINUTE, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')"
)
IN_VELOCITY_ALERT = (
    f"(count(event_time) OVER (PARTITION BY user_id, {WINDOW_START}) > 5)"
)
TIMED_EVENTS = "(FROM txn_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"


def utc_date(timestamp_expr: str) -> str:
    """Build an expression that converts a timestamp to its UTC date."""
    return f"CAST(({timestamp_expr}) AT TIME ZONE 'UTC' AS DATE)"


def known_country(country_expr: str = "country") -> str:
    """Build an expression that trims and uppercases a country code, yielding null if it is blank."""
    return f"nullif(upper(trim({country_expr}, ' ')), '')"


def rule_matches(source: str) -> str:
    """Build a subquery that returns each source row once per row-level rule it matches."""
    return f"""(
        SELECT *, 'high_amount' AS rule_name FROM {source} WHERE {HIGH_AMOUNT}
        UNION ALL SELECT *, 'geo_anomaly' FROM {source} WHERE {GEO_ANOMALY}
        UNION ALL SELECT *, 'amount_spike' FROM {source} WHERE {AMOUNT_SPIKE})"""


def velocity_windows(source: str) -> str:
    """Build a subquery for the tumbling windows in which a user has more than five rows."""
    return f"""(
        SELECT *, window_start + INTERVAL 5 MINUTE AS window_end FROM (
            SELECT user_id, count(*) AS transaction_count, {WINDOW_START} AS window_start
            FROM {source} WHERE event_time IS NOT NULL GROUP BY ALL HAVING count(*) > 5))"""


def closed_windows(source: str) -> str:
    """Build a subquery for the velocity windows closed by the final watermark of a stream over ``source``."""
    return f"(FROM {velocity_windows(source)} WHERE window_end <= {watermark(source)})"


def watermark(source: str) -> str:
    """Build a scalar subquery for the watermark: the latest event time minus ten minutes."""
    return f"(SELECT max(event_time) - INTERVAL 10 MINUTE FROM {source})"


def alerts(source: str, windows: str) -> str:
    """Build a subquery for unified alerts, without the ``alert_id`` and ``triggered_at`` columns."""
    return f"""(
        SELECT transaction_id, user_id, rule_name, {SEVERITY} AS severity,
            NULL::TIMESTAMPTZ AS window_start, NULL::TIMESTAMPTZ AS window_end
        FROM {rule_matches(source)}
        UNION ALL SELECT NULL, user_id, 'velocity_fraud', 'HIGH', window_start, window_end FROM {windows})"""


def json_of_type(text: str, json_type: str = "OBJECT") -> str:
    """Build an expression that parses ``text`` as JSON, yielding null if it is invalid or not of ``json_type``."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = '{json_type}' THEN {text}::JSON END END"


def _json_number(field: str) -> str:
    return f"""CASE WHEN json_type(payload, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR (payload ->> '{field}') IN ('NaN', 'Infinity', '-Infinity') THEN (payload ->> '{field}')::DOUBLE END"""


# Select list that extracts the event fields from the JSON column "payload".
PAYLOAD_FIELDS = rf"""
    payload ->> 'transaction_id' AS transaction_id, payload ->> 'user_id' AS user_id,
    {_json_number("amount")} AS amount, payload ->> 'currency' AS currency,
    payload ->> 'merchant_id' AS merchant_id, payload ->> 'merchant_category' AS merchant_category,
    payload ->> 'country' AS country, payload ->> 'city' AS city,
    TRY_CAST(CASE
        WHEN regexp_full_match(payload ->> 'timestamp', '[\d-]{{10}} [\d:]{{8}}(\.\d+)?')
            THEN (payload ->> 'timestamp') || '+00'
        WHEN regexp_full_match(payload ->> 'timestamp', '[\d-]{{10}}T[\d:]{{8}}(\.\d+)?(Z|[+-][\d:]+)')
            THEN payload ->> 'timestamp'
    END AS TIMESTAMPTZ) AS event_time,
    CASE WHEN json_type(payload, '$.is_fraud') = 'BOOLEAN' THEN (payload ->> 'is_fraud')::BOOLEAN END AS is_fraud,
    payload ->> 'fraud_type' AS fraud_type, {_json_number("user_avg_amount")} AS user_avg_amount"""

# WITH clause that defines the CTEs "decoded" (all messages) and "accepted" (those with a transaction ID).
WITH_MESSAGES = f"""
WITH texts AS (SELECT *, decode(msg_value) AS raw_value FROM txn_messages),
decoded AS MATERIALIZED (
    SELECT *, {PAYLOAD_FIELDS} FROM (SELECT *, {json_of_type("raw_value")} AS payload FROM texts)),
accepted AS (FROM decoded WHERE transaction_id IS NOT NULL)"""

"""Dead-letter handling: wrap rejected messages, classify rejections and recover valid transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import present
from paysieve.functions.wire import (
    is_json_object,
    parse_json,
    decode_utf8,
    extract_json_objects,
)
from paysieve.operators.decode import (
    decode_messages,
    decode_payloads,
    build_event_schema,
)
from paysieve.schemas import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS

PARSE_FAILED = "parse_failed"
EMPTY_PAYLOAD = "empty_payload"
MISSING_TRANSACTION_ID = "missing_transaction_id"


def rejection_reason() -> Column:
    """Classify why no transaction id could be decoded from a rejected message's ``raw_value``."""
    payload = F.col("raw_value")
    return (
        F.when(
            payload.isNull() | (F.btrim(payload, F.lit(" \t\r\n")) == ""), EMPTY_PAYLOAD
        )
        .when(is_json_object(payload), MISSING_TRANSACTION_ID)
        .otherwise(PARSE_FAILED)
    )


def dead_letters(decoded: DataFrame, detailed: bool = False) -> DataFrame:
    """Return each rejected message's position and ``value``, a JSON envelope containing its raw payload.

    The reason is always ``parse_failed`` unless ``detailed`` is set.
    """
    envelope = F.struct(
        F.col("raw_value").alias("raw_message"),
        F.current_timestamp().alias("failed_at"),
        (rejection_reason() if detailed else F.lit(PARSE_FAILED)).alias("reason"),
    )
    value = F.to_json(envelope, {"ignoreNullFields": "true", "timeZone": "UTC"})
    return decoded.filter(~F.col("accepted")).select(
        value.alias("value"), *MESSAGE_POSITION_COLUMNS, "broker_time"
    )


def parse_envelope(envelope_col: str) -> Column:
    """Parse a dead-letter envelope into ``raw_message``, ``failed_at`` and ``reason``."""
    return parse_json(
        envelope_col, "raw_message string, failed_at timestamp, reason string"
    )


def explain_rejections(messages: DataFrame) -> DataFrame:
    """Return one row per rejected message, with its sender, rejection reason and payload size."""
    return (
        decode_messages(messages, build_event_schema())
        .filter(~F.col("accepted"))
        .select(
            *MESSAGE_POSITION_COLUMNS,
            decode_utf8("msg_key").alias("sender"),
            rejection_reason().alias("reason"),
            F.coalesce(F.octet_length("msg_value"), F.lit(0))
            .cast("long")
            .alias("payload_bytes"),
        )
    )


def decode_dead_letters(dlq_records: DataFrame) -> DataFrame:
    """Decode the events in dead letters, including array-wrapped and double-encoded events.

    Returns ``letter_id``, ``position`` within the dead letter and the event fields. A dead letter with no
    events still yields a row, with a null ``transaction_id``. Only each dead letter's first row has ``envelope``.
    """
    payload = F.when(
        is_json_object("envelope"), parse_envelope("envelope")["raw_message"]
    )
    objects = dlq_records.withColumn("_text", payload).select(
        "letter_id",
        "envelope",
        F.posexplode_outer(extract_json_objects(F.col("_text"))).alias(
            "position", "_object"
        ),
    )
    envelope = F.when(F.coalesce("position", F.lit(0)) == 0, F.col("envelope"))
    return decode_payloads(objects.withColumn("envelope", envelope), "_object").drop(
        "_object"
    )


def recover_transactions(decoded: DataFrame) -> DataFrame:
    """Deduplicate decoded events by transaction id, keeping the first occurrence in the earliest dead letter."""
    record = F.struct(
        "letter_id", *(name for name in EVENT_FIELDS if name != "transaction_id")
    )
    return (
        decoded.filter(present("transaction_id"))
        .groupBy("transaction_id")
        .agg(F.min_by(record, F.struct("letter_id", "position")).alias("first"))
        .select("transaction_id", "first.*")
    )


def find_unrecoverable_dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the id and full envelope of each dead letter that contains no event with a transaction id."""
    return (
        decoded.groupBy("letter_id")
        .agg(
            F.count("transaction_id").alias("recovered"),
            F.max(F.when(F.col("transaction_id").isNull(), F.col("envelope"))).alias(
                "envelope"
            ),
        )
        .filter(F.col("recovered") == 0)
        .drop("recovered")
    )

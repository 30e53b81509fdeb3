"""Data quality checks on topic messages: missing, duplicate, incomplete and unexpected data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.times import HOUR, floor_time
from paysieve.functions.values import present
from paysieve.functions.wire import infer_field_types, json_type, decode_utf8
from paysieve.operators.decode import decode_messages, build_event_schema
from paysieve.schemas import EVENT_FIELDS, json_field_name

# Maps each null-count report column to the rule input field it checks.
_RULE_INPUTS = {
    "no_user": "user_id",
    "no_amount": "amount",
    "no_country": "country",
    "no_event_time": "event_time",
    "no_average": "user_avg_amount",
}


def find_offset_gaps(messages: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each topic partition.

    Offsets are unique within a partition, so ``block_size`` bounds the work per task. Gaps that
    cross a block boundary are detected from the first and last message of each block.
    """
    block = F.expr(f"msg_offset div {int(block_size)}").alias("block")
    blocks = messages.select("topic_partition", block, "msg_offset", "broker_time")
    message = F.struct("msg_offset", "broker_time")
    block_bounds = blocks.groupBy("topic_partition", "block").agg(
        F.min(message).alias("first"), F.max(message).alias("last")
    )
    intra_block_gaps = _find_gaps_between_spans(
        blocks, message, "topic_partition", "block"
    )
    inter_block_gaps = _find_gaps_between_spans(
        block_bounds.select("topic_partition", "first.*", "last"),
        F.col("last"),
        "topic_partition",
    )
    return intra_block_gaps.unionByName(inter_block_gaps)


def _find_gaps_between_spans(
    spans: DataFrame, last_message: Column, *partition_cols: str
) -> DataFrame:
    """Find offset gaps between each span's first message and the previous span's last message."""
    offset_window = Window.partitionBy(*partition_cols).orderBy("msg_offset")
    previous_offset = F.col("before.msg_offset")
    current_offset = F.col("msg_offset")
    return (
        spans.withColumn("before", F.lag(last_message).over(offset_window))
        .filter(current_offset - previous_offset > 1)
        .select(
            "topic_partition",
            (previous_offset + 1).alias("first_missing"),
            (current_offset - 1).alias("last_missing"),
            (current_offset - previous_offset - 1).alias("missing_count"),
            F.col("before.broker_time").alias("time_before"),
            F.col("broker_time").alias("time_after"),
        )
    )


def reconcile_ingest(messages: DataFrame) -> DataFrame:
    """Report volume, rejections and accepted messages with null rule inputs, per partition and hour."""
    accepted = F.col("accepted")
    return (
        decode_messages(messages, build_event_schema(*_RULE_INPUTS.values()))
        .groupBy("topic_partition", floor_time("broker_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(accepted).alias("accepted_count"),
            F.count_if(~accepted).alias("rejected_count"),
            F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).alias(
                "payload_bytes"
            ),
            *(
                F.count_if(accepted & F.col(field).isNull()).alias(name)
                for name, field in _RULE_INPUTS.items()
            ),
        )
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Report the message count and first and last seen times per top-level field name and JSON type."""
    fields = F.explode_outer(infer_field_types(decode_utf8("msg_value")))
    return (
        messages.select("broker_time", fields.alias("field_name", "example"))
        .filter(present("field_name"))
        .groupBy("field_name", json_type("example").alias("json_type"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn(
            "in_schema",
            F.col("field_name").isin([json_field_name(name) for name in EVENT_FIELDS]),
        )
    )


def measure_partition_skew(messages: DataFrame) -> DataFrame:
    """Report each topic partition's message count and the share from its most frequent key (sender).

    Adding partitions cannot fix skew caused by a single hot key. Ties go to the smallest key.
    """
    has_key = present("sender")
    hot_key = F.min(F.when(has_key, F.struct(-F.col("messages"), "sender")))
    return (
        messages.groupBy("topic_partition", decode_utf8("msg_key").alias("sender"))
        .agg(F.count("*").alias("messages"))
        .groupBy("topic_partition")
        .agg(
            F.sum("messages").alias("message_count"),
            F.count("sender").alias("sender_count"),
            hot_key["sender"].alias("busiest_sender"),
            (F.max(F.when(has_key, F.col("messages"))) / F.sum("messages")).alias(
                "busiest_share"
            ),
        )
    )


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Find transaction ids stored more than once. A ``version_count`` of 1 means all event fields are identical."""
    return (
        events.groupBy(*EVENT_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
        .groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("first").alias("first_received_at"),
            F.max("last").alias("last_received_at"),
        )
        .filter(F.col("row_count") > 1)
    )

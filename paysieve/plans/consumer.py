"""Queries that run the producer and consumer against the archived topic."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.wire import decode_utf8
from paysieve.maintenance.outputs import (
    DATE_COLUMNS,
    DEAD_LETTERS,
    OUTPUT_NAMES,
    TRANSACTIONS,
    UNIFIED_ALERTS,
    VELOCITY_ALERTS,
    Outputs,
    backfill,
)
from paysieve.operators.alerts import ALERT_COLUMNS
from paysieve.operators.dead_letters import parse_envelope
from paysieve.operators.decode import decode_messages, build_event_schema
from paysieve.operators.publishing import encode_messages
from paysieve.operators.rules import FLAG_AND_REASON_COLUMNS, FLAG_COLUMNS
from paysieve.operators.velocity import VELOCITY_COLUMNS
from paysieve.plans import sql_parts as sql
from paysieve.schemas import EVENT_FIELDS
from paysieve.sources.datasets import EVENTS, archived_topic
from paysieve.sources.files import repartition_small_input
from paysieve.sources.topics import EARLIEST, ArchiveTopic, JsonLinesTopic, Topic
from paysieve.sources.workspace import Workspace
from paysieve.streaming.consumer import Consumer, ConsumerConfig
from paysieve.streaming.runner import StreamRun, running
from paysieve.streaming.sender import send_events


def _consume(
    workspace: Workspace, source: Topic, rules: RuleConfig, *names: str
) -> dict[str, DataFrame]:
    """Consume new messages from the topic into the named output tables, and return their contents."""
    outputs = Outputs.under(workspace.root, names, rules=rules)
    consumer = Consumer(
        workspace.spark,
        ConsumerConfig(source, outputs, StreamRun(workspace.checkpoint), EARLIEST),
    )
    consumer.run()
    return {name: table.read() for name, table in consumer.tables.items()}


def _row_counts(outputs: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = [
        df.select(F.lit(name).alias("output_name"), "*") for name, df in outputs.items()
    ]
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy(*labeled_dfs[0].columns)
        .agg(F.count("*").alias("row_count"))
    )


def consume_transactions_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the full consumer and count rows per user in each of its four outputs."""
    output_dfs = _consume(
        Workspace(spark, work_dir), archived_topic(data_dir), rules, *OUTPUT_NAMES
    )
    output_dfs[DEAD_LETTERS] = output_dfs[DEAD_LETTERS].withColumn(
        "user_id", F.lit(None).cast("string")
    )
    return _row_counts({name: df.select("user_id") for name, df in output_dfs.items()})


OUTPUT_ROWS_PER_USER_SQL = f"""{sql.WITH_MESSAGES}, closed AS {sql.closed_windows("accepted")}
SELECT output_name, user_id, count(*) AS row_count FROM (
    SELECT 'transactions' AS output_name, user_id FROM accepted
    UNION ALL SELECT 'velocity_alerts', user_id FROM closed
    UNION ALL SELECT 'unified_alerts', user_id FROM {sql.alerts("accepted", "closed")}
    UNION ALL SELECT 'dead_letters', NULL FROM decoded WHERE transaction_id IS NULL)
GROUP BY ALL"""


def consume_live_topic(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Simulate a deployment: run the long-running consumer until it is idle, then count rows per output.

    Dead letters are published to a topic. Directories stand in for both topics; use
    ``paysieve consume`` to run the same consumer against a broker.
    """
    workspace = Workspace(spark, work_dir)
    config = ConsumerConfig(
        source=archived_topic(data_dir),
        outputs=Outputs.under(
            workspace.root, (TRANSACTIONS, VELOCITY_ALERTS, UNIFIED_ALERTS), rules=rules
        ),
        run=StreamRun(workspace.checkpoint, trigger=timedelta(0)),
        start_position=EARLIEST,
        dead_letter_topic=ArchiveTopic(workspace.path("dead_letter_topic")),
    )
    consumer = Consumer(spark, config)
    with running(consumer.start()) as query:
        query.processAllAvailable()
    output_dfs = {name: table.read() for name, table in consumer.tables.items()}
    output_dfs[DEAD_LETTERS] = config.dead_letter_topic.read(spark)
    return _row_counts({name: df.select() for name, df in output_dfs.items()})


OUTPUT_ROWS_SQL = f"""{sql.WITH_MESSAGES}, closed AS {sql.closed_windows("accepted")}
SELECT output_name, count(*) AS row_count FROM (
    SELECT if(transaction_id IS NULL, 'dead_letters', 'transactions') AS output_name FROM decoded
    UNION ALL SELECT 'velocity_alerts' FROM closed
    UNION ALL SELECT 'unified_alerts' FROM {sql.alerts("accepted", "closed")})
GROUP BY ALL"""


def flagged_transactions_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream the topic into the accepted transactions table, with raw payloads, flags and reasons."""
    output_dfs = _consume(
        Workspace(spark, work_dir), archived_topic(data_dir), rules, TRANSACTIONS
    )
    return output_dfs[TRANSACTIONS].select(
        *EVENT_FIELDS, "raw_value", *FLAG_AND_REASON_COLUMNS
    )


FLAGGED_MESSAGES_SQL = f"""{sql.WITH_MESSAGES}
SELECT {sql.EVENT_FIELDS}, raw_value, {sql.FLAGS_AND_REASONS} FROM accepted"""


def velocity_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream the topic into a table of closed windows that exceed the velocity threshold."""
    output_dfs = _consume(
        Workspace(spark, work_dir), archived_topic(data_dir), rules, VELOCITY_ALERTS
    )
    return output_dfs[VELOCITY_ALERTS].select(*VELOCITY_COLUMNS)


CLOSED_WINDOWS_SQL = (
    f"{sql.WITH_MESSAGES} SELECT * FROM {sql.closed_windows('accepted')}"
)


def unified_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream the topic into a single table of alerts from all four rules."""
    output_dfs = _consume(
        Workspace(spark, work_dir), archived_topic(data_dir), rules, UNIFIED_ALERTS
    )
    return output_dfs[UNIFIED_ALERTS].select(*ALERT_COLUMNS)


STREAMED_ALERT_CONTENTS_SQL = f"""{sql.WITH_MESSAGES}
SELECT * FROM {sql.alerts("accepted", sql.closed_windows("accepted"))}"""


def dead_letters_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream messages with no parseable transaction ID to the dead-letter table, and return the parsed envelopes."""
    output_dfs = _consume(
        Workspace(spark, work_dir),
        archived_topic(data_dir),
        DEFAULT_RULES,
        DEAD_LETTERS,
    )
    return (
        output_dfs[DEAD_LETTERS]
        .select(parse_envelope("value").alias("letter"))
        .select("letter.*")
    )


DEAD_LETTER_CONTENTS_SQL = f"""{sql.WITH_MESSAGES}
SELECT raw_value AS raw_message, 'parse_failed' AS reason FROM decoded WHERE transaction_id IS NULL"""


def backfill_from_archive(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Rebuild all four outputs from the archive in one batch, and count their rows per date."""
    outputs = Outputs.under(Workspace(spark, work_dir).root, rules=rules)
    backfill(outputs, archived_topic(data_dir).read(spark))
    dates_by_output = {
        name: outputs.table(spark, name)
        .read()
        .select(F.col(column).alias("output_date"))
        for name, column in DATE_COLUMNS.items()
    }
    return _row_counts(dates_by_output)


OUTPUT_ROWS_PER_DATE_SQL = f"""{sql.WITH_MESSAGES}, windows AS {sql.velocity_windows("accepted")}
SELECT output_name, {sql.utc_date("moment")} AS output_date, count(*) AS row_count FROM (
    SELECT 'transactions' AS output_name, event_time AS moment FROM accepted
    UNION ALL SELECT 'velocity_alerts', window_start FROM windows
    UNION ALL SELECT 'unified_alerts', window_start FROM windows
    UNION ALL SELECT 'unified_alerts', event_time FROM {sql.rule_matches("accepted")}
    UNION ALL SELECT 'dead_letters', broker_time FROM decoded WHERE transaction_id IS NULL)
GROUP BY ALL"""


def publish_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the valid stored payments as JSON messages keyed by user, and read the topic back."""
    topic = ArchiveTopic(Workspace(spark, work_dir).path("topic"))
    send_events(topic, repartition_small_input(EVENTS.read(spark, data_dir)))
    published_df = decode_messages(topic.read(spark), build_event_schema())
    return published_df.select(
        "transaction_id",
        *(decode_utf8(name).alias(name) for name in ("msg_key", "msg_value")),
    )


def publish_consume_round_trip(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Export all stored payments as JSON Lines and consume them. The round trip preserves every field."""
    workspace = Workspace(spark, work_dir)
    messages_df = encode_messages(repartition_small_input(EVENTS.read(spark, data_dir)))
    topic = JsonLinesTopic(
        workspace.made_once(
            "lines", lambda path: JsonLinesTopic(path).publish(messages_df)
        )
    )
    return _consume(workspace, topic, rules, TRANSACTIONS)[TRANSACTIONS].select(
        *EVENT_FIELDS, *FLAG_COLUMNS
    )


FLAGGED_EVENTS_SQL = f"SELECT {sql.EVENT_FIELDS}, {sql.FLAGS} FROM txn_events"

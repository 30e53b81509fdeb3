"""Consume raw messages and write flagged transactions, both alert tables and dead letters.

A single streaming query feeds all outputs, so they share topic offsets and velocity state, and a
failure in any output fails the whole job with that error. Each table tracks the micro-batches it
has committed, so it resumes where it left off after a restart.

Row-level rules are evaluated regardless of lateness; only the velocity rule drops late messages.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial, reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.config import RuleConfig, parse_duration
from paysieve.functions.times import add_duration
from paysieve.maintenance.alerts import with_window_date
from paysieve.maintenance.outputs import (
    DEAD_LETTERS,
    TRANSACTIONS,
    UNIFIED_ALERTS,
    VELOCITY_ALERTS,
    Outputs,
)
from paysieve.operators.decode import (
    decode_accepted_transactions,
    decode_messages,
    build_event_schema,
)
from paysieve.operators.rules import ROW_RULES
from paysieve.operators.velocity import VELOCITY_COLUMNS, detect_velocity_windows
from paysieve.session import cached
from paysieve.sources.files import HadoopDirectory
from paysieve.sources.tables import (
    IdempotencyKey,
    check_table_requirements,
    repartition_for_write,
)
from paysieve.sources.topics import EARLIEST, LATEST, Topic, topic_from_mapping
from paysieve.streaming.runner import StreamRun, await_streams

logger = logging.getLogger(__name__)

# Observed metric names in the query progress, for each micro-batch's latest arrival time and per-output statistics.
ARRIVALS = "arrivals"
FINDINGS = "findings"

_ALERT_FIELDS = ("user_id", "amount", "country", "event_time", "user_avg_amount")
_AVAILABLE_NOW = "available_now"

# Checkpoint marker file recording that the start position was applied, even if no message has arrived yet.
_STARTED = "started"


@dataclass(frozen=True)
class ConsumerConfig:
    """Source, output and run settings for a consumer."""

    source: Topic
    outputs: Outputs
    run: StreamRun
    # Applies to the first start only; checkpointed offsets always take precedence.
    start_position: str = LATEST
    # Additional sink for dead letters. Unlike a table, a topic may receive duplicates after a failure.
    # Duplicates share a key: the source message's partition and offset.
    dead_letter_topic: Topic | None = None
    # If set, the velocity rule ignores events whose event time exceeds their broker time by more than this.
    # Otherwise a single far-future event advances the watermark and closes every window up to that time.
    max_clock_lead: timedelta | None = None

    def __post_init__(self) -> None:
        if self.start_position not in (EARLIEST, LATEST):
            raise ValueError(f"start_position must be {EARLIEST!r} or {LATEST!r}")
        if not self.outputs.paths and not self.dead_letter_topic:
            raise ValueError("the consumer has no output")

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> ConsumerConfig:
        """Build from the content of a configuration file such as ``conf/consumer.yaml``."""
        kwargs = dict(settings)
        trigger = kwargs.pop("trigger", "0 seconds")
        dead_letter_topic = kwargs.pop("dead_letter_topic", None)
        if "max_clock_lead" in kwargs:
            kwargs["max_clock_lead"] = parse_duration(kwargs["max_clock_lead"])
        return cls(
            source=topic_from_mapping(kwargs.pop("source")),
            outputs=Outputs(
                **kwargs.pop("outputs"),
                rules=RuleConfig.from_mapping(kwargs.pop("rules", None) or {}),
            ),
            run=StreamRun(
                kwargs.pop("checkpoint"),
                None if trigger == _AVAILABLE_NOW else parse_duration(trigger),
            ),
            dead_letter_topic=(
                topic_from_mapping(dead_letter_topic) if dead_letter_topic else None
            ),
            **kwargs,
        )


class Consumer:
    """Runs the streaming query for a :class:`ConsumerConfig`. ``tables`` maps output names to tables."""

    def __init__(self, spark: SparkSession, config: ConsumerConfig) -> None:
        self.spark = spark
        self.config = config
        self.tables = {
            name: config.outputs.table(spark, name) for name in config.outputs.paths
        }
        is_accepted = F.col("accepted")
        is_closed_window = F.col("closed_window").isNotNull()
        violation_count = sum(
            rule.matches(config.outputs.rules).cast("int") for rule in ROW_RULES
        )
        row_counts = {
            TRANSACTIONS: is_accepted.cast("int"),
            VELOCITY_ALERTS: is_closed_window.cast("int"),
            UNIFIED_ALERTS: F.when(is_closed_window, 1).when(
                is_accepted, violation_count
            ),
            DEAD_LETTERS: (~is_accepted).cast("int"),
        }
        enabled_outputs = (
            {*self.tables, DEAD_LETTERS}
            if config.dead_letter_topic
            else set(self.tables)
        )
        # For each enabled output, the number of rows that a decoded message or closed window produces.
        self._yields = {
            name: row_count
            for name, row_count in row_counts.items()
            if name in enabled_outputs
        }
        self._has_windows = not enabled_outputs.isdisjoint(
            [VELOCITY_ALERTS, UNIFIED_ALERTS]
        )

    @property
    def output_names(self) -> list[str]:
        """The names of the outputs written to a table or topic."""
        return list(self._yields)

    def start(self, monitored: bool = False) -> StreamingQuery:
        """Start the query in the background. If ``monitored``, also collect observed metrics for the monitor."""
        config = self.config
        check_table_requirements(*self.tables.values())
        messages = config.source.stream(
            self.spark, config.start_position, at_once=self._has_windows
        )
        if not config.source.can_seek:
            self._take_start_position(messages)
        if not monitored:
            return config.run.each_batch(self._findings(messages), self._store)
        results_df = self._findings(
            messages,
            messages.observe(ARRIVALS, F.max(_arrival_seconds()).alias("newest")),
        )
        metrics = [
            metric
            for name, row_count in self._yields.items()
            for metric in _metrics(name, row_count)
        ]
        return config.run.each_batch(
            results_df.observe(FINDINGS, *metrics), self._store
        )

    def run(self) -> None:
        """Block until the query terminates, propagating any output failure."""
        await_streams(self.start())

    def _take_start_position(self, messages: DataFrame) -> None:
        config = self.config
        checkpoint = HadoopDirectory(self.spark, config.run.checkpoint)
        if checkpoint.exists(_STARTED):
            return
        if config.start_position == LATEST:
            # Run with an always-false filter so the checkpoint marks the backlog as processed without reading it.
            empty_df = self._findings(messages.filter(F.lit(False)))
            await_streams(
                replace(config.run, trigger=None).each_batch(empty_df, self._store)
            )
        checkpoint.create_text(_STARTED, config.start_position)

    def _findings(
        self, messages: DataFrame, observed_df: DataFrame | None = None
    ) -> DataFrame:
        """Union the decoded messages and closed velocity windows that the enabled outputs need.

        If ``observed_df`` is given, only the first branch of the union reads it in place of ``messages``.
        """
        first_input_df = messages if observed_df is None else observed_df
        branches = []
        if self._yields.keys() - {VELOCITY_ALERTS}:
            branches.append(self._decoded(first_input_df))
        if self._has_windows:
            branches.append(
                self._closed_windows(messages if branches else first_input_df)
            )
        results_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), branches
        )
        return results_df.filter(
            reduce(operator.or_, (row_count > 0 for row_count in self._yields.values()))
        )

    def _decoded(self, messages: DataFrame) -> DataFrame:
        """Decode messages, keeping only the fields and raw payloads that the outputs need."""
        outputs = self.config.outputs
        writes_transactions = TRANSACTIONS in self._yields
        pruned_schema = (
            build_event_schema(*_ALERT_FIELDS)
            if UNIFIED_ALERTS in self._yields
            else build_event_schema()
        )
        decoded_df = decode_messages(
            messages, outputs.fields() if writes_transactions else pruned_schema
        ).drop("msg_key", "msg_value")
        if writes_transactions and outputs.keep_raw:
            return decoded_df
        return decoded_df.withColumn(
            "raw_value", F.when(~F.col("accepted"), F.col("raw_value"))
        )

    def _closed_windows(self, messages: DataFrame) -> DataFrame:
        """Return closed velocity windows, each with the earliest ``broker_time`` of its messages."""
        events = decode_accepted_transactions(
            messages, build_event_schema("user_id", "event_time")
        )
        if self.config.max_clock_lead is not None:
            events = events.filter(
                F.col("event_time")
                <= add_duration("broker_time", self.config.max_clock_lead)
            )
        windows = detect_velocity_windows(
            events, self.config.outputs.rules, broker_time=F.min("broker_time")
        )
        return windows.select(
            F.struct(*VELOCITY_COLUMNS).alias("closed_window"), "broker_time"
        )

    def _store(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Write a micro-batch. With multiple outputs, cache it to decode only once and write in parallel."""
        writes = [
            partial(self._append, name, batch_df, idempotency_key)
            for name in self.tables
        ]
        if self.config.dead_letter_topic:
            writes.append(partial(self._publish_letters, batch_df))
        if len(writes) == 1:
            writes[0]()
        else:
            with cached(batch_df), ThreadPoolExecutor(len(writes)) as pool:
                batch_df.count()
                run_write = inheritable_thread_target(self.spark)(lambda write: write())
                for future in [pool.submit(run_write, write) for write in writes]:
                    future.result()
        logger.info("stored micro-batch %d", idempotency_key.number)

    def _append(
        self, name: str, batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        self.tables[name].append(
            repartition_for_write(self.tables[name], self._rows_of(name, batch_df)),
            idempotency_key,
        )

    def _publish_letters(self, batch_df: DataFrame) -> None:
        key = F.concat("topic_partition", F.lit(":"), "msg_offset").alias("msg_key")
        dead_letters = self._rows_of(DEAD_LETTERS, batch_df).select(
            key, F.col("value").alias("msg_value")
        )
        self.config.dead_letter_topic.publish(dead_letters.hint("rebalance"))

    def _rows_of(self, name: str, batch_df: DataFrame) -> DataFrame:
        outputs = self.config.outputs
        if name == TRANSACTIONS:
            return outputs.transactions(batch_df)
        if name == DEAD_LETTERS:
            return outputs.dead_letters(batch_df)
        windows = batch_df.filter(F.col("closed_window").isNotNull()).select(
            "closed_window.*"
        )
        if name == VELOCITY_ALERTS:
            return with_window_date(windows)
        return outputs.unified_alerts(batch_df.filter("accepted"), windows)


def _arrival_seconds() -> Column:
    return F.col("broker_time").cast("double")


def _metrics(output_name: str, row_count: Column) -> list[Column]:
    """Build an output's row count and arrival time metrics per micro-batch. ``old`` is the 5th percentile arrival."""
    arrival_time = F.when(row_count > 0, _arrival_seconds())
    metrics = {
        "rows": F.sum(row_count),
        "newest": F.max(arrival_time),
        "median": F.percentile_approx(arrival_time, 0.5, 100),
        "old": F.percentile_approx(arrival_time, 0.05, 100),
        "oldest": F.min(arrival_time),
    }
    return [metric.alias(f"{output_name}_{name}") for name, metric in metrics.items()]

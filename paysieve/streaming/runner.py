"""Start streaming queries with exactly-once micro-batch writes and await their termination."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from paysieve.functions.times import format_interval
from paysieve.session import scoped_conf
from paysieve.sources.files import HadoopDirectory
from paysieve.sources.tables import (
    IdempotencyKey,
    Table,
    check_table_requirements,
    repartition_for_write,
)

logger = logging.getLogger(__name__)

# Output modes: append each micro-batch to the table, or overwrite the table with the full result.
APPEND = "append"
COMPLETE = "complete"

_ADAPTIVE = "spark.sql.adaptive.enabled"
_POLL_SECONDS = 1
_POLLS_PER_REPORT = 10

BatchWriter = Callable[[DataFrame, IdempotencyKey], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With a ``trigger``, the query runs indefinitely and starts at most one micro-batch per interval.
    Without one, it processes the available data and stops. Each query needs its own checkpoint.
    """

    checkpoint: str
    trigger: timedelta | None = None

    def each_batch(
        self, df: DataFrame, write_batch: BatchWriter, mode: str = APPEND
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its idempotency key.

        After a failure, the last micro-batch is replayed with the same key. In a stateful query,
        ``write_batch`` must consume the entire batch, because that is what commits the state.
        """
        spark = df.sparkSession
        checkpoint = HadoopDirectory(spark, self.checkpoint)
        # Stateful queries disable adaptive query execution, but the batch writes need it to size their tasks.
        batch_conf = {_ADAPTIVE: spark.conf.get(_ADAPTIVE)}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets the batch ids but also gets a new query id, so the key stays unique.
            idempotency_key = IdempotencyKey(
                json.loads(checkpoint.read_text("metadata"))["id"], batch_id
            )
            with scoped_conf(batch_df.sparkSession, batch_conf):
                write_batch(batch_df, idempotency_key)

        trigger_options = (
            {"availableNow": True}
            if self.trigger is None
            else {"processingTime": format_interval(self.trigger)}
        )
        writer = (
            df.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .trigger(**trigger_options)
        )
        return writer.option("checkpointLocation", checkpoint.path).start()

    def write_to(
        self, table: Table, df: DataFrame, mode: str = APPEND
    ) -> StreamingQuery:
        """Start writing a stream to a table in ``APPEND`` or ``COMPLETE`` mode."""
        if mode not in (APPEND, COMPLETE):
            raise ValueError(f"mode must be {APPEND!r} or {COMPLETE!r}")
        check_table_requirements(table)

        def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
            if mode == APPEND:
                table.append(repartition_for_write(table, batch_df), idempotency_key)
            else:
                table.overwrite(repartition_for_write(table, batch_df))

        return self.each_batch(df, write_batch, mode)


class ProgressLog:
    """Returns each micro-batch's progress once and counts the late rows dropped by the watermark."""

    def __init__(self, query: StreamingQuery) -> None:
        self.late_rows = 0
        self._query, self._last_batch = query, -1

    def fresh(self) -> list[StreamingQueryProgress]:
        """Return the progress updates since the last call."""
        updates = [
            progress
            for progress in get_recent_progress(self._query)
            if progress.batchId > self._last_batch
        ]
        for progress in updates:
            self._last_batch = progress.batchId
            if late_count := sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ):
                self.late_rows += late_count
                logger.warning(
                    "micro-batch %d ignored %d rows or windows that came too late",
                    progress.batchId,
                    late_count,
                )
        return updates


def get_recent_progress(query: StreamingQuery) -> list[StreamingQueryProgress]:
    """Return the query's recent micro-batch progress, excluding idle updates."""
    return [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def await_streams(*queries: StreamingQuery) -> int:
    """Wait for all queries to terminate, logging dropped late rows and returning their total count.

    If one query fails, stop the others and raise its error.
    """
    logs, active = list(map(ProgressLog, queries)), list(queries)
    try:
        for poll_count in count(1):
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]
            for log in (
                logs if not active or poll_count % _POLLS_PER_REPORT == 0 else ()
            ):
                log.fresh()
            if not active:
                return sum(log.late_rows for log in logs)
    finally:
        for query in queries:
            query.stop()

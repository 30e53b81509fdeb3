"""Publish events to a topic in batch or streaming mode."""

from __future__ import annotations

import logging
import time
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.operators.publishing import (
    encode_messages,
    is_valid,
    missing_fields,
    with_defaults,
)
from paysieve.sources.tables import IdempotencyKey, Table, repartition_for_write
from paysieve.sources.topics import Topic
from paysieve.streaming.runner import StreamRun

logger = logging.getLogger(__name__)

# Values of the quarantine table's ``outcome`` column.
INVALID = "invalid"
SEND_FAILED = "send_failed"

MAX_RETRIES = 3
_INITIAL_BACKOFF_SECONDS = 0.1
_SEND_ERRORS = (OSError, Py4JJavaError, PySparkException)
_MAX_ERROR_CHARS = 500


class SendReport(NamedTuple):
    """Counts of events that were published, were rejected as invalid, or failed to send."""

    sent: int
    refused: int
    failed: int = 0


def send_events(
    topic: Topic,
    events: DataFrame,
    quarantine: Table | None = None,
    max_retries: int = MAX_RETRIES,
    idempotency_key: IdempotencyKey | None = None,
) -> SendReport:
    """Publish the events that conform to the event model, keyed by user, and return the counts.

    A failed send is retried up to ``max_retries`` times with exponential backoff. Unsent rows are written
    to ``quarantine`` with all their columns plus ``outcome`` and ``error``. Without a quarantine table, the
    error is raised once retries are exhausted. The broker may have accepted some rows from a failed attempt.
    """
    for attempt in range(max_retries + 1):
        try:
            report, error_message = _publish_events(topic, events), None
            break
        except _SEND_ERRORS as error:
            error_message = f"{type(error).__name__}: {error}"[:_MAX_ERROR_CHARS]
            logger.warning("attempt %d to send failed: %s", attempt + 1, error_message)
            if attempt < max_retries:
                time.sleep(_INITIAL_BACKOFF_SECONDS * 2**attempt)
            elif not quarantine:
                raise
    else:
        report = SendReport(
            0, *events.agg(F.count_if(~is_valid()), F.count_if(is_valid())).first()
        )
    if quarantine:
        unsent_df = (
            events if error_message else events.filter(~is_valid())
        ).withColumns(
            {
                "outcome": F.when(is_valid(), SEND_FAILED).otherwise(INVALID),
                "error": F.when(is_valid(), error_message).otherwise(
                    F.concat(F.lit("missing "), missing_fields())
                ),
            }
        )
        quarantine.append(repartition_for_write(quarantine, unsent_df), idempotency_key)
    level = logging.WARNING if report.refused or report.failed else logging.INFO
    logger.log(level, "sent %d events, refused %d, failed to send %d", *report)
    return report


def start_publishing(
    topic: Topic,
    events: DataFrame,
    run: StreamRun,
    quarantine: Table | None = None,
    max_retries: int = MAX_RETRIES,
) -> StreamingQuery:
    """Publish a stream of events. After a failure, events from the last micro-batch may be sent again."""
    return run.each_batch(
        events,
        lambda batch_df, idempotency_key: send_events(
            topic, batch_df, quarantine, max_retries, idempotency_key
        ),
    )


def _publish_events(topic: Topic, events: DataFrame) -> SendReport:
    valid, observation = is_valid(), Observation()
    observed_df = events.observe(
        observation,
        F.count_if(valid).alias("sent"),
        F.count_if(~valid).alias("refused"),
    )
    topic.publish(encode_messages(with_defaults(observed_df.filter(valid))))
    return SendReport(**observation.get)

"""Health metrics for a running consumer: lag, state size and alert latency.

All metrics come from micro-batch progress updates, so reporting never scans a table.
"""

from __future__ import annotations

import json
import time
from collections import Counter
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from paysieve.functions.times import add_micros, get_watermark_offset
from paysieve.maintenance.outputs import UNIFIED_ALERTS, VELOCITY_ALERTS
from paysieve.streaming.consumer import ARRIVALS, FINDINGS, Consumer
from paysieve.streaming.runner import ProgressLog

_STATUS = """output_name string, row_count long, output_lag_seconds double, latency_p50_seconds double,
    latency_p95_seconds double, latency_max_seconds double, is_active boolean, batch_id long, batch_seconds double,
    backlog_messages long, consumer_lag_seconds double, watermark timestamp, state_rows long, state_bytes long,
    late_windows long"""
# Maps each latency column to the observed arrival-time metric it is measured from.
_LATENCIES = {
    "latency_p50_seconds": "median",
    "latency_p95_seconds": "old",
    "latency_max_seconds": "oldest",
}


class ConsumerMonitor:
    """Monitors one consumer run. Spark retains only recent progress, so call :meth:`poll` every few batches."""

    def __init__(self, consumer: Consumer, query: StreamingQuery) -> None:
        self._consumer = consumer
        self._query = query
        self._log = ProgressLog(query)
        self._last: StreamingQueryProgress | None = None
        self._row_counts: Counter[str] = Counter()
        # Latest message arrival time in epoch seconds, both overall and per output.
        self._newest: dict[str, float] = {}
        self._latencies: dict[str, list[float]] = {}

    def poll(self) -> None:
        """Update the metrics from micro-batches completed since the last call."""
        for progress in self._log.fresh():
            self._last = progress
            end_time = datetime.fromisoformat(
                progress.timestamp.replace("Z", "+00:00")
            ).timestamp() + _batch_duration_seconds(progress)
            self._note_arrival(
                ARRIVALS,
                progress.observedMetrics.get(ARRIVALS, Row(newest=None))["newest"],
            )
            metrics = progress.observedMetrics.get(FINDINGS)
            for name in self._consumer.output_names if metrics else ():
                self._row_counts[name] += metrics[f"{name}_rows"] or 0
                self._note_arrival(name, metrics[f"{name}_newest"])
                if metrics[f"{name}_newest"] is not None:
                    self._latencies[name] = [
                        end_time - metrics[f"{name}_{stat}"]
                        for stat in _LATENCIES.values()
                    ]

    def status(self) -> DataFrame:
        """Return one row per configured output, including empty outputs, with totals since the run started.

        ``consumer_lag_seconds`` is 0 when the topic has no backlog, and otherwise the age of the latest
        consumed message; Kafka sources also report ``backlog_messages``. ``output_lag_seconds`` adds the
        gap between that message and the latest one that produced a row in the output. Windows ending after
        ``watermark`` are still open and make up the state. Latencies are measured from the arrival of a row's
        first message to the end of its micro-batch, using the last micro-batch that had rows for the output.
        """
        self.poll()
        schema = StructType.fromDDL(_STATUS)
        reports = map(self._report, self._consumer.output_names)
        structs = [
            F.struct(
                *(
                    F.lit(report.get(c.name)).cast(c.dataType).alias(c.name)
                    for c in schema
                )
            )
            for report in reports
        ]
        watermark_offset = get_watermark_offset(
            self._consumer.config.outputs.rules.velocity_window
        )
        status_df = self._consumer.spark.range(1, numPartitions=1).select(
            F.inline(F.array(*structs))
        )
        return status_df.withColumn(
            "watermark",
            F.when(
                F.unix_micros("watermark") > 0,
                add_micros("watermark", -watermark_offset),
            ),
        )

    def _note_arrival(self, name: str, arrival_time: float | None) -> None:
        if arrival_time is not None:
            self._newest[name] = max(arrival_time, self._newest.get(name, arrival_time))

    def _report(self, name: str) -> dict[str, Any]:
        report = {
            "output_name": name,
            "row_count": self._row_counts[name],
            "is_active": self._query.isActive,
        }
        report |= zip(_LATENCIES, self._latencies.get(name, ()))
        if not (last_progress := self._last):
            return report
        backlog = get_consumer_lag(last_progress)
        latest_arrival = self._newest.get(ARRIVALS)
        is_lagging = (
            self._query.status["isDataAvailable"] if backlog is None else backlog > 0
        )
        lag = (
            time.time() - latest_arrival
            if is_lagging and latest_arrival is not None
            else 0.0
        )
        state_operators = (
            last_progress.stateOperators
            if name in (VELOCITY_ALERTS, UNIFIED_ALERTS)
            else []
        )
        return report | {
            "batch_id": last_progress.batchId,
            "batch_seconds": _batch_duration_seconds(last_progress),
            "backlog_messages": backlog,
            "consumer_lag_seconds": lag,
            "output_lag_seconds": (
                lag + latest_arrival - self._newest[name]
                if latest_arrival and name in self._newest
                else None
            ),
            "watermark": (
                last_progress.eventTime.get("watermark") if state_operators else None
            ),
            "state_rows": sum(op.numRowsTotal for op in state_operators),
            "state_bytes": sum(op.memoryUsedBytes for op in state_operators),
            "late_windows": self._log.late_rows if state_operators else 0,
        }


def get_consumer_lag(progress: StreamingQueryProgress) -> int | None:
    """Return the number of unconsumed messages after this micro-batch, or None without per-partition offsets."""
    for source in json.loads(progress.json)["sources"]:
        latest_offsets, end_offsets = source.get("latestOffset"), source.get(
            "endOffset"
        )
        if isinstance(latest_offsets, dict) and all(
            isinstance(offsets, dict) for offsets in latest_offsets.values()
        ):
            return sum(
                max(0, offset - end_offsets.get(topic, {}).get(partition, 0))
                for topic, offsets in latest_offsets.items()
                for partition, offset in offsets.items()
            )
    return None


def _batch_duration_seconds(progress: StreamingQueryProgress) -> float:
    return progress.durationMs["triggerExecution"] / 1000

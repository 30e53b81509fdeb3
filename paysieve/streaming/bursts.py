"""Streaming queries that detect payment bursts. State is evicted when a window or session closes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.operators.velocity import detect_burst_sessions, detect_velocity_windows
from paysieve.session import scoped_conf
from paysieve.sources.tables import Table
from paysieve.streaming.runner import StreamRun

# The shuffle key is only the user. Merging locally first shuffles a hot key's sessions instead of all its rows.
_MERGE_SESSIONS_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_velocity_alerts(
    events: DataFrame,
    table: Table,
    run: StreamRun,
    rules: RuleConfig = DEFAULT_RULES,
    slide: timedelta | None = None,
) -> StreamingQuery:
    """Append each closed window that exceeds the threshold once. Set ``slide`` for overlapping windows."""
    return run.write_to(table, detect_velocity_windows(events, rules, slide))


def start_burst_sessions(
    events: DataFrame, table: Table, run: StreamRun, rules: RuleConfig = DEFAULT_RULES
) -> StreamingQuery:
    """Append each session that exceeds the threshold once, after it closes."""
    with scoped_conf(events.sparkSession, _MERGE_SESSIONS_BEFORE_SHUFFLE):
        return run.write_to(table, detect_burst_sessions(events, rules))

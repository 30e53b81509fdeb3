"""Streaming query downstream of the consumer that keeps the dashboard overview up to date."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from paysieve.operators.dashboard import compute_weekly_pattern
from paysieve.sources.tables import Table, check_table_requirements
from paysieve.streaming.runner import COMPLETE, StreamRun


def start_weekly_pattern(
    transactions: Table, overview: Table, run: StreamRun
) -> StreamingQuery:
    """Stream the flagged transactions table and overwrite the overview whenever new rows arrive.

    The counts are kept in streaming state, so a restart reads only new transactions.
    """
    check_table_requirements(transactions, overview)
    return run.write_to(
        overview, compute_weekly_pattern(transactions.stream()), COMPLETE
    )

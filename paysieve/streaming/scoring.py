"""Score streaming messages with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paysieve.models.classifier import FraudModel
from paysieve.models.traits import FEATURE_INPUT_FIELDS
from paysieve.operators.decode import decode_accepted_transactions, build_event_schema
from paysieve.schemas import MESSAGE_POSITION_COLUMNS
from paysieve.sources.tables import Table
from paysieve.streaming.runner import StreamRun


def start_scoring(
    messages: DataFrame, model_path: str, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append the ``fraud_score`` of each accepted message, along with its label for later evaluation."""
    scored_df = FraudModel.load(model_path).score(
        decode_accepted_transactions(
            messages, build_event_schema(*FEATURE_INPUT_FIELDS, "is_fraud")
        )
    )
    return run.each_batch(
        scored_df.select(
            *MESSAGE_POSITION_COLUMNS, "transaction_id", "is_fraud", "fraud_score"
        ),
        table.append,
    )

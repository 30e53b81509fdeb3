"""Model training, scoring and user segmentation."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.models.anomaly import AnomalyModel
from paysieve.models.classifier import FraudModel, evaluate_scores, build_triage_queue
from paysieve.models.segments import segment_users
from paysieve.operators.labels import with_verdict
from paysieve.sources.datasets import EVENTS, FRAUD_REPORTS, archived_topic
from paysieve.sources.workspace import Workspace
from paysieve.streaming.runner import StreamRun, await_streams
from paysieve.streaming.scoring import start_scoring

logger = logging.getLogger(__name__)

# Rows received before this timestamp are used for training; the rest are held out for scoring.
HOLDOUT_START = datetime(2025, 3, 24, tzinfo=timezone.utc)


def train_fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    holdout_start: datetime = HOLDOUT_START,
    work_dir: str | None = None,
) -> DataFrame:
    """Train a fraud classifier on labelled history, save it, then score and evaluate the holdout set."""
    workspace = Workspace(spark, work_dir)
    events = EVENTS.read(spark, data_dir)
    is_held_out = F.col("received_at") >= holdout_start
    model = FraudModel.fit(events.filter(~is_held_out))
    model_path = workspace.new_path("model")
    model.save(model_path)
    scores_table = workspace.table("scores")
    metrics_table = workspace.table("quality")
    scored = model.score(events.filter(is_held_out))
    scores_table.overwrite(
        scored.select("transaction_id", "received_at", "is_fraud", "fraud_score")
    )
    metrics_table.overwrite(
        evaluate_scores(scores_table.read()).withColumn("model_path", F.lit(model_path))
    )
    logger.info("quality on later rows: %s", metrics_table.read().first().asDict())
    return scores_table.read()


def score_messages_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on all labelled history, save the model, and score the topic's messages with it.

    Restarts reuse the saved model, so all scores in a table are comparable.
    """
    workspace = Workspace(spark, work_dir)
    model_path = workspace.made_once(
        "model", lambda path: FraudModel.fit(EVENTS.read(spark, data_dir)).save(path)
    )
    scores_table = workspace.table("scores")
    messages = archived_topic(data_dir).stream(spark)
    await_streams(
        start_scoring(
            messages, model_path, scores_table, StreamRun(workspace.checkpoint)
        )
    )
    return scores_table.read()


def alert_triage_model(
    spark: SparkSession,
    data_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Rank recent flagged transactions with a model trained on earlier verdicts, and attach their final verdicts."""
    reports = FRAUD_REPORTS.read(spark, data_dir)
    triage_queue = build_triage_queue(
        EVENTS.read(spark, data_dir), reports, holdout_start, rules
    )
    return with_verdict(triage_queue, reports).select(
        "transaction_id", "received_at", "verdict", "priority"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by transaction frequency, amount and variability."""
    return segment_users(EVENTS.read(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised anomaly model and score each transaction."""
    events = EVENTS.read(spark, data_dir)
    return (
        AnomalyModel.fit(events)
        .score(events)
        .select("transaction_id", "received_at", "is_fraud", "anomaly_score")
    )

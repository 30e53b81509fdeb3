"""Tests for model quality on holdout data and scoring of edge-case rows."""

import numpy as np
import pandas as pd
import pytest

from paysieve.models.anomaly import AnomalyModel
from paysieve.models.classifier import FraudModel
from paysieve.models.segments import SPENDING_FEATURES, segment_users
from paysieve.plans import learning
from paysieve.plans import sql_parts as sql
from paysieve.sources.datasets import EVENTS
from paysieve.sources.workspace import Workspace
from tests.support import (
    collect_sorted_column,
    make_event,
    frame,
    collect_sorted_rows,
    run_sql,
)

HOLDOUT_PREDICATE = f"received_at >= TIMESTAMPTZ '{learning.HOLDOUT_START}'"


def roc_auc(scored, score_col, label_col):
    labelled = pd.DataFrame(
        collect_sorted_rows(scored, score_col, label_col), columns=["score", "label"]
    ).dropna(subset="label")
    fraud_ranks = labelled["score"].rank()[labelled["label"].astype(bool)]
    fraud_count = len(fraud_ranks)
    return (fraud_ranks.sum() - fraud_count * (fraud_count + 1) / 2) / (
        fraud_count * (len(labelled) - fraud_count)
    )


def assert_scores_expected_rows(scored, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert collect_sorted_rows(scored, *expected.column_names) == collect_sorted_rows(
        expected
    )


def test_classifier_holdout_auc_meets_threshold_and_is_reported(
    spark, medium_dir, tmp_path
):
    scored = learning.train_fraud_classifier(
        spark, medium_dir, work_dir=str(tmp_path)
    ).toArrow()
    assert_scores_expected_rows(
        scored,
        f"SELECT transaction_id, received_at, is_fraud FROM txn_events WHERE {HOLDOUT_PREDICATE}",
        medium_dir,
    )
    auc = roc_auc(scored, "fraud_score", "is_fraud")
    assert auc >= 0.85
    assert Workspace(spark, str(tmp_path)).table("quality").read().first()[
        "roc_auc"
    ] == pytest.approx(auc, abs=0.001)


def test_stream_scoring_reuses_saved_model_on_restart(
    spark, medium_dir, tmp_path, monkeypatch
):
    learning.score_messages_stream(spark, medium_dir, str(tmp_path))
    monkeypatch.setattr(
        FraudModel, "fit", lambda *_: pytest.fail("the model was trained again")
    )
    scored = learning.score_messages_stream(spark, medium_dir, str(tmp_path)).toArrow()
    assert_scores_expected_rows(
        scored,
        f"{sql.WITH_MESSAGES} SELECT topic_partition, msg_offset, is_fraud FROM accepted",
        medium_dir,
    )
    assert roc_auc(scored, "fraud_score", "is_fraud") >= 0.85


def test_triage_prioritizes_confirmed_fraud(spark, large_dir):
    queue = learning.alert_triage_model(spark, large_dir).toArrow()
    statement = f"""
        SELECT transaction_id, received_at, (
            SELECT last(r.is_fraud ORDER BY reported_at, report_id) FROM fraud_reports r
            WHERE r.transaction_id = e.transaction_id AND r.is_fraud IS NOT NULL) AS verdict
        FROM txn_events e WHERE {HOLDOUT_PREDICATE} AND {sql.FLAGGED}"""
    assert_scores_expected_rows(queue, statement, large_dir)
    assert roc_auc(queue, "priority", "verdict") >= 0.75


def test_anomaly_scores_rank_fraud_higher(spark, medium_dir):
    scored = learning.anomaly_scores(spark, medium_dir).toArrow()
    assert_scores_expected_rows(
        scored,
        "SELECT transaction_id, received_at, is_fraud FROM txn_events",
        medium_dir,
    )
    assert roc_auc(scored, "anomaly_score", "is_fraud") >= 0.8


@pytest.mark.parametrize(
    "model_class, highest", [(FraudModel, 1), (AnomalyModel, 1000)]
)
def test_scores_edge_case_rows_without_ids_or_labels(
    spark, awkward_dir, model_class, highest
):
    events = EVENTS.read(spark, awkward_dir)
    unlabelled = events.drop("transaction_id", "is_fraud", "fraud_type")
    scores = collect_sorted_column(
        model_class.fit(events).score(unlabelled, "score"), "score"
    )
    assert len(scores) == events.count()
    assert all(0 <= score <= highest for score in scores)


@pytest.mark.parametrize("label", [True, False, None])
def test_score_is_constant_when_training_data_lacks_a_class(spark, label):
    events = frame(
        spark, [make_event(is_fraud=label), make_event(is_fraud=label, amount=9000.0)]
    )
    min_score, max_score = collect_sorted_column(
        FraudModel.fit(events).score(events), "fraud_score"
    )
    assert 0 <= min_score == max_score <= 1


def test_segments_explain_most_of_the_variance(spark, medium_dir):
    users = learning.user_segments(spark, medium_dir).toArrow().to_pandas()
    features = users[list(SPENDING_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(users["segment"]).transform("mean")
    assert users["user_id"].is_unique and set(users["segment"]) <= set(range(6))
    assert (
        np.square(residuals).to_numpy().sum()
        <= 0.4 * np.square(scaled).to_numpy().sum()
    )


@pytest.mark.parametrize("amounts", [[], [5.0, 5.0], [5.0, 5.0, 70.0]])
def test_users_with_identical_features_share_a_segment(spark, amounts):
    events = [
        make_event(user_id=f"user{index}", amount=amount)
        for index, amount in enumerate([*amounts, -1.0, None])
    ]
    users = collect_sorted_rows(
        segment_users(frame(spark, events)), "log_mean", "segment"
    )
    assert [log_mean for log_mean, _ in users] == pytest.approx(
        np.log1p(amounts).tolist()
    )
    assert (
        len(set(users)) == len({segment for _, segment in users}) == len(set(amounts))
    )

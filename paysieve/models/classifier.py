"""Supervised fraud classifier: logistic regression over hashed features and feature crosses.

Feature hashing bounds the model size and avoids collecting a vocabulary. Scoring depends only on
the row itself, so the same saved model works for batch and streaming inference.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.values import present
from paysieve.models.traits import FEATURE_INPUT_FIELDS, feature_hashes_sql
from paysieve.operators.labels import with_verdict
from paysieve.operators.rules import is_flagged
from paysieve.sources.workspace import Workspace

_FEATURES = (
    ("amount",),
    ("ratio_to_average",),
    ("whole_amount",),
    ("category",),
    ("country",),
    ("merchant",),
    ("category", "amount"),
    ("category", "ratio_to_average"),
    ("category", "country"),
    ("whole_amount", "amount"),
)

# Size of the hashed feature space. Increase it for datasets with millions of merchants.
NUM_WEIGHTS = 1 << 17

# L2 regularization strength, in rows: it stabilizes rare features and weakens as the training set grows.
_PRIOR_ROWS = 5.0

# Number of bins used to rank scores, which bounds the number of rows sorted during evaluation.
_NUM_SCORE_BINS = 100_000


@dataclass(frozen=True)
class FraudModel:
    """A fitted fraud classifier and its feature pipeline."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        label_col: str = "is_fraud",
        max_iter: int = 20,
        num_features: int = NUM_WEIGHTS,
    ) -> FraudModel:
        """Train on rows with a non-null boolean ``label_col``. The score is constant if either class is missing."""
        labelled = events.filter(present(label_col)).select(
            *FEATURE_INPUT_FIELDS, F.col(label_col).cast("double").alias("_label")
        )
        row_count, fraud_count = labelled.agg(
            F.count("*"), F.count_if(F.col("_label") == 1)
        ).first()
        tokenizer = SQLTransformer(
            statement=f"SELECT *, {feature_hashes_sql(_FEATURES)} AS _tokens FROM __THIS__"
        )
        hasher = HashingTF(
            inputCol="_tokens", outputCol="_features", numFeatures=num_features
        )
        if 0 < fraud_count < row_count:
            examples = tokenizer.transform(labelled)
        else:
            # One featureless example of each class leaves every weight at zero.
            empty_tokens = F.array().cast("array<int>").alias("_tokens")
            examples = events.sparkSession.range(2).select(
                empty_tokens, F.col("id").alias("_label")
            )
        # Coarse features produce many duplicates, so train on distinct examples weighted by their count.
        weighted_examples = examples.groupBy("_tokens", "_label").agg(
            F.count("*").alias("_copies")
        )
        regression = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="_copies",
            probabilityCol="_probability",
            predictionCol="",
            rawPredictionCol="",
            family="binomial",
            maxIter=max_iter,
            regParam=_PRIOR_ROWS / max(row_count, 1),
            standardization=False,
        )
        # Save and reload to drop the training summary. It references the session and would be serialized into every
        # scoring task, which fails in Spark 4.1 once the session has used an Observation, as the sender does.
        path = Workspace(events.sparkSession).path("regression")
        regression.fit(hasher.transform(weighted_examples)).save(path)
        return cls(
            PipelineModel([tokenizer, hasher, LogisticRegressionModel.load(path)])
        )

    @classmethod
    def load(cls, path: str) -> FraudModel:
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.stages.save(path)

    def score(self, events: DataFrame, output_col: str = "fraud_score") -> DataFrame:
        """Add the estimated probability of fraud, which is never null or NaN."""
        return self.stages.transform(events).select(
            *events.columns, vector_to_array("_probability")[1].alias(output_col)
        )


def evaluate_scores(
    scored: DataFrame, score_col: str = "fraud_score", label_col: str = "is_fraud"
) -> DataFrame:
    """Return one row of classification metrics for labelled rows with scores from 0 to 1.

    ``roc_auc`` gives ties half credit and is null if either class is missing; ``brier`` is the mean squared error.
    """
    score_bins = (
        scored.filter(present(label_col))
        .groupBy(F.round(F.col(score_col) * _NUM_SCORE_BINS).alias("step"))
        .agg(
            F.count_if(F.col(label_col)).cast("double").alias("frauds"),
            F.count_if(~F.col(label_col)).cast("double").alias("honest"),
            F.sum((F.col(score_col) - F.col(label_col).cast("double")) ** 2).alias(
                "squared_error"
            ),
        )
    )
    negatives_below = F.sum("honest").over(Window.orderBy("step")) - F.col("honest") / 2
    positives = F.sum("frauds")
    negatives = F.sum("honest")
    return score_bins.withColumn("outranked", negatives_below).agg(
        F.coalesce(positives + negatives, F.lit(0))
        .cast("long")
        .alias("labelled_count"),
        F.coalesce(positives, F.lit(0)).cast("long").alias("fraud_count"),
        F.try_divide(
            F.sum(F.col("frauds") * F.col("outranked")), positives * negatives
        ).alias("roc_auc"),
        F.try_divide(F.sum("squared_error"), positives + negatives).alias("brier"),
    )


def build_triage_queue(
    events: DataFrame,
    reports: DataFrame,
    since: datetime,
    rules: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Return flagged rows received at or after ``since``, with their fraud probability as ``priority``.

    The model is trained only on verdicts reported before ``since``, never on the rows' own labels.
    """
    flagged = events.filter(is_flagged(rules))
    before_cutoff = F.col("received_at") < since
    model = FraudModel.fit(
        with_verdict(
            flagged.filter(before_cutoff), reports.filter(F.col("reported_at") < since)
        ),
        "verdict",
    )
    return model.score(flagged.filter(~before_cutoff), "priority")

"""Unsupervised anomaly scoring based on how rare a payment's feature values are across all payments.

Implements the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Fitting is a single aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.models.traits import feature_hash_sql
from paysieve.session import materialize

# One histogram per feature; features are assumed to be independent.
_FEATURES = (
    ("category", "amount"),
    ("ratio_to_average",),
    ("country",),
    ("whole_amount",),
)

# Feature values are hashed into this many buckets to bound the size of the broadcast model.
_NUM_HASH_BUCKETS = 1 << 20


def _feature_bucket(aspect: tuple[str, ...]) -> Column:
    return F.pmod(F.expr(feature_hash_sql(aspect)), F.lit(_NUM_HASH_BUCKETS))


@dataclass(frozen=True)
class AnomalyModel:
    """Frequency counts of hashed feature values across ``row_count`` payments."""

    counts: DataFrame
    row_count: int

    @classmethod
    def fit(cls, events: DataFrame) -> AnomalyModel:
        """Build the feature histograms from all rows, ignoring labels."""
        buckets = events.select(
            F.explode(F.array(*map(_feature_bucket, _FEATURES))).alias("_cell")
        )
        counts = materialize(buckets.groupBy("_cell").agg(F.count("*").alias("_seen")))
        return cls(
            counts, (counts.agg(F.sum("_seen")).first()[0] or 0) // len(_FEATURES)
        )

    def score(
        self, events: DataFrame, output_column: str = "anomaly_score"
    ) -> DataFrame:
        """Add each row's negative log-likelihood. Scores are finite, and higher means more anomalous."""
        scored_df = events.withColumn(output_column, F.lit(0.0))
        for feature in _FEATURES:
            neg_log_likelihood = F.ln(
                (self.row_count + 1) / (F.coalesce("_seen", F.lit(0)) + 1)
            )
            scored_df = (
                scored_df.join(
                    F.broadcast(self.counts),
                    _feature_bucket(feature) == F.col("_cell"),
                    "left",
                )
                .withColumn(output_column, F.col(output_column) + neg_log_likelihood)
                .drop("_cell", "_seen")
            )
        return scored_df

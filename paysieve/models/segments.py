"""User segmentation by payment frequency, size and variability."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import finite_or_null, present
from paysieve.session import materialize

SPENDING_FEATURES = ("log_count", "log_mean", "log_range")

# A feature whose standard deviation across users is at most this is constant up to rounding error.
_MIN_STDDEV = 1e-12


def compute_spending_features(events: DataFrame) -> DataFrame:
    """Compute the log-scale count, mean and range of each user's finite, positive amounts."""
    log_amount = F.log1p("amount")
    return (
        events.filter(present("user_id") & (finite_or_null("amount") > 0))
        .groupBy("user_id")
        .agg(
            F.ln(F.count("*")).alias("log_count"),
            F.avg(log_amount).alias("log_mean"),
            (F.max(log_amount) - F.min(log_amount)).alias("log_range"),
        )
    )


def segment_users(events: DataFrame, num_segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each user's spending features and ``segment``, assigned by k-means on the standardized features."""
    features = materialize(compute_spending_features(events))
    moments = features.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in SPENDING_FEATURES)
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(SPENDING_FEATURES, moments)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled:
        return features.withColumn("segment", F.lit(0))
    feature_vectors = features.withColumn("point", array_to_vector(F.array(*scaled)))
    model = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        tol=0.01,
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("point")

"""Customer segmentation based on purchase and claim history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from policylake.scratch import materialize, scratch_scope
from policylake.session import run_together

FEATURE_COLUMNS = ("policy_count", "premium", "claim_count", "incurred")


def build_customer_features(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each policyholder."""
    policy_totals = policies.groupBy("customer_id").agg(
        count("*").alias("policy_count"), F.sum("annual_premium").alias("premium")
    )
    claim_totals = claims.groupBy("customer_id").agg(
        count("*").alias("claim_count"), F.sum("total_incurred").alias("incurred")
    )
    return policy_totals.join(claim_totals, "customer_id", "left").fillna(0)


def with_segments(
    customers: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add ``segment`` using k-means on the log-transformed, standardized ``FEATURE_COLUMNS``.

    The log transform prevents a few very large accounts from dominating the clusters.
    """
    customers = materialize(customers)
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURE_COLUMNS
    ]
    stddevs = customers.agg(*map(stddev_pop, log_features)).first()
    # Centering does not affect distances, so the features are only scaled.
    scaled_features = [
        feature / stddev
        for feature, stddev in zip(log_features, stddevs, strict=True)
        if stddev and stddev > 1e-12
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))

    feature_cols = [f"axis_{i}" for i in range(len(scaled_features))]
    features_df = customers.withColumns(
        dict(zip(feature_cols, scaled_features, strict=True))
    )
    centroids = _fit_centroids(features_df, feature_cols, num_segments, num_runs)
    distances = array(
        *(_squared_distance(feature_cols, centroid) for centroid in centroids)
    )
    nearest_index = array_position("distances", array_min("distances")) - 1
    return features_df.withColumn("distances", distances).select(
        *customers.columns, nearest_index.cast("int").alias("segment")
    )


def _fit_centroids(
    df: DataFrame, feature_cols: list[str], num_segments: int, num_runs: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, as each finds only a local optimum.

    Trains on all distinct feature vectors, weighted by customer count.
    """
    weighted_df = df.groupBy(*feature_cols).agg(count("*").alias("customers"))
    estimators = [
        KMeans(k=num_segments, weightCol="customers", seed=seed, tol=0.005, maxIter=50)
        for seed in range(num_runs)
    ]
    with scratch_scope(df.sparkSession):
        weighted_df = materialize(weighted_df).withColumn(
            "features", array_to_vector(array(*feature_cols))
        )
        models = run_together(
            df.sparkSession,
            *(partial(kmeans.fit, weighted_df) for kmeans in estimators),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _squared_distance(feature_cols: Sequence[str], centroid: Sequence[float]) -> Column:
    diffs = (
        col(name) - coord for name, coord in zip(feature_cols, centroid, strict=True)
    )
    return sum(diff * diff for diff in diffs)

"""Segment users with k-means on their views, likes, messages and active days."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.numeric import sum_columns
from tidewatch.operators import accounts
from tidewatch.workspace import materialize

USAGE_FEATURES = ("views", "likes", "messages", "active_days")
MAX_FIT_ATTEMPTS = 10


def assign(actions: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each user's usage counts and `cluster`. Distances use log-transformed counts."""
    users = materialize(
        accounts.daily_actions(actions)
        .groupBy("user_id")
        .agg(
            *sum_columns("views", "likes", "messages"),
            F.count("*").cast("int").alias("active_days"),
        )
    )
    # Many users have identical counts, so fit on the far fewer distinct rows, weighted by frequency.
    weighted_points = materialize(
        _with_feature_vector(users.groupBy(*USAGE_FEATURES).count())
    )
    effective_k = min(num_clusters, weighted_points.count())
    if effective_k < 2:
        return users.withColumn("cluster", F.lit(0))
    return (
        _fit_kmeans(weighted_points, effective_k)
        .transform(_with_feature_vector(users))
        .drop("features")
    )


def summarize(assignments: DataFrame) -> DataFrame:
    """Return each cluster's `size` and `mean` log-scale vector, in `USAGE_FEATURES` order."""
    centroid = F.array(*(F.avg(F.log1p(name)) for name in USAGE_FEATURES))
    return assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), centroid.alias("mean")
    )


def _fit_kmeans(weighted_points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster",
        initSteps=3,
        maxIter=100,
        tol=0.005,
    )
    for seed in range(MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(weighted_points)
        if all(model.summary.clusterSizes):
            break
    return model


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, USAGE_FEATURES)))
    )

"""Fit small Spark ML models and return them as plain column expressions.

Duplicate training points are first aggregated into one weighted row, which gives the same result
with less work per iteration. Scoring runs as a compiled projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.session import shuffle_partitions, run_concurrently
from martwright.sources.scratch import materialize

# Floating-point sums vary slightly with row order, so round fitted values for reproducibility.
ROUNDING_DECIMALS = 6
CENTROID_DECIMALS = 11

CLUSTERING_SEEDS = (1, 2, 3)
POINTS_PER_PARTITION = 20_000


def standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``. Constant features become 0."""
    feature_stats = df.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in features)
    ).collect()[0]
    scaled = []
    for feature, stats in zip(features, feature_stats, strict=True):
        mean, stddev = (round(value or 0.0, ROUNDING_DECIMALS) for value in stats)
        scaled.append((feature - mean) / stddev if stddev else F.lit(0.0))
    return scaled


def fit_clusters(df: DataFrame, features: Sequence[Column], k: int) -> Column:
    """Fit k-means on standardized features and return each row's 1-based cluster ID.

    Clusters are numbered by their first feature in descending order. Distinct points are
    hash-partitioned and sorted, so the seeded initialization and the result are independent of
    the input layout. With fewer than ``k`` distinct points, each gets its own cluster.
    """
    scaled = standardize_features(df, features)
    points = materialize(df.groupBy(F.array(*scaled).alias("point")).count(), "points")
    distances = [
        sum(F.pow(x - coord, 2) for x, coord in zip(scaled, centroid, strict=True))
        for centroid in sorted(_fit_centroids(points, k), reverse=True)
    ]
    distances = F.array(*distances).cast("array<double>")
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return an expression for the positive-class probability.

    If either class is missing, no model can be fitted and all rows get the smoothed base rate.
    """
    weighted = training_df.groupBy(
        F.array(*features).cast("array<double>").alias("x"),
        label.cast("int").alias("label"),
    )
    weighted = materialize(weighted.count(), "examples")
    label_counts = dict(weighted.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))

    # Regularization is strong for small training sets and weakens as the sample size grows.
    estimator = LogisticRegression(
        weightCol="count", regParam=10 / sum(label_counts.values())
    )
    model = estimator.fit(weighted.withColumn("features", array_to_vector(F.col("x"))))
    weights = model.coefficients.toArray().round(ROUNDING_DECIMALS).tolist()
    log_odds = sum(x * weight for x, weight in zip(features, weights, strict=True))
    return 1 / (1 + F.exp(-(log_odds + round(model.intercept, ROUNDING_DECIMALS))))


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    spark = points.sparkSession
    num_points = points.count()
    if num_points < k:
        # This is the exact optimum, and Spark's k-means fails on so few points.
        return [row.point for row in points.collect()]
    num_partitions = min(
        math.ceil(num_points / POINTS_PER_PARTITION), shuffle_partitions(spark)
    )
    training_df = (
        points.repartition(num_partitions, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(F.col("point")).alias("features"), "count")
    )
    estimators = (
        KMeans(k=k, seed=seed, weightCol="count", tol=0.0) for seed in CLUSTERING_SEEDS
    )
    models = run_concurrently(
        spark, (partial(kmeans.fit, training_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [
        centroid.round(CENTROID_DECIMALS).tolist()
        for centroid in best_model.clusterCenters()
    ]

"""Distributed training of small models: k-means clustering and smoothed rate estimation."""

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMEANS_ATTEMPTS = 5
KMEANS_MAX_STEPS = 60
# Training converges once no centre moves by more than this many standard deviations.
KMEANS_TOLERANCE = 0.01


def standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale the features to zero mean and unit variance over `df`. Constant features become 0."""
    stats = [F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    return [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first()
        )
    ]


def fit_cluster_centres(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    seed: int,
    max_unexplained_ratio: float,
) -> list[tuple[float, ...]]:
    """Fit k-means on standardized features and return up to `k` cluster centres in ascending order.

    K-means can converge to a poor local optimum, so up to `KMEANS_ATTEMPTS` initializations are tried,
    until no cluster is empty and the fraction of unexplained variance is at most `max_unexplained_ratio`.
    If no attempt meets both criteria, the best result is returned with a warning.
    """
    features_df = df.select(array_to_vector(F.array(*features)).alias("features"))
    total_ss = df.agg(F.sum(sum(x * x for x in features))).first()[0]
    if not total_ss:
        return [(0.0,) * len(features)]

    attempts = []
    for attempt in range(KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=k, seed=seed + attempt, maxIter=KMEANS_MAX_STEPS, tol=KMEANS_TOLERANCE
        )
        model = kmeans.setInitSteps(2 + 2 * attempt).fit(features_df)
        num_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        attempts.append(
            (
                num_empty,
                cost,
                sorted(tuple(centre.tolist()) for centre in model.clusterCenters()),
            )
        )
        if not num_empty and cost <= max_unexplained_ratio * total_ss:
            break
    else:
        num_empty, cost, _ = min(attempts)
        message = f"The best start leaves {num_empty} empty clusters and {cost / total_ss:.0%} of the variance."
        warnings.warn(message, stacklevel=2)
    return min(attempts)[-1]


def nearest_centre(
    features: Sequence[Column], centres: Sequence[Sequence[float]]
) -> Column:
    """Return the 0-based index of the centre nearest to the feature vector by Euclidean distance."""
    distances = F.array(
        *(sum((x - c) ** 2 for x, c in zip(features, centre)) for centre in centres)
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def with_learned_rate(
    df: DataFrame,
    label_col: str,
    levels: Sequence[Sequence[str]],
    prior: Column,
    prior_weight: float,
) -> DataFrame:
    """Add `rate`, the estimated probability that `label_col` is true. Training ignores unlabelled rows.

    `levels` lists sets of categorical features, from coarse to fine. A row's rate is the fraction of true
    labels among rows with the same feature values, smoothed towards the previous level's rate with a
    pseudo-count of `prior_weight`. The model uses exact counts, so it is deterministic.
    The features must have low, bounded cardinality because each level's counts are broadcast.
    """
    labelled_df = df.where(F.col(label_col).isNotNull())
    scored_df = df.withColumn("rate", prior)
    for features in levels:
        counts_df = labelled_df.groupBy(*features).agg(
            F.count_if(label_col).alias("_true"), F.count("*").alias("_all")
        )
        smoothed_rate = (F.col("_true") + F.col("rate") * prior_weight) / (
            F.col("_all") + prior_weight
        )
        scored_df = (
            scored_df.join(F.broadcast(counts_df), list(features), "left")
            .withColumn("rate", F.coalesce(smoothed_rate, "rate"))
            .drop("_true", "_all")
        )
    return scored_df

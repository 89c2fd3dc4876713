"""Fit MLlib models and return their predictions as column expressions.

Fitted parameters are rounded so that predictions do not depend on task completion order.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
)

from orderflow.functions.numbers import deterministic_mean, deterministic_sum
from orderflow.operators.joins import skew_join

DECIMALS = 6
REGULARIZATION = 1e-3
# Target encoding smoothing: each category is treated as having this many extra rows at the global mean.
PRIOR_ROWS = 10
MIN_CLUSTERING_TASKS, POINTS_PER_TASK = 8, 500_000


def mean_centre(training_df: DataFrame, label: Column) -> Column:
    """Return `label` minus its mean over the training data."""
    return label - (training_df.agg(deterministic_mean(label)).first()[0] or 0.0)


def fit_target_encoding(
    training_df: DataFrame, key: str, centred_label: Column
) -> DataFrame:
    """Compute `<key>_effect` per `key`: the smoothed mean of a label centred with `mean_centre`.

    This encodes a categorical column of any cardinality as a single feature.
    """
    effect = deterministic_sum(centred_label) / (count(centred_label) + PRIOR_ROWS)
    return training_df.groupBy(key).agg(effect.alias(f"{key}_effect"))


def with_target_encoding(
    df: DataFrame, training_df: DataFrame, keys: Sequence[str], centred_label: Column
) -> DataFrame:
    """Add the `fit_target_encoding` column for each of `keys`. Null and unseen values are encoded as 0."""
    for key in keys:
        df = skew_join(
            df, fit_target_encoding(training_df, key, centred_label), key, "left"
        )
    return df.fillna(0.0, [f"{key}_effect" for key in keys])


def fit_linear(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge regression and return its prediction clipped to the observed label range, or 0 with no training data."""
    examples = _prepare_training_data(training_df, features, label)
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    model = LinearRegression(regParam=REGULARIZATION, solver="normal").fit(examples)
    prediction = _weighted_sum(features, model.coefficients, model.intercept)
    return least(greatest(prediction, lit(min_label)), lit(max_label))


def fit_logistic(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of `label`, or the smoothed base rate if a class is missing."""
    examples = _prepare_training_data(training_df, features, label)
    total_count, positive_count = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-5).fit(examples)
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def fit_clusters(
    df: DataFrame, features: Sequence[Column], num_clusters: int, key: str, seed: int
) -> Column:
    """Fit k-means on standardised features and return the nearest centroid's index, ordered by the first feature.

    Centroid initialisation depends on partitioning, so for reproducibility the rows are first repartitioned
    and sorted by `key`, with a partition count that depends only on the row count.
    """
    row_count, scaled_features = _standardise_features(df, features)
    if not scaled_features:
        return lit(0)
    num_partitions = max(MIN_CLUSTERING_TASKS, row_count // POINTS_PER_TASK)
    partitioned_df = df.repartition(num_partitions, key).sortWithinPartitions(key)
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-2).fit(
        partitioned_df.select(_assemble_features(scaled_features))
    )
    centroids = sorted(
        centroid.round(DECIMALS).tolist() for centroid in model.clusterCenters()
    )
    distances = array(
        [
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(scaled_features, centroid)
            )
            for centroid in centroids
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _standardise_features(
    df: DataFrame, features: Sequence[Column]
) -> tuple[int, list[Column]]:
    """Return the row count and the non-constant features, scaled to zero mean and unit variance."""
    means, mean_squares = (
        array([deterministic_mean(feature**power) for feature in features])
        for power in (1, 2)
    )
    row_count, means, mean_squares = df.agg(count("*"), means, mean_squares).first()
    scaled_features = []
    for feature, mean, mean_square in zip(features, means, mean_squares):
        if row_count and (variance := mean_square - mean**2) > 10.0 ** (-2 * DECIMALS):
            scaled_features.append((feature - mean) / variance**0.5)
    return row_count, scaled_features


def _prepare_training_data(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    return training_df.select(
        _assemble_features(features), label.cast("double").alias("label")
    )


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(
        array([feature.cast("double") for feature in features])
    ).alias("features")


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature * round(float(weight), DECIMALS)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(round(intercept, DECIMALS)))

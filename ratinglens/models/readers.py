"""Reader models: segmentation by rating behaviour, and age estimation."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.defaults import SEED
from ratinglens.functions.ages import OLDEST, YOUNGEST
from ratinglens.functions.draws import draw
from ratinglens.functions.ratings import UNSCORED, clip, is_valid_rating
from ratinglens.operators.analytics import filter_plausible_ages
from ratinglens.operators.skew import skew_join
from ratinglens.sources.scratch import materialize

# An edition's mean age offset is shrunk by half when it has this many readers of known age.
EDITION_SHRINKAGE = 5

# A reader's age offsets are averaged with each of these shrinkage terms, giving one regression feature each.
READER_SHRINKAGES = (1, 8)

# One in this many readers of known age is held out to test the estimates.
TEST_SPLIT_MODULUS = 5


def compute_reader_features(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, n_ratings, zero_share, mean_score``: rating count, unscored fraction and mean explicit rating."""
    rating = F.col("rating")
    return (
        ratings.filter(F.col("user_id").isNotNull() & is_valid_rating(rating))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            (F.count_if(rating == UNSCORED) / F.count("*")).alias("zero_share"),
            F.coalesce(F.avg(F.when(rating > UNSCORED, rating)), F.lit(0.0)).alias(
                "mean_score"
            ),
        )
    )


def segment_readers(
    ratings: DataFrame, n_segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Return :func:`compute_reader_features` with a k-means ``segment``, numbered from least to most active.

    Most readers have the same features as many others, so the clustering runs on the distinct points,
    each weighted by its reader count.
    """
    reader_features = materialize(compute_reader_features(ratings))
    feature_columns = [F.log("n_ratings"), F.col("zero_share"), F.col("mean_score")]
    moments = reader_features.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in feature_columns)
    ).first()
    z_scores = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(feature_columns, moments)
    ]
    if not any(stddev for _, stddev in moments):
        return reader_features.withColumn("segment", F.lit(0))

    point_counts = reader_features.groupBy(
        "n_ratings", "zero_share", "mean_score"
    ).count()
    features = array_to_vector(F.array(*z_scores)).alias("features")
    # Sort so that the seed picks the same initial centroids in every run.
    points = materialize(
        point_counts.sortWithinPartitions(point_counts.columns).select(
            features, "count"
        )
    )
    model = KMeans(
        k=n_segments, weightCol="count", maxIter=100, tol=0.01, seed=seed
    ).fit(points)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(z_scores, centroid))
            for centroid in centroids
        )
    )
    return reader_features.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def estimate_ages(
    readers: DataFrame, ratings: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return ``user_id, known_age, is_test, predicted_age`` for every reader who rated an ISBN.

    Each edition is target-encoded as its other readers' offset from the mean age. The offsets are summed
    per reader, and a linear regression predicts age from the sum. Test readers' ages are never used in training.
    """
    ages = (
        filter_plausible_ages(readers)
        .groupBy("user_id")
        .agg(F.avg("age").alias("known_age"))
    )
    pairs = ratings.select("user_id", "isbn").dropna().distinct()
    interactions = materialize(
        skew_join(pairs, ages, "user_id", "left", keys_like=ratings)
    )
    is_test = F.col("known_age").isNotNull() & (
        draw(TEST_SPLIT_MODULUS, seed, "user_id") == 0
    )
    training_age = F.when(~is_test, F.col("known_age"))

    edition_stats = materialize(
        interactions.groupBy("isbn").agg(
            F.sum(training_age).alias("years"), F.count(training_age).alias("n_aged")
        )
    )
    mean_age = (
        edition_stats.agg(F.try_divide(F.sum("years"), F.sum("n_aged"))).first()[0]
        or (YOUNGEST + OLDEST) / 2
    )
    # Exclude each reader's own age from their editions (leave-one-out) to prevent target leakage.
    n_others = F.col("n_aged") - training_age.isNotNull().cast("int")
    others_age_sum = F.coalesce("years", F.lit(0.0)) - F.coalesce(
        training_age, F.lit(0.0)
    )
    age_offset = (others_age_sum - n_others * mean_age) / (n_others + EDITION_SHRINKAGE)
    reader_stats = materialize(
        skew_join(interactions, edition_stats, "isbn")
        .groupBy("user_id")
        .agg(
            F.max("known_age").alias("known_age"),
            F.sum(age_offset).alias("leaning"),
            F.count("*").alias("n_editions"),
        )
    )

    features = [
        F.lit(1.0),
        *(
            F.col("leaning") / (F.col("n_editions") + shrinkage)
            for shrinkage in READER_SHRINKAGES
        ),
    ]
    predicted = mean_age + _fit_ridge(
        reader_stats.filter(training_age.isNotNull()),
        features,
        F.col("known_age") - mean_age,
    )
    return reader_stats.select(
        "user_id",
        "known_age",
        is_test.alias("is_test"),
        clip(predicted, YOUNGEST, OLDEST).alias("predicted_age"),
    )


def _fit_ridge(df: DataFrame, features: list[Column], target: Column) -> Column:
    """Fit a ridge regression of ``target`` on a few ``features`` in one aggregation, and return the prediction column."""
    moments = df.agg(
        *(
            F.coalesce(F.sum(x * y), F.lit(0.0))
            for x in features
            for y in (*features, target)
        )
    ).first()
    normal_equations = np.reshape(moments, (len(features), -1))
    weights = np.linalg.solve(
        normal_equations[:, :-1] + np.eye(len(features)), normal_equations[:, -1]
    )
    return sum(feature * weight for feature, weight in zip(features, weights.tolist()))

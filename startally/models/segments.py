"""Segment users by review count, average rating and rating standard deviation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, ln, stddev_pop

from startally.functions.ratings import is_in_rating_range
from startally.functions.text import is_non_empty
from startally.sources.scratch import materialize_with_metrics

NUM_SEGMENTS = 5
MIN_REVIEWS = 3
MAX_ITERATIONS = 50
SEED = 1

# Training stops once no centroid moves further than this many standard deviations.
TOLERANCE = 0.01

# Floating-point sums depend on row order. Rounding gives users with the same ratings identical feature vectors.
_DECIMALS = 9


def _feature_columns() -> dict[str, Column]:
    features = {
        "volume": ln("n_reviews"),
        "kindness": col("avg_stars"),
        "unevenness": col("stddev_stars"),
    }
    return {name: F.round(feature, _DECIMALS) for name, feature in features.items()}


def reviewer_segments(
    reviews: DataFrame, n_segments: int = NUM_SEGMENTS, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Assign each user with enough ratings a zero-based ``segment``, using k-means on standardized features."""
    features = _feature_columns()
    users, feature_stats = materialize_with_metrics(
        reviews.where(is_non_empty("user_id") & is_in_rating_range("stars"))
        .groupBy("user_id")
        .agg(
            count("*").alias("n_reviews"),
            avg("stars").alias("avg_stars"),
            stddev_pop("stars").alias("stddev_stars"),
        )
        .where(col("n_reviews") >= min_reviews),
        **{f"mean_{name}": avg(feature) for name, feature in features.items()},
        **{f"spread_{name}": stddev_pop(feature) for name, feature in features.items()},
    )
    standardized = [
        (feature - feature_stats[f"mean_{name}"]) / feature_stats[f"spread_{name}"]
        for name, feature in features.items()
        if (feature_stats[f"spread_{name}"] or 0) > 10**-_DECIMALS
    ]
    if not standardized:
        return users.withColumn("segment", lit(0))
    user_vectors = users.withColumn("features", array_to_vector(array(*standardized)))
    k_means = KMeans(
        k=n_segments,
        predictionCol="segment",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=SEED,
    )
    return k_means.fit(user_vectors).transform(user_vectors).drop("features")

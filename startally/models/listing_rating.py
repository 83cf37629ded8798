"""Predict a business's rating from its listing text, so that businesses without reviews can be ranked."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    concat,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    stddev_pop,
    transform,
    xxhash64,
)

from startally.functions.ratings import (
    MIDPOINT_STARS,
    clip_to_scale,
    is_in_rating_range,
)
from startally.functions.text import fold_spelling, split_packed_list
from startally.plans.directory import deduplicate_listings
from startally.plans.ratings import mean_ratings
from startally.sources.scratch import materialize

FOLDS = 5

# Size of the hashed feature space. There is no minimum term frequency; ridge regularization shrinks rare terms.
N_FEATURES = 1 << 17

# Shrinks each coefficient towards 0, equivalent to this many full-weight observations with no effect.
RIDGE_PENALTY = 15

# Review count at which a business's mean rating gets a sample weight of 0.5.
HALF_WEIGHT_REVIEWS = 3

# Labels with a standard deviation below this are treated as constant, so no model is fitted.
_MIN_SPREAD = 1e-6


def _extract_terms() -> Column:
    """Extract address words and categories. Categories are prefixed to distinguish them from address words."""
    words = regexp_extract_all(lower("full_address"), lit(r"\p{L}+"), 0)
    categories = array_remove(
        transform(split_packed_list(col("categories")), fold_spelling), ""
    )
    return concat(
        words,
        transform(categories, lambda category: concat(lit("category:"), category)),
    )


def _predict_fold(examples: DataFrame, fold: int) -> DataFrame:
    """Predict ratings for the held-out fold with a model trained on the rated listings in the other folds."""
    training = examples.where((col("fold") != fold) & col("label").isNotNull())
    held_out = examples.where(col("fold") == fold)
    total_weight, label_mean, label_std = training.agg(
        F.sum("weight"), avg("label"), stddev_pop("label")
    ).first()
    if (label_std or 0) < _MIN_SPREAD:
        return held_out.withColumn("prediction", lit(label_mean or MIDPOINT_STARS))
    # MLlib normalizes the loss by the total weight and divides the penalty by the label standard deviation.
    reg_param = RIDGE_PENALTY * label_std / total_weight
    regression = LinearRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    return regression.fit(training).transform(held_out)


def predict_listing_ratings(
    businesses: DataFrame,
    reviews: DataFrame,
    folds: int = FOLDS,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Predict an ``expected_rating`` from 1 to 5 for each listed business using ridge regression on its terms.

    Businesses are hashed into folds by id and predicted out-of-fold, so a business's own reviews cannot
    leak into its prediction.
    """
    labelled = materialize(
        deduplicate_listings(businesses)
        .fillna("")
        .join(
            mean_ratings(reviews.where(is_in_rating_range("stars"))),
            "business_id",
            "left",
        )
        .select(
            "business_id",
            _extract_terms().alias("terms"),
            col("avg_rating").alias("label"),
            (col("n_reviews") / (col("n_reviews") + HALF_WEIGHT_REVIEWS)).alias(
                "weight"
            ),
            pmod(xxhash64("business_id"), folds).alias("fold"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    examples = hashing_tf.transform(labelled)
    predict = inheritable_thread_target(labelled.sparkSession)(
        partial(_predict_fold, examples)
    )
    with ThreadPoolExecutor(folds) as pool:
        predictions = reduce(DataFrame.unionByName, pool.map(predict, range(folds)))
    return predictions.select(
        "business_id", clip_to_scale(col("prediction")).alias("expected_rating")
    )

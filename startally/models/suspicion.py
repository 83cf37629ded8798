"""Score how likely each review is to be fake, and compute business ratings that down-weight such reviews.

The score is unsupervised and is not a calibrated probability. It combines five signals, each
from 0 to 1, which are returned with it so that a moderator can see why a review was flagged.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    nullif,
    signum,
    sqrt,
    struct,
    when,
)

from startally.functions.ratings import (
    MAX_STARS,
    MIN_STARS,
    MIDPOINT_STARS,
    clip_to_scale,
)
from startally.functions.text import is_non_empty
from startally.functions.times import period_index
from startally.operators.joins import Lookup
from startally.operators.ranking import greatest_per_key
from startally.operators.skew import find_hot_keys, with_group_aggregates
from startally.operators.tagging import SOURCE_COL, union_tagged
from startally.plans.estimates import lookalike_reviewers
from startally.plans.reviews import is_valid_rating
from startally.sources.scratch import materialize_with_metrics

STORED_SOURCE = "stored"
FEED_SOURCE = "feed"

# The score an extreme rating gets when the signal is 1 and all other signals are 0.
SIGNAL_WEIGHTS = {
    "ring": 0.85,  # other accounts reviewed nearly the same businesses as the author
    "burst": 0.85,  # the business got far more ratings of this polarity that day than it usually does
    "haste": 0.40,  # the author rated many businesses in the same hour
    "one_sided": 0.25,  # the author almost always gives the minimum or maximum rating
    "outlier": 0.25,  # the rating is far from the other ratings of the business
}

# Review counts considered normal: per user per hour, and above a business's expected daily count.
BASELINE_REVIEWS_PER_HOUR = 5
BASELINE_EXCESS_PER_DAY = 2

# Pseudocount that shrinks signals towards zero for users and businesses with few reviews.
SHRINKAGE = 3


def _saturating_score(value: Column, half_saturation: float) -> Column:
    """Map a value to [0, 1): 0 if it is not positive, 0.5 at ``half_saturation``, and approaching 1 above that."""
    non_negative = greatest(value, lit(0))
    return non_negative / (non_negative + half_saturation)


def _get_reviews_to_score(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the valid stored reviews with the latest valid version of each feed review.

    Feed records are deduplicated by review id, user and business. Records without a review id are duplicates only
    if their rating and timestamp also match, which indicates a redelivery.
    """
    fallback_key = when(~is_non_empty("review_id"), struct("stars", "reviewed_at"))
    latest_feed = greatest_per_key(
        feed.where(is_valid_rating()).withColumn("unnamed", fallback_key),
        ["review_id", "user_id", "business_id", "unnamed"],
        ["reviewed_at", "delivery_id", "stars"],
    )
    return union_tagged(
        {STORED_SOURCE: reviews.where(is_valid_rating()), FEED_SOURCE: latest_feed}
    ).select(
        SOURCE_COL,
        "review_id",
        nullif("user_id", lit("")).alias("user_id"),
        "business_id",
        "stars",
        "reviewed_at",
        signum(col("stars") - MIDPOINT_STARS).cast("int").alias("leaning"),
        period_index("reviewed_at", timedelta(days=1)).alias("day"),
        period_index("reviewed_at", timedelta(hours=1)).alias("hour"),
    )


def _detect_review_rings(reviews: DataFrame) -> DataFrame:
    accounts = lookalike_reviewers(reviews).select(
        explode(array("user_a", "user_b")).alias("user_id")
    )
    return accounts.groupBy("user_id").agg(
        _saturating_score(count("*"), 0.5).alias("ring")
    )


def _detect_high_velocity_hours(reviews: DataFrame) -> DataFrame:
    by_user_hour = reviews.dropna(subset=["user_id", "hour"]).groupBy("user_id", "hour")
    return by_user_hour.agg(
        _saturating_score(
            count("*") - BASELINE_REVIEWS_PER_HOUR, BASELINE_REVIEWS_PER_HOUR
        ).alias("haste")
    ).where("haste > 0")


def _detect_burst_days(reviews: DataFrame, n_days: int) -> DataFrame:
    """Find days when a business's review count for one polarity is over four standard deviations above its mean."""
    daily_counts = (
        reviews.dropna(subset="day").groupBy("business_id", "leaning", "day").count()
    )
    expected = F.sum("count").over(Window.partitionBy("business_id", "leaning")) / max(
        n_days, 1
    )
    excess = col("count") - expected - 4 * sqrt(expected) - BASELINE_EXCESS_PER_DAY
    return (
        daily_counts.withColumn("burst", excess / col("count"))
        .where("burst > 0")
        .drop("count")
    )


def fake_review_scores(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Return a ``fake_score`` from 0 to 1, and its signals, for every rated review, stored or from the feed.

    Signals are combined as independent probabilities (noisy-OR). Fake reviews aim to shift a rating, so the
    score is halved for three stars and has full weight for one or five.
    """
    all_reviews, metrics = materialize_with_metrics(
        _get_reviews_to_score(reviews, feed), n_days=approx_count_distinct("day")
    )

    # Few reviews trigger these signals, so the lookup tables are small. The joins do not change which keys are hot.
    signals = all_reviews
    for signal_table, keys in [
        (_detect_high_velocity_hours(all_reviews), ["user_id", "hour"]),
        (
            _detect_burst_days(all_reviews, metrics["n_days"]),
            ["business_id", "leaning", "day"],
        ),
        (_detect_review_rings(all_reviews), ["user_id"]),
    ]:
        signals = Lookup.of(signal_table).join_to(
            signals, keys, "left", skewed_like=all_reviews
        )
    signals = signals.drop("leaning", "day", "hour")

    # These aggregates cover every user and business, so compute them on the shuffled reviews instead of joining back.
    rating = clip_to_scale(col("stars"))
    for keys, aggregates in [
        (
            ["user_id"],
            {
                "n_written": count("*"),
                "n_extreme": count_if(rating.isin(MIN_STARS, MAX_STARS)),
            },
        ),
        (["business_id"], {"n": count("*"), "total": F.sum(rating)}),
    ]:
        signals = with_group_aggregates(
            signals,
            keys,
            find_hot_keys(all_reviews, keys),
            aggregates,
            stored=all_reviews,
        )

    extreme_share = when(
        col("user_id").isNotNull(), col("n_extreme") / (col("n_written") + SHRINKAGE)
    )
    n_others = col("n") - 1
    rating_range = MAX_STARS - MIN_STARS
    outlier = (
        F.abs(rating * n_others - (col("total") - rating))
        / (n_others + SHRINKAGE)
        / rating_range
    )
    genuine_score = math.prod(
        1 - weight * col(signal) for signal, weight in SIGNAL_WEIGHTS.items()
    )
    extremity_weight = 0.5 + F.abs(rating - MIDPOINT_STARS) / rating_range
    return (
        signals.withColumns({"one_sided": F.pow(extreme_share, 2), "outlier": outlier})
        .fillna(0.0, list(SIGNAL_WEIGHTS))
        .withColumn("fake_score", extremity_weight * (1 - genuine_score))
        .select(
            SOURCE_COL,
            "review_id",
            "user_id",
            "business_id",
            "stars",
            "reviewed_at",
            *SIGNAL_WEIGHTS,
            "fake_score"
        )
    )


def discounted_ratings(scores: DataFrame) -> DataFrame:
    """Compute each business's average rating, weighting each review by ``1 - fake_score``.

    Also returns the unweighted averages of all reviews and of the stored reviews only. The rankings use the latter.
    """
    weight = 1 - col("fake_score")
    return scores.groupBy("business_id").agg(
        count("*").alias("n_reviews"),
        count_if(col("fake_score") >= 0.5).alias("n_suspect"),
        avg(when(col(SOURCE_COL) == STORED_SOURCE, col("stars"))).alias(
            "stored_rating"
        ),
        avg("stars").alias("avg_rating"),
        (F.sum(weight * col("stars")) / F.sum(weight)).alias("discounted_rating"),
    )

"""Approximate aggregations using sketches, whose size is bounded regardless of the input row count."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from startally.functions.times import utc_month
from startally.operators.similar_sets import find_similar_sets
from startally.plans.audience import with_place
from startally.plans.categories import business_categories
from startally.plans.directory import business_places, drop_null_business_ids
from startally.plans.ratings import mean_ratings
from startally.plans.reviews import has_user_and_business, get_interactions

# 2^14 registers: about 8 KB per distinct count, with a standard error of 0.8%.
HLL_BITS = 14

# The rank error of a quantile is at most 1/2,000 of the row count.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

HEAVY_HITTER_SHARE = 0.001
LOOKALIKE_JACCARD = 0.7
LOOKALIKE_MIN_BUSINESSES = 5

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 512


def reviewers_by_category(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Estimate the number of distinct reviewers per category from one HLL sketch per business."""
    sketches = (
        get_interactions(reviews)
        .groupBy("business_id")
        .agg(hll_sketch_agg("user_id", HLL_BITS).alias("sketch"))
    )
    n_reviewers = hll_sketch_estimate(hll_union_agg("sketch")).alias("n_reviewers")
    return (
        business_categories(businesses)
        .join(sketches, "business_id")
        .groupBy("category")
        .agg(n_reviewers)
    )


def reach_sketches(
    feed: DataFrame, businesses: DataFrame, places: DataFrame
) -> DataFrame:
    """Build one HLL ``sketch`` of distinct users per place and UTC month."""
    valid_events = feed.where(has_user_and_business() & col("reviewed_at").isNotNull())
    monthly = valid_events.select(
        "business_id", "user_id", utc_month("reviewed_at").alias("month")
    )
    sketch = hll_sketch_agg("user_id", HLL_BITS).alias("sketch")
    return with_place(monthly, businesses, places).groupBy("place", "month").agg(sketch)


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches for each place and month. The merge is idempotent."""
    return sketches.groupBy("place", "month").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def place_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each place's monthly and cumulative distinct users from one sketch per place and month."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("place").orderBy("month")
    )
    return sketches.select(
        "place",
        "month",
        hll_sketch_estimate("sketch").alias("n_reviewers"),
        hll_sketch_estimate(cumulative_sketch).alias("n_reviewers_to_date"),
    )


def rating_quantiles(
    reviews: DataFrame, businesses: DataFrame, places: DataFrame
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of mean business ratings in each place."""
    quantiles = percentile_approx(
        "avg_rating", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    rated = business_places(businesses, places).join(
        mean_ratings(reviews), "business_id"
    )
    return rated.groupBy("place").agg(
        count("*").alias("n_businesses"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def most_reviewed(
    reviews: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find businesses with at least ``min_share`` of all reviews, using a frequent-items sketch.

    The sketch is sized to keep the count error below a quarter of that share, so every such business
    is reported, and none with less than half that share.
    """
    max_items_tracked = math.ceil(12 / min_share)
    k = math.ceil(2 / min_share)
    partial_sketches = (
        drop_null_business_ids(reviews)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(business_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
    )
    # Grouping by a constant returns no rows for empty input, where a global aggregation would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("total_reviews"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {k})")), "total_reviews"
        )
        .toDF("business_id", "n_reviews", "total_reviews")
        .where(col("n_reviews") >= 0.75 * min_share * col("total_reviews"))
    )


def lookalike_reviewers(
    reviews: DataFrame,
    min_jaccard: float = LOOKALIKE_JACCARD,
    min_businesses: int = LOOKALIKE_MIN_BUSINESSES,
) -> DataFrame:
    """Find pairs of users who reviewed nearly the same businesses, which may indicate a review fraud ring."""
    return find_similar_sets(
        get_interactions(reviews), min_jaccard, min_businesses
    ).toDF("user_a", "user_b", "n_shared", "jaccard")

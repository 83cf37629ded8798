"""Rating totals, means and distributions, per business and per place and category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, when

from startally.functions.ratings import is_finite, is_in_rating_range
from startally.operators.scans import SortedGroups, sum_of
from startally.operators.tagging import merge_tagged, union_tagged
from startally.plans.categories import business_categories
from startally.plans.directory import (
    LISTING_COLUMNS,
    business_places,
    drop_null_business_ids,
    deduplicate_listings,
    with_listing,
)
from startally.plans.reviews import is_valid_rating
from startally.sources.scratch import materialize

# Source tags for the two record types in a tagged union.
RATING_TAG = "rating"
DETAILS_TAG = "details"


def rating_stats(reviews: DataFrame) -> DataFrame:
    """Compute the sum, count and mean of finite ratings per reviewed business, including those with none."""
    stars = when(is_finite("stars"), col("stars"))
    totals = (
        drop_null_business_ids(reviews)
        .groupBy("business_id")
        .agg(F.sum(stars).alias("total"), count(stars).alias("n"))
    )
    return totals.withColumn("avg_rating", try_divide("total", "n"))


def rating_totals(reviews: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and sum ``total`` for every business with a valid rating."""
    return (
        reviews.where(is_valid_rating())
        .groupBy("business_id")
        .agg(count("*").alias("n"), F.sum("stars").alias("total"))
    )


def mean_ratings(reviews: DataFrame) -> DataFrame:
    """Return the unweighted ``avg_rating`` and ``n_reviews`` for every business with a valid rating."""
    mean = col("total") / col("n")
    return rating_totals(reviews).select(
        "business_id", mean.alias("avg_rating"), col("n").alias("n_reviews")
    )


def rated_directory(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return every rated business with its mean rating and its listing, if any."""
    return with_listing(mean_ratings(reviews), deduplicate_listings(businesses)).select(
        "business_id", *LISTING_COLUMNS, "avg_rating"
    )


def build_tagged_records(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Union mean ratings and business rows, tagging each record with its ``source``."""
    records = union_tagged({RATING_TAG: ratings, DETAILS_TAG: businesses})
    return records.select("business_id", "source", "avg_rating", *LISTING_COLUMNS)


def merge_tagged_records(records: DataFrame) -> DataFrame:
    """Merge ``build_tagged_records`` output into one row per rated business, with its max listing or empty strings."""
    merged = merge_tagged(
        records,
        "business_id",
        {DETAILS_TAG: LISTING_COLUMNS, RATING_TAG: ["avg_rating"]},
        RATING_TAG,
    )
    return merged.fillna("", LISTING_COLUMNS)


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Compute each business's histogram of rounded stars, exact median and population standard deviation."""
    stars, n = col("stars"), col("n")
    frequencies = (
        reviews.where(is_valid_rating())
        .groupBy("business_id", "stars")
        .agg(count("*").alias("n"))
    )
    cumulative = SortedGroups.of(frequencies, ["business_id"], ["stars"]).scan(
        before={"n_lower": sum_of(n)},
        overall={"n_all": sum_of(n), "total": sum_of(stars * n)},
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, n).otherwise(0))

    def rating_at(index: Column) -> Column:
        return F.max(when(col("n_lower") <= index, stars))

    n_all = col("n_all")
    deviation = stars - col("total") / n_all
    stddev = sqrt(F.sum(n * deviation * deviation) / F.sum(n))
    return cumulative.rows.groupBy("business_id").agg(
        F.sum(n).alias("n_reviews"),
        *(
            count_where(
                is_in_rating_range("stars")
                & (stars >= star - 0.5)
                & (stars < star + 0.5)
            ).alias(f"n_{star}")
            for star in range(1, 6)
        ),
        count_where(~is_in_rating_range("stars")).alias("n_outside"),
        (rating_at((n_all - 1) / 2) / 2 + rating_at(n_all / 2) / 2).alias(
            "median_stars"
        ),
        when(count("*") == 1, 0.0).otherwise(stddev).alias("stddev_stars"),
    )


def place_category_ratings(
    reviews: DataFrame, businesses: DataFrame, places: DataFrame
) -> DataFrame:
    """Aggregate ratings by place and category, with subtotals for each and a grand total.

    A business can belong to multiple places and categories. Each level is therefore aggregated from
    per-business totals, since rolling up the finer-grained rows would double-count it.
    """
    totals = materialize(rating_totals(reviews))
    categories = business_categories(businesses)
    by_place = totals.join(business_places(businesses, places), "business_id")
    levels = union_tagged(
        {
            "all": totals,
            "place": by_place,
            "category": totals.join(categories, "business_id"),
            "place_category": by_place.join(categories, "business_id"),
        }
    )
    return (
        levels.fillna("", ["place", "category"])
        .groupBy(col("source").alias("level"), "place", "category")
        .agg(
            count("*").alias("n_businesses"),
            F.sum("n").alias("n_reviews"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
    )

"""Business rankings by rating. Ties are broken by the smaller id, so rankings are deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, try_divide

from startally import defaults
from startally.functions.text import extract_postal_code
from startally.operators.ranking import (
    SMALL_K_THRESHOLD,
    ranked_top_k,
    top_k,
    top_k_per_group,
)
from startally.operators.scans import Order, with_rank_stats
from startally.plans.categories import business_categories, explode_categories
from startally.plans.directory import (
    LISTING_COLUMNS,
    business_places,
    deduplicate_listings,
    with_listing,
)
from startally.plans.ratings import mean_ratings
from startally.plans.reviews import get_rated_edges
from startally.sources.scratch import materialize_with_metrics

PRIOR_VOTES = 20


def rating_sort_order() -> Order:
    """Return the sort order shared by all rankings by mean rating."""
    return [desc("avg_rating"), "business_id"]


def top_rated(reviews: DataFrame, k: int = defaults.TOP_K) -> DataFrame:
    """Return the top k businesses by descending mean rating, with no minimum review count."""
    return top_k(mean_ratings(reviews).drop("n_reviews"), rating_sort_order(), k)


def _with_top_listings(
    top_businesses: DataFrame, businesses: DataFrame, k: int
) -> DataFrame:
    """Join listings to a top-k result, avoiding a shuffle of ``businesses`` when k is small.

    The preserved side of an outer join cannot be broadcast, so ``businesses`` is first filtered to the
    top-k ids with a semi join. Both broadcasts contain at most k rows.
    """
    if k > SMALL_K_THRESHOLD:
        return with_listing(top_businesses, deduplicate_listings(businesses))
    matched_listings = businesses.join(
        broadcast(top_businesses.select("business_id")), "business_id", "left_semi"
    )
    return with_listing(
        top_businesses, broadcast(deduplicate_listings(matched_listings))
    )


def with_business_details(
    top_businesses: DataFrame, businesses: DataFrame, k: int
) -> DataFrame:
    """Add address and categories to the k rows from ``top_rated``, sorted by id. Unlisted businesses are kept."""
    enriched = _with_top_listings(top_businesses, businesses, k)
    return enriched.select("business_id", *LISTING_COLUMNS, "avg_rating").orderBy(
        "business_id"
    )


def top_rated_details(
    reviews: DataFrame, businesses: DataFrame, k: int = defaults.TOP_K
) -> DataFrame:
    """Return the k top-rated businesses with their address and categories, sorted by id."""
    return with_business_details(top_rated(reviews, k), businesses, k)


def _top_rated_per(
    group_col: str, memberships: DataFrame, reviews: DataFrame, k: int
) -> DataFrame:
    ranked = top_k_per_group(
        memberships.join(mean_ratings(reviews), "business_id"),
        [group_col],
        rating_sort_order(),
        k,
    )
    return ranked.select(group_col, "rank", "business_id", "avg_rating", "n_reviews")


def top_rated_by_place(
    reviews: DataFrame,
    businesses: DataFrame,
    places: DataFrame,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Return the k top-rated businesses per place."""
    return _top_rated_per("place", business_places(businesses, places), reviews, k)


def top_rated_by_category(
    reviews: DataFrame, businesses: DataFrame, k: int = defaults.TOP_K
) -> DataFrame:
    """Return the k top-rated businesses per category."""
    return _top_rated_per("category", business_categories(businesses), reviews, k)


def top_rated_weighted(
    reviews: DataFrame,
    businesses: DataFrame,
    k: int = defaults.TOP_K,
    prior_votes: float = PRIOR_VOTES,
) -> DataFrame:
    """Return the top k businesses by Bayesian average, so that a few perfect ratings cannot dominate.

    Each user contributes one vote per business, equal to their mean rating of it. The prior adds
    ``prior_votes`` votes at the global mean vote to every business.
    """
    vote_totals, metrics = materialize_with_metrics(
        get_rated_edges(reviews)
        .groupBy("business_id")
        .agg(
            F.sum(col("total") / col("n")).alias("votes"), count("*").alias("n_voters")
        ),
        mean_vote=try_divide(F.sum("votes"), F.sum("n_voters")),
    )
    score = (col("votes") + prior_votes * lit(metrics["mean_vote"])) / (
        col("n_voters") + prior_votes
    )
    top_businesses = ranked_top_k(
        vote_totals.withColumn("score", score),
        [F.round("score", 9).desc(), "business_id"],
        k,
    )
    return _with_top_listings(top_businesses, businesses, k).select(
        "business_id", "rank", "score", "n_voters", "full_address"
    )


def business_percentile_ranks(reviews: DataFrame) -> DataFrame:
    """Return each rated business's global rank and the fraction of businesses rated strictly lower."""
    ranked = with_rank_stats(
        mean_ratings(reviews).drop("n_reviews"), [], "avg_rating", "business_id"
    )
    share_below = col("n_lower") / col("group_size")
    return ranked.select(
        "business_id",
        "avg_rating",
        col("position").alias("rank"),
        share_below.alias("share_below"),
    )


def local_competitors(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compare each business with competitors that share its postal code and one of its categories.

    The statistics come from each group's sort order and running sums, which avoids a self-join.
    """
    listings = deduplicate_listings(businesses).select(
        "business_id",
        extract_postal_code(col("full_address")).alias("postal_code"),
        "categories",
    )
    memberships = explode_categories(
        listings.where(col("postal_code").isNotNull())
    ).distinct()
    rated = memberships.join(mean_ratings(reviews).drop("n_reviews"), "business_id")
    return with_rank_stats(
        rated, ["postal_code", "category"], "avg_rating", "business_id"
    ).select(
        "business_id",
        "category",
        "postal_code",
        "avg_rating",
        (col("group_size") - 1).alias("n_rivals"),
        col("n_higher").alias("n_better"),
        col("others_mean").alias("rival_rating"),
    )

"""Batch queries that run with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from startally import defaults
from startally.plans import (
    audience,
    audits,
    categories,
    directory,
    duplicates,
    estimates,
    network,
    rankings,
    ratings,
    timeline,
)
from startally.sources.delimited import BUSINESS, parse_lines
from startally.sources.tables import load_table, load_tables


def unique_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories in the default place."""
    return categories.unique_categories(load_table(spark, data_dir, "businesses"))


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten businesses with the highest mean rating."""
    return rankings.top_rated(load_table(spark, data_dir, "reviews"))


def top_rated_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of ``top_rated``, which is under ten when fewer businesses are rated."""
    return top_rated(spark, data_dir).agg(count("*").alias("n"))


def top_rated_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated businesses with their address and categories."""
    return rankings.top_rated_details(
        *load_tables(spark, data_dir, "reviews", "businesses")
    )


def location_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and rating for every review of a business in the default place."""
    return audience.location_reviewers(
        *load_tables(spark, data_dir, "reviews", "businesses")
    )


def address_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and address of every business row that matches the default place."""
    matches = directory.filter_by_place(
        load_table(spark, data_dir, "businesses"), defaults.CATEGORY_PLACE
    )
    return matches.select("business_id", "full_address")


def category_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each business row's category list into one row per item."""
    return categories.explode_categories(
        load_table(spark, data_dir, "businesses").drop("full_address")
    )


def location_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the businesses in the default place."""
    return directory.business_ids_in(load_table(spark, data_dir, "businesses"))


def reviews_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full review rows for businesses in the default place."""
    return audience.reviews_in_place(
        *load_tables(spark, data_dir, "reviews", "businesses")
    )


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of ratings for every reviewed business."""
    return ratings.rating_stats(load_table(spark, data_dir, "reviews"))


def business_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings deterministically to one row per business id."""
    return directory.deduplicate_listings(load_table(spark, data_dir, "businesses"))


def ratings_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rated business with its mean rating and its listing, if any."""
    return ratings.rated_directory(
        *load_tables(spark, data_dir, "reviews", "businesses")
    )


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union mean ratings and business rows, tagging each record with its source."""
    reviews, businesses = load_tables(spark, data_dir, "reviews", "businesses")
    return ratings.build_tagged_records(ratings.mean_ratings(reviews), businesses)


def tagged_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tagged ratings and business rows into one row per rated business."""
    return ratings.merge_tagged_records(tagged_union(spark, data_dir))


def business_dump_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates in the latest raw dump relative to the stored businesses table."""
    stored, lines = load_tables(spark, data_dir, "businesses", "business_lines")
    return directory.diff_snapshot(stored, parse_lines(lines, BUSINESS, "skip"))


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business ids that violate key integrity between listings and reviews."""
    return audits.key_integrity_audit(
        *load_tables(spark, data_dir, "businesses", "reviews")
    )


def orphan_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map orphaned business ids in reviews to listed ids that differ only in padding or case."""
    return audits.orphan_id_repairs(
        *load_tables(spark, data_dir, "businesses", "reviews")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's invalid, late, early and duplicate events per day."""
    return audits.feed_health(load_table(spark, data_dir, "review_feed"))


def categories_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses per place and category."""
    return categories.categories_by_place(
        *load_tables(spark, data_dir, "businesses", "places")
    )


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring category pairs with their lift."""
    return categories.category_pairs(load_table(spark, data_dir, "businesses"))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category name to its most frequent spelling."""
    return categories.category_spellings(load_table(spark, data_dir, "businesses"))


def top_rated_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated businesses per place."""
    return rankings.top_rated_by_place(
        *load_tables(spark, data_dir, "reviews", "businesses", "places")
    )


def top_rated_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated businesses per category."""
    return rankings.top_rated_by_category(
        *load_tables(spark, data_dir, "reviews", "businesses")
    )


def top_rated_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses by Bayesian average rating, with one vote per user and business."""
    return rankings.top_rated_weighted(
        *load_tables(spark, data_dir, "reviews", "businesses")
    )


def business_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated business's global rank and the fraction of businesses rated lower."""
    return rankings.business_percentile_ranks(load_table(spark, data_dir, "reviews"))


def local_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business's rating with competitors in the same postal code and category."""
    return rankings.local_competitors(
        *load_tables(spark, data_dir, "reviews", "businesses")
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's star histogram, median and standard deviation."""
    return ratings.rating_distribution(load_table(spark, data_dir, "reviews"))


def place_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by place and category, with subtotals that do not double-count businesses."""
    return ratings.place_category_ratings(
        *load_tables(spark, data_dir, "reviews", "businesses", "places")
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's rating activity and how often they rate above or below other users."""
    return audience.reviewer_profiles(load_table(spark, data_dir, "reviews"))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention by first-seen month, separately for new and existing users."""
    return audience.reviewer_retention(
        *load_tables(spark, data_dir, "review_feed", "reviews")
    )


def reviewer_favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category that each user most often rates positively."""
    return audience.reviewer_favorite_category(
        *load_tables(spark, data_dir, "reviews", "businesses")
    )


def place_reviewer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of places."""
    return audience.place_reviewer_overlap(
        *load_tables(spark, data_dir, "reviews", "businesses", "places")
    )


def also_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-reviewed businesses for each business."""
    return audience.also_reviewed(load_table(spark, data_dir, "reviews"))


def home_place_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three businesses each user has not reviewed in their most-reviewed place."""
    return audience.home_place_suggestions(
        *load_tables(spark, data_dir, "reviews", "businesses", "places")
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating by month."""
    return timeline.monthly_rating_trend(load_table(spark, data_dir, "review_feed"))


def reviews_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed event to its business's address as of the review time."""
    return timeline.reviews_address_as_of(
        *load_tables(spark, data_dir, "review_feed", "businesses", "business_changes")
    )


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating adjusted for the rating bias of its reviewers."""
    return network.bias_adjusted_ratings(load_table(spark, data_dir, "reviews"))


def place_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each business's affinity to the default place by personalized PageRank over shared users."""
    return network.place_affinity(
        *load_tables(spark, data_dir, "reviews", "businesses")
    )


def review_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign businesses to the connected components of the review graph."""
    return network.review_graph_components(load_table(spark, data_dir, "reviews"))


def established_core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business ratings within the k-core of the review graph."""
    return network.established_core_ratings(load_table(spark, data_dir, "reviews"))


def business_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of businesses with shared users."""
    return network.business_communities(load_table(spark, data_dir, "reviews"))


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses listed under multiple ids at near-duplicate addresses."""
    return duplicates.duplicate_listing_clusters(
        load_table(spark, data_dir, "businesses")
    )


def pooled_cluster_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled rating and canonical id of each cluster of duplicate listings."""
    clusters = duplicate_listing_clusters(spark, data_dir)
    return duplicates.pooled_cluster_ratings(
        clusters, load_table(spark, data_dir, "reviews")
    )


def approx_reviewers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per category."""
    return estimates.reviewers_by_category(
        *load_tables(spark, data_dir, "reviews", "businesses")
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the mean ratings in each place."""
    return estimates.rating_quantiles(
        *load_tables(spark, data_dir, "reviews", "businesses", "places")
    )


def approx_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses with at least 0.1% of all reviews, with estimated counts."""
    return estimates.most_reviewed(load_table(spark, data_dir, "reviews"))


def approx_lookalike_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who reviewed nearly the same businesses."""
    return estimates.lookalike_reviewers(load_table(spark, data_dir, "reviews"))

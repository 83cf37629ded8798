"""Run the models with default parameters on the tables stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from startally.functions.ratings import is_in_rating_range
from startally.models import (
    listing_rating,
    main_category,
    recommendations,
    segments,
    suspicion,
)
from startally.models.stars import StarsModel
from startally.plans.reviews import get_edges
from startally.sources.tables import load_table, load_tables


def predict_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored reviews and predict a rating for each user-business pair in the feed."""
    reviews, feed = load_tables(spark, data_dir, "reviews", "review_feed")
    return StarsModel.fit(reviews).predict(
        get_edges(feed.where(is_in_rating_range("stars")))
    )


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten businesses that each user is most likely to review next."""
    return recommendations.recommend_businesses(load_table(spark, data_dir, "reviews"))


def expected_listing_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each business's rating using only its address and categories."""
    return listing_rating.predict_listing_ratings(
        *load_tables(spark, data_dir, "businesses", "reviews")
    )


def infer_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's listed main category and the category inferred from its reviewers."""
    return main_category.infer_main_category(
        *load_tables(spark, data_dir, "businesses", "reviews")
    )


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by review count, average rating and rating variability."""
    return segments.reviewer_segments(load_table(spark, data_dir, "reviews"))


def fake_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each stored or incoming review is to be fake, and report the reasons."""
    return suspicion.fake_review_scores(
        *load_tables(spark, data_dir, "reviews", "review_feed")
    )


def discounted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating with suspicious reviews down-weighted, alongside its unweighted mean."""
    return suspicion.discounted_ratings(fake_review_scores(spark, data_dir))

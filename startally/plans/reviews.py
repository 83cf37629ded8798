"""Review validation and filtering. Tables are ingested without validation, so every analysis applies these rules."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from startally.functions.ratings import is_finite, is_null_or_non_finite
from startally.functions.text import is_non_empty
from startally.functions.times import to_micros, period_index
from startally.operators.ranking import greatest_per_key

ALLOWED_LATENESS = timedelta(hours=72)

# Streaming jobs partition stored reviews into periods of this length and read only the partitions they need.
PARTITION_PERIOD = timedelta(days=7)

# Events with equal values in these columns are duplicate deliveries of the same review.
PAYLOAD_COLUMNS = ["review_id", "user_id", "business_id", "stars", "reviewed_at"]

_VERSION_COLUMNS = ["reviewed_at", "delivery_id", "user_id", "business_id", "stars"]


def is_valid_rating() -> Column:
    """Return true for a review with a non-null business id and a finite rating, even if out of range."""
    return col("business_id").isNotNull() & is_finite("stars")


def has_user_and_business() -> Column:
    """Return true for a review whose user id and business id are both non-empty."""
    return is_non_empty("user_id") & is_non_empty("business_id")


def get_interactions(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Select user, business and ``extra_cols`` from reviews with both ids, keeping duplicates and invalid ratings."""
    return reviews.where(has_user_and_business()).select(
        "user_id", "business_id", *extra_cols
    )


def get_edges(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct combinations of user, reviewed business and any ``extra_cols``."""
    return get_interactions(reviews, *extra_cols).distinct()


def get_rated_edges(reviews: DataFrame) -> DataFrame:
    """Return the user-business edges that have finite ratings, with their rating count ``n`` and sum ``total``."""
    rated = reviews.where(has_user_and_business() & is_finite("stars"))
    return rated.groupBy("user_id", "business_id").agg(
        count("*").alias("n"), F.sum("stars").alias("total")
    )


def invalid_event_reason() -> Column:
    """Return the reason a feed event is not a valid review version, or null if it is valid."""
    return (
        when(~is_non_empty("review_id"), "no_review_id")
        .when(col("business_id").isNull(), "no_business_id")
        .when(is_null_or_non_finite("stars"), "bad_rating")
        .when(col("reviewed_at").isNull(), "no_review_time")
    )


def timing_violation_reason() -> Column:
    """Return the reason a feed event fails the timing checks, or null if it is on time."""
    delay = unix_micros("received_at") - unix_micros("reviewed_at")
    return (
        when(delay.isNull(), "no_review_time")
        .when(delay < 0, "early")
        .when(delay > to_micros(ALLOWED_LATENESS), "late")
    )


def review_period(time: Column | str = "reviewed_at") -> Column:
    """Return the index of the partition period that contains ``time``."""
    return period_index(time, PARTITION_PERIOD)


def get_valid_versions(feed: DataFrame) -> DataFrame:
    """Convert valid feed events to review versions, in the schema that ``merge_versions`` expects."""
    valid_events = feed.where(invalid_event_reason().isNull())
    return valid_events.select(
        "review_id", *_VERSION_COLUMNS, col("reviewed_at").alias("first_reviewed_at")
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Keep each review's latest version (ties broken by highest ``delivery_id``) and its earliest timestamp.

    The result can be merged again with additional versions, in any order.
    """
    earliest = F.min("first_reviewed_at").alias("first_reviewed_at")
    return greatest_per_key(versions, ["review_id"], _VERSION_COLUMNS, earliest)

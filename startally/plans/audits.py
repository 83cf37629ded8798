"""Data quality checks: referential integrity between listings and reviews, and feed health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lower, zeroifnull

from startally.functions.text import trim_blanks
from startally.functions.times import utc_day
from startally.operators.joins import lookup_join
from startally.plans.directory import LISTING_COLUMNS, drop_null_business_ids
from startally.plans.reviews import (
    PAYLOAD_COLUMNS,
    timing_violation_reason,
    invalid_event_reason,
)


def key_integrity_audit(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the business ids that are orphaned, unreviewed, duplicated or conflicting, with their row counts."""
    listing_counts = (
        drop_null_business_ids(businesses)
        .groupBy("business_id", *LISTING_COLUMNS)
        .count()
        .groupBy("business_id")
        .agg(F.sum("count").alias("business_rows"), count("*").alias("n_listings"))
    )
    review_counts = (
        drop_null_business_ids(reviews)
        .groupBy("business_id")
        .agg(count("*").alias("review_rows"))
    )
    flags = {
        "orphaned": col("business_rows") == 0,
        "unreviewed": col("review_rows") == 0,
        "repeated": col("business_rows") > col("n_listings"),
        "conflicting": col("n_listings") > 1,
    }
    return (
        listing_counts.join(review_counts, "business_id", "full")
        .fillna(0)
        .withColumns(flags)
        .where(greatest(*flags))
    )


def orphan_id_repairs(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Map each orphaned business id in the reviews to the ``listed_id`` that differs only in padding or case.

    Ids are case-sensitive, so an id that matches multiple listed ids is ambiguous and is skipped.
    """
    listed_ids = drop_null_business_ids(businesses).select("business_id").distinct()
    normalized_id = lower(trim_blanks(col("business_id"))).alias("bare")
    unambiguous_ids = (
        listed_ids.groupBy(normalized_id)
        .agg(F.min("business_id").alias("listed_id"), count("*").alias("n_listed"))
        .where((col("n_listed") == 1) & (col("bare") != ""))
    )
    review_counts = (
        drop_null_business_ids(reviews)
        .groupBy("business_id")
        .agg(count("*").alias("review_rows"))
    )
    orphans = review_counts.join(listed_ids, "business_id", "left_anti").select(
        "*", normalized_id
    )
    return lookup_join(orphans, unambiguous_ids, ["bare"], costly=True).select(
        "business_id", "listed_id", "review_rows"
    )


def feed_health(feed: DataFrame) -> DataFrame:
    """Count total, invalid, late, future-dated and duplicate deliveries per UTC day of arrival."""
    day = utc_day("received_at").alias("day")
    daily_counts = feed.groupBy(day).agg(
        count("*").alias("n_deliveries"),
        count(invalid_event_reason()).alias("n_unusable"),
        *(
            count_if(timing_violation_reason() == reason).alias(f"n_{reason}")
            for reason in ("late", "early")
        ),
    )
    first_arrivals = (
        feed.groupBy(*PAYLOAD_COLUMNS)
        .agg(F.min("received_at").alias("received_at"))
        .groupBy(day)
        .count()
    )
    n_redelivered = col("n_deliveries") - zeroifnull("count")
    return daily_counts.join(first_arrivals, "day", "left").select(
        *daily_counts.columns, n_redelivered.alias("n_redelivered")
    )

"""Listing history and rating trends, derived from the change log and the review feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from startally.functions.times import utc_month
from startally.operators.ranking import greatest_per_key
from startally.operators.scans import SortedGroups, max_of, sum_of
from startally.plans.directory import LISTING_COLUMNS, drop_null_business_ids
from startally.plans.reviews import merge_versions, get_valid_versions

UPSERT = "upsert"
DELETE = "delete"

# Each event sets the state of a listing. The event that sorts last by these columns is the current state.
_EVENT_COLUMNS = ["changed_at", "change_id", "is_open", *LISTING_COLUMNS]


def invalid_change_reason() -> Column:
    """Return the reason a change log row is invalid, or null if it is valid."""
    is_known_type = col("change_type").isNotNull() & col("change_type").isin(
        UPSERT, DELETE
    )
    return when(col("business_id").isNull(), "no_business_id").when(
        ~is_known_type, "unknown_change_type"
    )


def snapshot_events(businesses: DataFrame) -> DataFrame:
    """Convert the business snapshot to events with null timestamps, which sort before all changes."""
    snapshot_defaults = {
        "changed_at": lit(None).cast("timestamp"),
        "change_id": lit(None).cast("long"),
        "is_open": lit(True),
    }
    return (
        drop_null_business_ids(businesses)
        .withColumns(snapshot_defaults)
        .select("business_id", *_EVENT_COLUMNS)
    )


def change_events(changes: DataFrame) -> DataFrame:
    """Convert valid changes to events. A delete becomes a tombstone: not open, with null listing columns."""
    is_open = col("change_type") == UPSERT
    state = {
        "is_open": is_open,
        **{name: when(is_open, col(name)) for name in LISTING_COLUMNS},
    }
    return (
        changes.where(invalid_change_reason().isNull())
        .withColumns(state)
        .select("business_id", *_EVENT_COLUMNS)
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per business. Tombstones are kept so a stale, late upsert cannot undo a delete."""
    return greatest_per_key(events, ["business_id"], _EVENT_COLUMNS)


def _deduplicate_events(businesses: DataFrame, changes: DataFrame) -> DataFrame:
    events = snapshot_events(businesses).union(change_events(changes))
    return greatest_per_key(events, ["business_id", "changed_at"], _EVENT_COLUMNS[1:])


def listing_history(businesses: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 listing history: one row per version, with its validity interval.

    The snapshot listing is version 1 and has a null ``valid_from``. No-op changes do not create a version.
    """
    listing = when(col("is_open"), struct(*LISTING_COLUMNS))
    state_changes = (
        SortedGroups.of(
            _deduplicate_events(businesses, changes), ["business_id"], ["changed_at"]
        )
        .scan(
            before={"previous": max_of(struct("changed_at", listing.alias("listing")))}
        )
        .where(~listing.eqNullSafe(col("previous.listing")))
        .scan(before={"n_opened": sum_of(col("is_open").cast("int"))})
    )

    # Each event closes the latest version, unless a delete already closed it. An upsert also opens the next one.
    opens_version = col("step") == 1
    changed_at = col("changed_at")
    return (
        state_changes.rows.withColumn(
            "step", explode(sequence(lit(0), col("is_open").cast("int")))
        )
        .groupBy(
            "business_id", (col("n_opened") + col("step")).cast("int").alias("version")
        )
        .agg(
            *(
                F.max(when(opens_version, col(name))).alias(name)
                for name in LISTING_COLUMNS
            ),
            F.max(when(opens_version, changed_at)).alias("valid_from"),
            F.min(when(~opens_version, changed_at)).alias("valid_to"),
        )
        .where(col("version") > 0)
    )


def reviews_address_as_of(
    feed: DataFrame, businesses: DataFrame, changes: DataFrame
) -> DataFrame:
    """As-of join each delivery to its business's status and address at the time of the review.

    Deliveries and events are sorted into one timeline per business, with events first on ties, and each
    delivery takes the latest preceding event. This avoids joining each delivery to all of its business's changes.
    """
    events = _deduplicate_events(businesses, changes).select(
        "business_id", col("changed_at").alias("time"), "is_open", "full_address"
    )
    deliveries = drop_null_business_ids(feed).select(
        "business_id", col("reviewed_at").alias("time"), "delivery_id"
    )
    timeline = events.unionByName(
        deliveries.where(col("time").isNotNull()), allowMissingColumns=True
    )

    event = when(col("is_open").isNotNull(), struct("time", "is_open", "full_address"))
    resolved = SortedGroups.of(timeline, ["business_id"], ["time", "delivery_id"]).scan(
        {"in_force": max_of(event)}
    )
    status = (
        when(col("in_force").isNull(), "unknown")
        .when(col("in_force.is_open"), "open")
        .otherwise("closed")
    )
    return resolved.rows.where(col("is_open").isNull()).select(
        "delivery_id", "business_id", status.alias("status"), "in_force.full_address"
    )


def monthly_rating_trend(feed: DataFrame) -> DataFrame:
    """Compute each business's average rating per UTC month, with the prior month's and the running average.

    Only the current version of each review is counted. The window functions run over one row per month.
    """
    monthly_ratings = (
        merge_versions(get_valid_versions(feed))
        .groupBy("business_id", utc_month("reviewed_at").alias("month"))
        .agg(count("*").alias("n_reviews"), F.sum("stars").alias("total"))
        .withColumn("avg_rating", col("total") / col("n_reviews"))
    )
    window = Window.partitionBy("business_id").orderBy("month")
    is_consecutive_month = lag("month").over(window) == add_months("month", -1)
    return monthly_ratings.select(
        "business_id",
        "month",
        "n_reviews",
        "avg_rating",
        when(is_consecutive_month, lag("avg_rating").over(window)).alias(
            "previous_rating"
        ),
        (F.sum("total").over(window) / F.sum("n_reviews").over(window)).alias(
            "running_rating"
        ),
    )

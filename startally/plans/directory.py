"""Business directory transformations: place matching, listing deduplication and snapshot diffs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from startally import defaults
from startally.operators.ranking import greatest_per_key
from startally.operators.substrings import SubstringIndex

LISTING_COLUMNS = ["full_address", "categories"]


def drop_null_business_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null business id. An empty string counts as a valid id."""
    return df.where(col("business_id").isNotNull())


def filter_by_place(businesses: DataFrame, place: str) -> DataFrame:
    """Keep rows whose address contains ``place`` as a literal, case-sensitive substring."""
    return businesses.where(col("full_address").contains(place))


def business_ids_in(
    businesses: DataFrame, place: str = defaults.REVIEWER_PLACE
) -> DataFrame:
    """Return the distinct ids of businesses with at least one address in the place."""
    return (
        drop_null_business_ids(filter_by_place(businesses, place))
        .select("business_id")
        .distinct()
    )


def business_places(businesses: DataFrame, places: DataFrame) -> DataFrame:
    """Return the distinct (``business_id``, ``place``) pairs where any address of the business contains the place."""
    addresses = drop_null_business_ids(businesses).select("business_id", "full_address")
    return (
        SubstringIndex(places.select("place"))
        .occurrences(addresses, "full_address")
        .distinct()
    )


def deduplicate_listings(businesses: DataFrame) -> DataFrame:
    """Keep one listing per business id: the greatest by address and then categories, with nulls sorting lowest."""
    return greatest_per_key(
        drop_null_business_ids(businesses), ["business_id"], LISTING_COLUMNS
    )


def with_listing(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Left join ``deduplicate_listings`` output onto one row per business; null listing values become empty strings."""
    return df.join(listings, "business_id", "left").fillna("", LISTING_COLUMNS)


def diff_snapshot(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the businesses added, removed or changed in a new snapshot, with their old and new listings.

    Text dumps cannot represent nulls, so stored nulls are compared as empty strings.
    """

    def prepare_snapshot(businesses: DataFrame, prefix: str) -> DataFrame:
        return deduplicate_listings(businesses.fillna("", LISTING_COLUMNS)).toDF(
            "business_id", f"{prefix}_address", f"{prefix}_categories"
        )

    address_changed = col("old_address") != col("new_address")
    categories_changed = col("old_categories") != col("new_categories")
    change_type = (
        when(col("old_address").isNull(), "added")
        .when(col("new_address").isNull(), "removed")
        .when(address_changed & categories_changed, "both")
        .when(address_changed, "address")
        .when(categories_changed, "categories")
    )
    joined = prepare_snapshot(old_snapshot, "old").join(
        prepare_snapshot(new_snapshot, "new"), "business_id", "full"
    )
    diff = joined.select(
        "business_id", change_type.alias("difference"), *joined.columns[1:]
    )
    return diff.where(col("difference").isNotNull())

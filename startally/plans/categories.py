"""Category analyses: parsing packed lists, counts by place, co-occurrence and spelling normalization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, min_by, struct

from startally import defaults
from startally.functions.text import fold_spelling, split_packed_list, trim_blanks
from startally.operators.joins import Lookup, lookup_join
from startally.operators.pairs import repeated_pairs
from startally.operators.substrings import SubstringIndex
from startally.plans.directory import drop_null_business_ids, filter_by_place
from startally.sources.scratch import materialize


def explode_categories(df: DataFrame) -> DataFrame:
    """Explode ``categories`` into one row per trimmed, non-blank ``category``. Duplicates are kept."""
    exploded = df.withColumn(
        "category", explode(split_packed_list(col("categories")))
    ).drop("categories")
    return exploded.withColumn("category", trim_blanks(col("category"))).where(
        col("category") != ""
    )


def business_categories(businesses: DataFrame) -> DataFrame:
    """Return the distinct (``business_id``, ``category``) pairs across all rows of each business."""
    return explode_categories(
        drop_null_business_ids(businesses).select("business_id", "categories")
    ).distinct()


def explode_place_categories(df: DataFrame, place_index: SubstringIndex) -> DataFrame:
    """Explode each row's address and categories into one row per combination of matched place and category."""
    return explode_categories(place_index.occurrences(df, "full_address"))


def unique_categories(
    businesses: DataFrame, place: str = defaults.CATEGORY_PLACE
) -> DataFrame:
    """Return the distinct categories in a place, sorted in byte order."""
    return (
        explode_categories(filter_by_place(businesses, place).select("categories"))
        .distinct()
        .orderBy("category")
    )


def categories_by_place(businesses: DataFrame, places: DataFrame) -> DataFrame:
    """Count distinct businesses per place and category."""
    place_categories = explode_place_categories(
        drop_null_business_ids(businesses), SubstringIndex(places.select("place"))
    )
    return place_categories.groupBy("place", "category").agg(
        count_distinct("business_id").alias("n_businesses")
    )


def category_pairs(businesses: DataFrame) -> DataFrame:
    """Return the category pairs that co-occur in at least two businesses, with their lift."""
    memberships = materialize(business_categories(businesses))
    n_businesses = memberships.select(count_distinct("business_id")).scalar()
    category_counts = Lookup.of(memberships.groupBy("category").count())
    pairs = repeated_pairs(memberships).toDF("category_a", "category_b", "n_both")
    for side in "ab":
        pairs = category_counts.renamed(f"category_{side}", f"n_{side}").join_to(
            pairs, [f"category_{side}"], costly=True
        )
    lift = (
        col("n_both").cast("double")
        * n_businesses
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pairs.select(
        "category_a", "category_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def category_spellings(businesses: DataFrame) -> DataFrame:
    """Map each category to its most frequent spelling among variants that differ only in case or spacing."""
    spellings = (
        business_categories(businesses)
        .groupBy("category")
        .agg(count("*").alias("n_businesses"))
        .withColumn("folded", fold_spelling(col("category")))
        .transform(materialize)
    )
    most_frequent = min_by("category", struct(-col("n_businesses"), "category")).alias(
        "preferred"
    )
    mapped = lookup_join(
        spellings, spellings.groupBy("folded").agg(most_frequent), ["folded"]
    )
    return mapped.select("category", "n_businesses", "folded", "preferred")

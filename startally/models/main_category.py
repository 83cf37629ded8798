"""Infer a business's main category from the other businesses its users have reviewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, least, lit, struct, when

from startally.functions.text import extract_first_item, is_non_empty
from startally.operators.joins import Lookup, lookup_join
from startally.operators.ranking import top_k, top_k_per_group
from startally.plans.directory import drop_null_business_ids, deduplicate_listings
from startally.sources.scratch import materialize

MIN_USERS = 5

# Added to each user's business count to down-weight votes based on only one or two businesses.
SHRINKAGE = 2


def _leave_one_out_mode(*top_counts: Column) -> Column:
    """Return the more frequent of the top two (``n``, ``category``) structs, excluding the row's own listing.

    Removing one listing can only move the second category into first place, so the top two counts are sufficient.
    """

    def exclude_own_listing(category_count: Column) -> Column:
        n = category_count["n"] - category_count["category"].eqNullSafe(
            col("listed_category")
        ).cast("long")
        return when(
            n > 0,
            struct(
                (-n).alias("order"),
                category_count["category"].alias("category"),
                n.alias("n"),
            ),
        )

    return least(*map(exclude_own_listing, top_counts))


def _count_categories(df: DataFrame, *keys: str) -> DataFrame:
    categorized = df.where(col("listed_category").isNotNull())
    return categorized.groupBy(*keys, col("listed_category").alias("category")).agg(
        count("*").alias("n")
    )


def _build_user_category_profiles(interactions: DataFrame) -> DataFrame:
    """Return each user's top two main categories and the number of categorized businesses they reviewed."""
    category_counts = _count_categories(interactions, "user_id")
    top_categories = (
        top_k_per_group(category_counts, ["user_id"], [desc("n"), "category"], 2)
        .groupBy("user_id")
        .agg(
            *(
                F.max(when(col("rank") == rank, struct("n", "category"))).alias(
                    f"top_{rank}"
                )
                for rank in (1, 2)
            )
        )
    )
    return top_categories.join(
        category_counts.groupBy("user_id").agg(F.sum("n").alias("n_listed")), "user_id"
    )


def _global_leave_one_out_mode(labels: DataFrame) -> Column:
    """Return the most common main category among other businesses, or the row's own if no other has one."""
    top_counts = top_k(_count_categories(labels), [desc("n"), "category"], 2).collect()
    if not top_counts:
        return lit(None)
    first, second = (
        struct(lit(row.n).alias("n"), lit(row.category).alias("category"))
        for row in (top_counts[0], top_counts[-1])
    )
    return coalesce(_leave_one_out_mode(first, second)["category"], first["category"])


def infer_main_category(
    businesses: DataFrame, reviews: DataFrame, min_users: int = MIN_USERS
) -> DataFrame:
    """Return ``listed_category`` and ``predicted_category`` for listed businesses with at least ``min_users`` users.

    Each user votes for their most reviewed main category, excluding the business being predicted.
    Votes are weighted by the square of that category's share of the user's businesses, favoring consistent users.
    """
    labels = Lookup.of(
        deduplicate_listings(businesses).select(
            "business_id",
            extract_first_item(col("categories")).alias("listed_category"),
        )
    )
    pairs = (
        drop_null_business_ids(reviews)
        .where(is_non_empty("user_id"))
        .select("user_id", "business_id")
    )
    interactions = materialize(labels.join_to(pairs, ["business_id"]).distinct())

    vote = _leave_one_out_mode(col("top_1"), col("top_2"))
    n_other_businesses = col("n_listed") - col("listed_category").isNotNull().cast(
        "long"
    )
    weight = F.pow(vote["n"] / (n_other_businesses + SHRINKAGE), 2)
    top_category = F.min(
        when(col("category").isNotNull(), struct(-col("weight"), "category"))
    )["category"]
    return (
        lookup_join(
            interactions,
            _build_user_category_profiles(interactions),
            ["user_id"],
            "left",
        )
        .groupBy("business_id", "listed_category", vote["category"].alias("category"))
        .agg(F.sum(weight).cast("float").alias("weight"), count("*").alias("n_users"))
        .groupBy("business_id", "listed_category")
        .agg(top_category.alias("winner"), F.sum("n_users").alias("n_users"))
        .where(col("n_users") >= min_users)
        .select(
            "business_id",
            "listed_category",
            coalesce("winner", _global_leave_one_out_mode(labels.table)).alias(
                "predicted_category"
            ),
        )
    )

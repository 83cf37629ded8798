"""Reviewer analyses: activity by place, preferences, retention and recommendations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    months_between,
    when,
)

from startally import defaults
from startally.functions.ratings import is_finite
from startally.functions.text import is_non_empty
from startally.functions.times import utc_month
from startally.operators.gaps import first_free_positions
from startally.operators.joins import Lookup, lookup_join
from startally.operators.pairs import pair_counts
from startally.operators.partners import top_k_partners
from startally.operators.ranking import top_k_per_group
from startally.operators.scans import (
    SortedGroups,
    mean_from_partials,
    partial_mean_aggregates,
    with_row_number,
)
from startally.operators.skew import find_hot_keys
from startally.plans.categories import business_categories
from startally.plans.directory import business_ids_in, business_places, filter_by_place
from startally.plans.rankings import rating_sort_order
from startally.plans.ratings import mean_ratings
from startally.plans.reviews import has_user_and_business, get_edges, get_interactions
from startally.session import shuffle_partitions
from startally.sources.scratch import materialize

LIKED_STARS = 4
NUM_SUGGESTIONS = 3
MIN_REVIEWS_TO_SUGGEST = 5


def reviews_in_place(
    reviews: DataFrame, businesses: DataFrame, place: str = defaults.REVIEWER_PLACE
) -> DataFrame:
    """Filter reviews to those of businesses in a place. Duplicate listings never duplicate reviews.

    If there are too many ids to broadcast, a plain semi join is used so that Spark can apply a runtime
    filter and adaptive query execution can split skewed partitions.
    """
    id_lookup = Lookup.of(business_ids_in(businesses, place))
    business_ids = (
        broadcast(id_lookup.table)
        if id_lookup.fits_broadcast
        else filter_by_place(businesses, place).select("business_id")
    )
    return reviews.join(business_ids, "business_id", "left_semi").select(
        *reviews.columns
    )


def location_reviewers(
    reviews: DataFrame, businesses: DataFrame, place: str = defaults.REVIEWER_PLACE
) -> DataFrame:
    """Return the user and rating of every review of a business in a place."""
    return reviews_in_place(
        reviews.select("business_id", "user_id", "stars"), businesses, place
    ).drop("business_id")


def with_place(df: DataFrame, businesses: DataFrame, places: DataFrame) -> DataFrame:
    """Add a ``place`` column, emitting each row once per place that its business is in."""
    return lookup_join(df, business_places(businesses, places), ["business_id"])


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Summarize each user's review counts and how their ratings compare with the consensus.

    The consensus on a business is the mean of all other users' ratings of it.
    """
    stars = col("stars")
    weight = col("copies")
    consensus = col("consensus")
    valid_reviews = reviews.where(has_user_and_business() & is_finite("stars"))
    ratings = materialize(
        valid_reviews.groupBy("business_id", "user_id", "stars").agg(
            count("*").alias("copies")
        )
    )
    user_business_stats = ratings.groupBy("business_id", "user_id").agg(
        F.sum(weight).alias("n"),
        F.sum(stars * weight).alias("total"),
        F.min(stars).alias("low"),
        F.max(stars).alias("high"),
    )
    consensus_ratings = (
        SortedGroups.of(user_business_stats, ["business_id"], ["user_id"])
        .scan(
            others=partial_mean_aggregates(
                col("n"), col("total"), col("low"), col("high")
            )
        )
        .rows.select(
            "business_id", "user_id", "low", mean_from_partials().alias("consensus")
        )
    )
    return (
        ratings.join(consensus_ratings, ["business_id", "user_id"])
        .groupBy("user_id")
        .agg(
            F.sum(weight).alias("n_reviews"),
            count_if(stars == col("low")).alias("n_businesses"),
            (F.sum(stars * weight) / F.sum(weight)).alias("avg_stars"),
            (
                F.sum(consensus * weight) / F.sum(when(consensus.isNotNull(), weight))
            ).alias("avg_consensus"),
            F.sum(when(stars > consensus, weight).otherwise(0)).alias("n_above"),
            F.sum(when(stars < consensus, weight).otherwise(0)).alias("n_below"),
        )
    )


def reviewer_retention(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping users by the UTC month of their first review in the feed.

    A ``newcomer`` has no stored review. The feed is aggregated to one list of months per user before the join.
    """
    valid_events = feed.where(is_non_empty("user_id") & col("reviewed_at").isNotNull())
    active_months = valid_events.groupBy("user_id").agg(
        collect_set(utc_month("reviewed_at")).alias("months")
    )
    known_users = reviews.select("user_id", lit(True).alias("is_known")).distinct()
    cohort_keys = ["cohort_month", "newcomer"]
    cohort_size = F.max("n_active").over(Window.partitionBy(*cohort_keys))
    return (
        active_months.join(known_users, "user_id", "left")
        .select(array_min("months"), col("is_known").isNull(), explode("months"))
        .toDF(*cohort_keys, "month")
        .groupBy(
            *cohort_keys,
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("n_active"))
        .select(
            *cohort_keys, "months_since", cohort_size.alias("cohort_size"), "n_active"
        )
        .withColumn("share_active", col("n_active") / col("cohort_size"))
    )


def reviewer_favorite_category(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the most common category among the businesses that each user rated four stars or more."""
    liked = materialize(
        get_edges(reviews.where(is_finite("stars") & (col("stars") >= LIKED_STARS)))
    )
    category_counts = (
        lookup_join(liked, business_categories(businesses), ["business_id"])
        .groupBy("user_id", "category")
        .agg(count("*").alias("n_in_category"))
    )
    favorites = top_k_per_group(
        category_counts, ["user_id"], [desc("n_in_category"), "category"], 1
    ).drop("rank")
    return favorites.join(
        liked.groupBy("user_id").agg(count("*").alias("n_liked")), "user_id"
    )


def place_reviewer_overlap(
    reviews: DataFrame, businesses: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute shared and exclusive user counts and the Jaccard index for each pair of places that share a user."""
    user_places = materialize(
        with_place(get_interactions(reviews), businesses, places)
        .select("user_id", "place")
        .distinct()
    )
    user_counts = Lookup.of(user_places.groupBy("place").count())
    pairs = pair_counts(user_places).toDF("place_a", "place_b", "n_both")
    for side in "ab":
        pairs = user_counts.renamed(f"place_{side}", f"n_{side}").join_to(
            pairs, [f"place_{side}"], costly=True
        )
    n_a = col("n_a")
    n_b = col("n_b")
    n_both = col("n_both")
    return pairs.select(
        "place_a",
        "place_b",
        n_both,
        (n_a - n_both).alias("n_only_a"),
        (n_b - n_both).alias("n_only_b"),
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
    )


def also_reviewed(reviews: DataFrame, k: int = defaults.TOP_K) -> DataFrame:
    """For each business, return the top k other businesses by shared reviewers, requiring at least two.

    Business ids are encoded as order-preserving integers for counting, which cuts the runtime by more than half.
    """
    interactions = get_interactions(reviews)
    sorted_ids = interactions.select("business_id").distinct().orderBy("business_id")
    id_mapping = Lookup.of(sorted_ids.withColumn("item", monotonically_increasing_id()))
    user_items = materialize(
        id_mapping.join_to(interactions, ["business_id"]).select("user_id", "item")
    )
    # The partners are already partitioned by item, with at most k rows each, so the join need not reshuffle them.
    partners = id_mapping.join_to(top_k_partners(user_items, k), ["item"], unique=True)
    partners = id_mapping.renamed("other_id", "partner").join_to(
        partners, ["partner"], costly=True
    )
    return partners.select("business_id", "rank", "other_id", "n_shared")


def _infer_home_places(edges: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the ``place`` where each user reviewed the most businesses, with ``n_visited`` and any extra aggregates."""
    place_counts = edges.groupBy("user_id", "place").agg(
        count("*").alias("n_visited"), *extra_aggregates
    )
    return top_k_per_group(
        place_counts, ["user_id"], [desc("n_visited"), "place"], 1
    ).drop("rank")


def _is_candidate_position(position: Column, k: int) -> Column:
    """Check that a position in the home place ranking is within the upper bound for the user's k-th suggestion."""
    return position <= col("n_visited") + k


def _reviewed_home_positions(ranked_interactions: DataFrame, k: int) -> DataFrame:
    """Return each user's home ``place`` with every candidate ``position`` they reviewed there, or null if none.

    Deduplication, counting and home place selection share one shuffle by user, so no user may be a hot key.
    Each task holds all three steps in memory at once, so the partition count is tripled.
    """
    partitioned = ranked_interactions.repartition(
        3 * shuffle_partitions(ranked_interactions.sparkSession), "user_id"
    )
    home_places = _infer_home_places(
        get_edges(partitioned, "place", "position"),
        collect_list("position").alias("positions"),
    )
    reviewed_positions = F.filter(
        "positions", lambda position: _is_candidate_position(position, k)
    )
    return materialize(
        home_places.select(
            "user_id", "place", explode_outer(reviewed_positions).alias("position")
        )
    )


def _reviewed_home_positions_for_hot_users(
    ranked_interactions: DataFrame, k: int
) -> DataFrame:
    """Like ``_reviewed_home_positions``, but keep each user's rows distributed across tasks to avoid skew."""
    edges = materialize(
        get_edges(ranked_interactions, "place", "position").drop("business_id")
    )
    reviewed_position = when(
        _is_candidate_position(col("position"), k), col("position")
    )
    return lookup_join(edges, _infer_home_places(edges), ["user_id", "place"]).select(
        "user_id", "place", reviewed_position.alias("position")
    )


def home_place_suggestions(
    reviews: DataFrame,
    businesses: DataFrame,
    places: DataFrame,
    k: int = NUM_SUGGESTIONS,
    min_reviews: int = MIN_REVIEWS_TO_SUGGEST,
) -> DataFrame:
    """Suggest to each user the k top-rated businesses they have not reviewed in the place where they review most.

    Each place is ranked once. A user's suggestions are the first positions in that ranking that they
    have not reviewed, which avoids joining users to every business in their place.
    """
    locations = materialize(business_places(businesses, places))
    candidates = locations.join(
        mean_ratings(reviews).where(col("n_reviews") >= min_reviews), "business_id"
    )
    ranking = Lookup.of(
        with_row_number(
            candidates.drop("n_reviews"), ["place"], rating_sort_order(), "position"
        )
    )

    positions = locations.join(
        ranking.table.drop("avg_rating"), ["business_id", "place"], "left"
    )
    interactions = materialize(get_interactions(reviews))
    ranked_interactions = lookup_join(interactions, positions, ["business_id"])
    hot_users = find_hot_keys(interactions, ["user_id"])
    if hot_users is None:
        reviewed = _reviewed_home_positions(ranked_interactions, k)
    else:
        ranked_interactions = materialize(ranked_interactions)
        non_skewed, skewed = (
            ranked_interactions.join(broadcast(hot_users), "user_id", how)
            for how in ("left_anti", "left_semi")
        )
        reviewed = _reviewed_home_positions(non_skewed, k).union(
            _reviewed_home_positions_for_hot_users(skewed, k)
        )

    unreviewed = first_free_positions(
        reviewed, reviewed.where(col("position").isNotNull()), ["user_id", "place"], k
    )
    suggestions = ranking.join_to(unreviewed, ["place", "position"], costly=True)
    return suggestions.select("user_id", "rank", "place", "business_id", "avg_rating")

"""Streaming jobs that maintain tables incrementally. They accept arbitrarily late and out-of-order data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from startally import defaults, schemas
from startally.operators.joins import Lookup
from startally.operators.ranking import validate_k, greatest_per_key, ranked_top_k
from startally.operators.substrings import SubstringIndex
from startally.plans.categories import explode_place_categories
from startally.plans.directory import LISTING_COLUMNS
from startally.plans.rankings import rating_sort_order
from startally.plans.reviews import (
    merge_versions,
    review_period,
    invalid_event_reason,
    get_valid_versions,
)
from startally.plans.timeline import change_events
from startally.sources.scratch import materialize, materialize_with_metrics
from startally.store import Table
from startally.streaming.runtime import QUARANTINE, StreamJob, distinct_periods

# Number of extra businesses ranked beyond the top k, to replace any that drop out.
RESERVE = 1_000

_RATING_VERSION_COLUMNS = ["reviewed_at", "delivery_id", "business_id", "stars"]


def _get_latest_ratings(versions: DataFrame, *extras: Column) -> DataFrame:
    return greatest_per_key(versions, ["review_id"], _RATING_VERSION_COLUMNS, *extras)


def _merge_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("business_id", "stars")
        .agg(F.sum("n").alias("n"))
        .where(col("n") != 0)
    )


def _get_first_seen_categories(sightings: DataFrame) -> DataFrame:
    earliest = F.min(struct("first_seen_at", "change_id", "business_id")).alias(
        "earliest"
    )
    return (
        sightings.groupBy("place", "category")
        .agg(earliest)
        .select("place", "category", "earliest.*")
    )


CURRENT_REVIEWS = Table(
    "current_reviews",
    f"{schemas.REVIEWS}, reviewed_at timestamp, delivery_id bigint, first_reviewed_at timestamp",
    ("review_id",),
    merge_versions,
)
VERSIONS = Table(
    "versions",
    "review_id string, reviewed_at timestamp, delivery_id bigint, business_id string, stars double",
    ("review_id",),
    _get_latest_ratings,
    review_period,
)
STAR_COUNTS = Table(
    "star_counts",
    "business_id string, stars double, n bigint",
    ("business_id", "stars"),
    _merge_counts,
)
TOP_RATED = Table(
    "top_rated", "business_id string, rank int, avg_rating double, n_reviews bigint"
)
LEADERS = Table("leaders", TOP_RATED.schema)
NEW_CATEGORIES = Table(
    "new_categories",
    "place string, category string, first_seen_at timestamp, business_id string, change_id bigint",
    ("place", "category"),
    _get_first_seen_categories,
)


def current_reviews(job: StreamJob, feed_folder: str) -> None:
    """Upsert the latest version of each review into a table, and quarantine invalid deliveries."""
    feed = job.watch_parquet(feed_folder, schemas.REVIEW_FEED)
    job.update_store(feed, lambda batch: {CURRENT_REVIEWS: get_valid_versions(batch)})
    job.append_to(
        QUARANTINE,
        feed.withColumn("reason", invalid_event_reason()).where(
            col("reason").isNotNull()
        ),
    )


def _compute_count_deltas(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute count deltas for incoming reviews: +1 for the current rating and -1 for the previous one."""
    version = struct(*_RATING_VERSION_COLUMNS)
    versions = stored.withColumn("was_stored", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    latest_versions = versions.groupBy("review_id").agg(
        F.max(version).alias("now"),
        F.max(when(col("was_stored"), version)).alias("before"),
    )
    deltas = (
        struct(f"{name}.business_id", f"{name}.stars", lit(delta).alias("n"))
        for name, delta in [("now", 1), ("before", -1)]
    )
    return _merge_counts(
        latest_versions.select(inline(array(*deltas))).where(col("stars").isNotNull())
    )


def _means(counts: DataFrame) -> DataFrame:
    mean = F.sum(col("stars") * col("n")) / F.sum("n")
    return (
        _merge_counts(counts)
        .groupBy("business_id")
        .agg(mean.alias("avg_rating"), F.sum("n").alias("n_reviews"))
    )


def _get_top_k_candidates(
    leaders: DataFrame, counts: DataFrame, deltas: DataFrame, k: int
) -> DataFrame:
    """Return the top businesses of the updated ranking, at least k of them if that many exist.

    The lowest-ranked previous leader sets the cutoff, and unchanged businesses below it stay below it. Averages are
    therefore recomputed only for changed businesses, unless fewer than k remain at or above the cutoff.
    """
    cutoff = leaders.orderBy(desc("rank")).first()
    if cutoff is None:
        return _means(counts)
    changed_ids = Lookup.of(deltas.select("business_id").distinct())
    wins_tie = (col("avg_rating") == cutoff["avg_rating"]) & (
        col("business_id") <= cutoff["business_id"]
    )
    recomputed = _means(changed_ids.join_to(counts, ["business_id"], "left_semi"))
    unchanged = changed_ids.join_to(
        leaders.drop("rank"), ["business_id"], "left_anti", unique=True
    )
    candidates = unchanged.unionByName(
        recomputed.where((col("avg_rating") > cutoff["avg_rating"]) | wins_tie)
    )
    candidates, metrics = materialize_with_metrics(candidates, n=count("*"))
    return candidates if metrics["n"] >= k else _means(counts)


def top_rated(job: StreamJob, feed_folder: str, k: int = defaults.TOP_K) -> None:
    """Publish the k top-rated businesses after each batch, counting only each review's latest version.

    Keyed state holds each review's latest version and the periods containing its versions. New reviews need no
    lookup, and an edit reads only those periods to find the rating to retract. Totals are stored as counts per
    rating, so retractions are exact and no rounding error accumulates.
    """
    validate_k(k)

    def compute_updates(batch: DataFrame) -> dict[Table, DataFrame]:
        updated_reviews = materialize(batch)
        redelivered = updated_reviews.where(col("n_deliveries") > 1)
        period_versions = job.store.read_periods(
            VERSIONS, distinct_periods(redelivered, explode("periods"))
        )
        stored = Lookup.of(redelivered.select("review_id")).join_to(
            period_versions, ["review_id"], "left_semi", unique=True
        )
        incoming = updated_reviews.drop("n_deliveries", "periods")
        deltas = materialize(_compute_count_deltas(stored, incoming))
        counts = job.store.unmerged(STAR_COUNTS).unionByName(deltas)
        candidates = _get_top_k_candidates(job.store.read(LEADERS), counts, deltas, k)
        leaders = materialize(
            ranked_top_k(candidates, rating_sort_order(), k + RESERVE)
        )
        return {
            VERSIONS: incoming,
            STAR_COUNTS: deltas,
            LEADERS: leaders,
            TOP_RATED: leaders.where(col("rank") <= k),
        }

    history_aggs = count("*").alias("n_deliveries"), collect_set(review_period()).alias(
        "periods"
    )
    versions = get_valid_versions(job.watch_parquet(feed_folder, schemas.REVIEW_FEED))
    job.update_store(
        _get_latest_ratings(versions, *history_aggs),
        compute_updates,
        output_mode="update",
    )


def new_categories(
    job: StreamJob, changes_folder: str, businesses: DataFrame, places: DataFrame
) -> None:
    """Record the earliest listing change for each (place, category) pair not already present in ``businesses``."""
    place_index = SubstringIndex(places.select("place"))
    existing_pairs = Lookup.of(
        explode_place_categories(
            businesses.select(*LISTING_COLUMNS), place_index
        ).distinct()
    )

    def compute_updates(batch: DataFrame) -> dict[Table, DataFrame]:
        upserts = (
            change_events(batch)
            .where("is_open")
            .drop("is_open")
            .withColumnRenamed("changed_at", "first_seen_at")
        )
        return {
            NEW_CATEGORIES: existing_pairs.join_to(
                explode_place_categories(upserts, place_index),
                ["place", "category"],
                "left_anti",
            )
        }

    job.update_store(
        job.watch_parquet(changes_folder, schemas.BUSINESS_CHANGES), compute_updates
    )

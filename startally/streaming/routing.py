"""Streaming jobs that emit rows on arrival, with no watermark: ingestion, location filtering and closure matching."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, sequence, unix_micros

from startally import defaults, schemas
from startally.functions.ratings import is_finite
from startally.functions.times import to_micros, add_duration
from startally.operators.joins import Lookup, lookup_join
from startally.plans.directory import business_ids_in, drop_null_business_ids
from startally.plans.reviews import PAYLOAD_COLUMNS, review_period
from startally.plans.timeline import DELETE
from startally.sources.delimited import REVIEW, classify_lines
from startally.sources.scratch import materialize
from startally.sources.tables import read_parquet_recursive
from startally.store import Table
from startally.streaming.runtime import RESULT, QUARANTINE, StreamJob, distinct_periods

POST_CLOSURE_WINDOW = timedelta(hours=720)

_DELIVERY_COLUMNS = ("delivery_id", "business_id", "review_id", "reviewed_at")
_CLOSURE_COLUMNS = ("change_id", "business_id", "changed_at")

DELIVERIES = Table.filed(
    "deliveries",
    "delivery_id bigint, business_id string, review_id string, reviewed_at timestamp",
    review_period,
)
CLOSURES = Table.filed(
    "closures",
    "change_id bigint, business_id string, changed_at timestamp",
    lambda: review_period("changed_at"),
)
MATCHES = Table(
    "matches",
    "change_id bigint, delivery_id bigint, business_id string, review_id string, "
    "changed_at timestamp, reviewed_at timestamp",
)


def ingest_reviews(job: StreamJob, review_folder: str) -> None:
    """Ingest raw review files into a typed table as they arrive, and quarantine malformed lines."""
    lines = classify_lines(job.watch_text(review_folder), REVIEW)
    is_valid = col("reason").isNull()
    job.append_to(
        RESULT,
        lines.where(is_valid).select(
            "file_id", "review_id", "user_id", "business_id", "stars"
        ),
    )
    job.append_to(
        QUARANTINE, lines.where(~is_valid).select("file", "file_id", "line", "reason")
    )


def location_reviewers(
    job: StreamJob,
    feed_folder: str,
    businesses: DataFrame,
    place: str = defaults.REVIEWER_PLACE,
) -> None:
    """Emit deduplicated deliveries that rate a business in the given place.

    There is no watermark, so deduplication state is never evicted. It holds only the emitted rows.
    """
    business_ids = Lookup.of(business_ids_in(businesses, place))
    ratings = job.watch_parquet(feed_folder, schemas.REVIEW_FEED).where(
        is_finite("stars")
    )
    feed_snapshot = read_parquet_recursive(job.spark, feed_folder, schemas.REVIEW_FEED)
    place_ratings = business_ids.join_to(
        ratings, ["business_id"], "left_semi", skewed_like=feed_snapshot
    )
    job.append_to(RESULT, place_ratings.select(*PAYLOAD_COLUMNS).dropDuplicates())


def reviews_after_closure(
    job: StreamJob,
    feed_folder: str,
    changes_folder: str,
    within: timedelta = POST_CLOSURE_WINDOW,
) -> None:
    """Join each listing deletion to the reviews written up to ``within`` after it, regardless of arrival order.

    Lateness is unbounded, so both sides are retained indefinitely in tables partitioned by period rather than in
    join state. Each batch is joined only with the periods that could contain a match.
    """
    match_periods = explode(
        sequence(
            review_period("changed_at"),
            review_period(add_duration("changed_at", within)),
        )
    )

    def join_to_closures(deliveries: DataFrame, closures: DataFrame) -> DataFrame:
        keyed_deliveries = deliveries.withColumn("period", review_period())
        joined = lookup_join(
            keyed_deliveries,
            closures.withColumn("period", match_periods),
            ["business_id", "period"],
        )
        delay_micros = unix_micros("reviewed_at") - unix_micros("changed_at")
        return joined.where(delay_micros.between(1, to_micros(within))).drop("period")

    def compute_updates(batch: DataFrame) -> dict[Table, DataFrame]:
        batch = materialize(batch)
        deliveries = batch.where(col("reviewed_at").isNotNull()).select(
            *_DELIVERY_COLUMNS
        )
        incoming_closures = batch.where(col("changed_at").isNotNull()).select(
            *_CLOSURE_COLUMNS
        )
        event_time = coalesce("reviewed_at", "changed_at")
        lookback_periods = explode(
            sequence(
                review_period(add_duration(event_time, -within)),
                review_period(event_time),
            )
        )
        stored_closures = job.store.read_periods(
            CLOSURES, distinct_periods(batch, lookback_periods)
        )
        new_closures = materialize(incoming_closures.subtract(stored_closures))
        stored_deliveries = job.store.read_periods(
            DELIVERIES, distinct_periods(new_closures, match_periods)
        )
        matches = join_to_closures(
            deliveries, stored_closures.union(new_closures)
        ).unionByName(join_to_closures(stored_deliveries, new_closures))
        return {DELIVERIES: deliveries, CLOSURES: new_closures, MATCHES: matches}

    feed = job.watch_parquet(feed_folder, schemas.REVIEW_FEED).select(
        *_DELIVERY_COLUMNS
    )
    deletes = job.watch_parquet(changes_folder, schemas.BUSINESS_CHANGES).where(
        col("change_type") == DELETE
    )
    job.update_store(
        drop_null_business_ids(
            feed.unionByName(
                deletes.select(*_CLOSURE_COLUMNS), allowMissingColumns=True
            )
        ),
        compute_updates,
    )

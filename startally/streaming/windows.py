"""Event-time windows over the review feed: daily ratings, low-rating bursts and reviewer sessions.

A delivery is on time if it was received within 72 hours of being written. This is evaluated per row,
so results do not depend on batch sizes. As long as files arrive in the order their rows were received,
no on-time delivery falls behind the watermark. Each window is emitted once, when it closes.

No data is lost silently. Deliveries that are not on time, or that arrive behind the watermark, are
quarantined in the ``SET_ASIDE`` table in the same commit as the window results.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    session_window,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    window,
)

from startally import schemas
from startally.functions.ratings import is_finite
from startally.functions.times import interval, period_index, add_duration, utc_day
from startally.operators.joins import lookup_join
from startally.plans.reviews import (
    ALLOWED_LATENESS,
    PAYLOAD_COLUMNS,
    has_user_and_business,
    is_valid_rating,
    timing_violation_reason,
    review_period,
)
from startally.sources.filesystem import FileSystem
from startally.sources.scratch import materialize_with_metrics
from startally.sources.tables import read_parquet_recursive
from startally.store import Table
from startally.streaming.runtime import StreamJob, distinct_periods

DAY = timedelta(days=1)

BURST_WINDOW = timedelta(hours=24)
BURST_SLIDE = timedelta(hours=6)
LOW_STARS = 2
MIN_LOW_USERS = 5

SESSION_GAP = timedelta(minutes=30)

DAYS = Table(
    "days", "business_id string, day date, n_ratings bigint, avg_rating double"
)
BURSTS = Table(
    "bursts", "business_id string, window_start timestamp, n_users bigint, n_low bigint"
)
SESSIONS = Table(
    "sessions",
    "user_id string, session_start timestamp, session_end timestamp, n_businesses bigint",
)
SET_ASIDE = Table("set_aside", f"{schemas.REVIEW_FEED}, reason string")
VISITS = Table.filed(
    "visits", "user_id string, business_id string, reviewed_at timestamp", review_period
)

# Maximum event time in milliseconds, as of the last batch and as of the batch before it.
_PROGRESS = Table("progress", "newest bigint, newest_before bigint")

# Spark drops rows exactly at the watermark, but a delivery delayed by exactly 72 hours is still on time.
_WATERMARK_DELAY = ALLOWED_LATENESS + timedelta(seconds=1)

# Spark's watermark starts at 1970, so shift event times forward. A whole-day offset keeps the windows aligned.
_EVENT_TIME_LEAD = timedelta(days=1_000_000)


def _progress_path(job: StreamJob) -> str:
    return f"{job.path}/clock"


def _to_review_time(event_time: Column | str) -> Column:
    return add_duration(event_time, -_EVENT_TIME_LEAD)


def _define_windowed_query(
    job: StreamJob,
    feed_folder: str,
    is_eligible: Column,
    aggregate_windows: Callable[[DataFrame], DataFrame],
    compute_updates: Callable[[DataFrame, DataFrame], dict[Table, DataFrame]],
) -> None:
    """Apply ``aggregate_windows`` to deduplicated, eligible, on-time deliveries, watermarked on ``event_time``.

    ``compute_updates`` receives each batch's closed windows and accepted deliveries. Heartbeats from
    ``mark_end_of_feed`` pass through ``aggregate_windows`` as rows with only ``event_time`` set.
    """
    FileSystem(job.spark).make_folder(_progress_path(job))
    heartbeats = job.spark.readStream.schema("reviewed_at timestamp").parquet(
        _progress_path(job)
    )
    feed = job.watch_parquet(feed_folder, schemas.REVIEW_FEED)
    event_time = add_duration("reviewed_at", _EVENT_TIME_LEAD)
    arrivals = feed.withColumns(
        {
            "reason": timing_violation_reason(),
            "event_time": when(
                is_eligible & timing_violation_reason().isNull(), event_time
            ),
        }
    ).unionByName(
        heartbeats.select(event_time.alias("event_time")), allowMissingColumns=True
    )
    events = arrivals.where(col("event_time").isNotNull()).select(
        *PAYLOAD_COLUMNS, "event_time"
    )
    closed_windows = aggregate_windows(
        events.withWatermark("event_time", interval(_WATERMARK_DELAY)).dropDuplicates()
    )

    def compute_all_updates(batch: DataFrame) -> dict[Table, DataFrame]:
        batch, metrics = materialize_with_metrics(
            batch, newest=F.max(unix_millis("arrival.event_time"))
        )
        max_event_ms, prev_max_event_ms = job.store.read(_PROGRESS).first() or (0, 0)
        # Spark drops late rows using the previous batch's watermark, which is derived from the batches before it.
        is_behind_watermark = col("event_time") <= add_duration(
            timestamp_millis(lit(prev_max_event_ms)), -_WATERMARK_DELAY
        )
        reason = when(is_behind_watermark, "out_of_order").otherwise(col("reason"))
        incoming = batch.select("arrival.*").withColumn("reason", reason)
        accepted = incoming.where(is_eligible & col("reason").isNull())
        progress = [
            lit(event_ms).cast("long")
            for event_ms in (max(max_event_ms, metrics["newest"] or 0), max_event_ms)
        ]
        return {
            **compute_updates(
                batch.where(col("closed").isNotNull()).select("closed.*"), accepted
            ),
            SET_ASIDE: incoming.where(col("reason").isNotNull()).drop("event_time"),
            _PROGRESS: job.spark.range(1, numPartitions=1)
            .select(*progress)
            .toDF("newest", "newest_before"),
        }

    tagged_streams = closed_windows.select(
        struct("*").alias("closed")
    ), arrivals.select(struct("*").alias("arrival"))
    job.update_store(
        DataFrame.unionByName(*tagged_streams, allowMissingColumns=True),
        compute_all_updates,
    )


def mark_end_of_feed(job: StreamJob, feed_folder: str) -> None:
    """Write an end-of-feed heartbeat so that the job's next run closes its remaining windows.

    Only newer rows advance the watermark, so the final windows would otherwise stay open indefinitely.
    A job with ``max_files_per_batch`` set must process its backlog first.
    """
    received_times = read_parquet_recursive(
        job.spark, feed_folder, schemas.REVIEW_FEED
    ).select("received_at")
    max_processed_time = (
        job.store.read(_PROGRESS)
        .where("newest > 0")
        .select(_to_review_time(timestamp_millis("newest")))
    )
    flush_time = add_duration(
        F.max("received_at"), _WATERMARK_DELAY + 2 * max(DAY, BURST_WINDOW, SESSION_GAP)
    )
    heartbeat = received_times.union(max_processed_time).select(
        flush_time.alias("reviewed_at")
    )
    heartbeat.dropna().write.mode("append").parquet(_progress_path(job))


def daily_ratings(job: StreamJob, feed_folder: str) -> None:
    """Publish the rating count and average rating per business and UTC day."""

    def aggregate_daily(events: DataFrame) -> DataFrame:
        return (
            events.groupBy("business_id", window("event_time", interval(DAY)))
            .agg(count("stars").alias("n_ratings"), avg("stars").alias("avg_rating"))
            .where(col("n_ratings") > 0)
            .select(
                "business_id",
                utc_day(_to_review_time("window.start")).alias("day"),
                "n_ratings",
                "avg_rating",
            )
        )

    _define_windowed_query(
        job,
        feed_folder,
        is_valid_rating(),
        aggregate_daily,
        lambda closed_windows, _: {DAYS: closed_windows},
    )


def low_rating_bursts(
    job: StreamJob, feed_folder: str, min_low_users: int = MIN_LOW_USERS
) -> None:
    """Alert when most of a business's reviewers in 24 hours, and at least ``min_low_users``, give two stars or fewer."""

    def detect_bursts(events: DataFrame) -> DataFrame:
        sliding_window = window(
            "event_time", interval(BURST_WINDOW), interval(BURST_SLIDE)
        )
        # Chain two aggregations to get an exact distinct user count, with one small state row per user.
        return (
            events.groupBy(sliding_window, "business_id", "user_id")
            .agg(F.min("stars").alias("lowest"))
            .groupBy("window", "business_id")
            .agg(
                count("*").alias("n_users"),
                count_if(col("lowest") <= LOW_STARS).alias("n_low"),
            )
            .where(
                (col("n_low") >= min_low_users) & (2 * col("n_low") > col("n_users"))
            )
            .select(
                "business_id",
                _to_review_time("window.start").alias("window_start"),
                "n_users",
                "n_low",
            )
        )

    _define_windowed_query(
        job,
        feed_folder,
        has_user_and_business() & is_finite("stars"),
        detect_bursts,
        lambda closed_windows, _: {BURSTS: closed_windows},
    )


def _count_businesses(sessions: DataFrame, visits: DataFrame) -> DataFrame:
    """Count the distinct businesses in each session. A user's sessions never share a 30-minute bucket."""
    time_buckets = sequence(
        period_index("session_start", SESSION_GAP),
        period_index("session_end", SESSION_GAP),
    )
    bucketed_visits = visits.withColumn(
        "slot", period_index("reviewed_at", SESSION_GAP)
    )
    return (
        lookup_join(
            bucketed_visits,
            sessions.withColumn("slot", explode(time_buckets)),
            ["user_id", "slot"],
        )
        .where(col("reviewed_at").between(col("session_start"), col("session_end")))
        .groupBy("user_id", "session_start", "session_end")
        .agg(count_distinct("business_id").alias("n_businesses"))
    )


def reviewer_sessions(job: StreamJob, feed_folder: str) -> None:
    """Group each user's reviews into sessions that end after more than 30 minutes of inactivity.

    State holds only the session bounds, since a bot can rate an unbounded number of businesses in one
    session. Businesses are counted when the session closes, from the overlapping periods of the job's own
    ``VISITS`` table. Input files can be archived as soon as they have been processed.
    """

    def compute_session_bounds(events: DataFrame) -> DataFrame:
        return (
            events.groupBy(
                "user_id", session_window("event_time", interval(SESSION_GAP))
            )
            .agg(
                F.min("reviewed_at").alias("session_start"),
                F.max("reviewed_at").alias("session_end"),
            )
            .drop("session_window")
        )

    def compute_updates(
        closed_sessions: DataFrame, accepted: DataFrame
    ) -> dict[Table, DataFrame]:
        session_periods = explode(
            sequence(review_period("session_start"), review_period("session_end"))
        )
        stored_visits = job.store.read_periods(
            VISITS, distinct_periods(closed_sessions, session_periods)
        )
        new_visits = accepted.select(*stored_visits.columns)
        return {
            VISITS: new_visits,
            SESSIONS: _count_businesses(
                closed_sessions, stored_visits.union(new_visits)
            ),
        }

    _define_windowed_query(
        job,
        feed_folder,
        has_user_and_business(),
        compute_session_bounds,
        compute_updates,
    )

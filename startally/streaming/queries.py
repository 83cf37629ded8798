"""Backfill the streaming jobs from the archived tables in a data directory.

The archive is replayed in several batches, and the job resumes from its checkpoint for each one.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from startally.replay import Replay
from startally.session import shuffle_partitions
from startally.sources.scratch import scratch_path
from startally.sources.tables import load_table, load_tables
from startally.streaming import routing, tables, windows
from startally.streaming.runtime import StreamJob

_ROWS_PER_STATE_PARTITION = 25_000


def _load_feed_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.of_feed(load_table(spark, data_dir, "review_feed"))


def _load_changes_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.of_changes(load_table(spark, data_dir, "business_changes"))


def _new_job(spark: SparkSession, replay: Replay) -> StreamJob:
    """Create a job with its state partition count sized to the archive, since each one writes files in every batch.

    Each stateful task also reports a metric for every state partition, so metric volume is quadratic in the partition
    count. Once every core has a partition, the count therefore grows only with the square root of the archive size.
    """
    target_partitions = 2 + replay.n_rows // _ROWS_PER_STATE_PARTITION
    max_partitions = max(
        spark.sparkContext.defaultParallelism, 2 * math.isqrt(target_partitions)
    )
    n_partitions = min(target_partitions, max_partitions, shuffle_partitions(spark))
    return StreamJob(
        spark, scratch_path(spark, "stream"), state_partitions=n_partitions
    )


def _backfill(
    spark: SparkSession,
    declare: Callable[..., None],
    replays: list[Replay],
    *static: DataFrame,
) -> StreamJob:
    job = _new_job(spark, replays[0])
    declare(job, *(replay.folder for replay in replays), *static)
    for _ in zip(*replays, strict=True):
        job.run()
    return job


def _backfill_windows(
    spark: SparkSession, declare: Callable[[StreamJob, str], None], feed: Replay
) -> StreamJob:
    job = _new_job(spark, feed)
    declare(job, feed.folder)
    for is_last in feed:
        if is_last:
            windows.mark_end_of_feed(job, feed.folder)
        job.run(more_follows=not is_last)
    return job


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw review files into a typed table as they arrive, and return that table."""
    replay = Replay.of_delivery(load_table(spark, data_dir, "review_lines"))
    return _backfill(spark, routing.ingest_reviews, [replay]).appended()


def stream_location_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct review deliveries for businesses in the default place."""
    businesses = load_table(spark, data_dir, "businesses")
    return _backfill(
        spark,
        routing.location_reviewers,
        [_load_feed_replay(spark, data_dir)],
        businesses,
    ).appended()


def stream_reviews_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews written within 30 days after their business's listing was deleted."""
    replays = [
        _load_feed_replay(spark, data_dir),
        _load_changes_replay(spark, data_dir),
    ]
    return _backfill(spark, routing.reviews_after_closure, replays).store.read_log(
        routing.MATCHES
    )


def stream_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review."""
    return _backfill(
        spark, tables.current_reviews, [_load_feed_replay(spark, data_dir)]
    ).store.read(tables.CURRENT_REVIEWS)


def stream_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated businesses as of the last batch."""
    return _backfill(
        spark, tables.top_rated, [_load_feed_replay(spark, data_dir)]
    ).store.read(tables.TOP_RATED)


def stream_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that listing changes introduced to a place, with the time and business of each."""
    static = load_tables(spark, data_dir, "businesses", "places")
    job = _backfill(
        spark, tables.new_categories, [_load_changes_replay(spark, data_dir)], *static
    )
    return job.store.read(tables.NEW_CATEGORIES).drop("change_id")


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rating count and average per business, excluding late data."""
    return _backfill_windows(
        spark, windows.daily_ratings, _load_feed_replay(spark, data_dir)
    ).store.read_log(windows.DAYS)


def stream_low_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for businesses that received low ratings from many users within a day."""
    return _backfill_windows(
        spark, windows.low_rating_bursts, _load_feed_replay(spark, data_dir)
    ).store.read_log(windows.BURSTS)


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's review sessions, with the number of businesses rated per session."""
    return _backfill_windows(
        spark, windows.reviewer_sessions, _load_feed_replay(spark, data_dir)
    ).store.read_log(windows.SESSIONS)

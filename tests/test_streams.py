"""Test the streaming jobs one micro-batch at a time: late data, boundary conditions and failure recovery.

Each run recreates the job from its directory to simulate a process restart. All malformed rows are
synthetic.
"""

import math
import os
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from startally import schemas
from startally.plans.reviews import ALLOWED_LATENESS
from startally.sources.sinks import UnsafeOutputError
from startally.store import TableStore
from startally.streaming import queries, routing, tables, windows
from startally.streaming.runtime import QUARANTINE, StreamJob
from tests.comparison import assert_rows_equal
from tests.made_up import timestamp_at, make_df, write_parquet, write_text


class StreamHarness:
    """Manage the landing directories and job directory for a streaming test."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        self.feed = str(root / "feed")
        self.changes = str(root / "changes")
        self._numbers = count(1)
        for landing_dir in (self.feed, self.changes):
            Path(landing_dir).mkdir()

    def deliver(self, *reviews: tuple, delay: timedelta = timedelta(0)) -> None:
        """Write (review, user, business, stars, time) rows to one feed file with increasing delivery IDs."""
        rows = [
            (next(self._numbers), *review, (review[-1] or timestamp_at()) + delay)
            for review in reviews
        ]
        write_parquet(f"{self.feed}/{rows[0][0]}.parquet", schemas.REVIEW_FEED, rows)

    def change(self, *changes: tuple) -> None:
        write_parquet(
            f"{self.changes}/{next(self._numbers)}.parquet",
            schemas.BUSINESS_CHANGES,
            changes,
        )

    def run(self, declare, *args, **kwargs) -> StreamJob:
        job = StreamJob(self.spark, str(self.root / "job"), state_partitions=2)
        declare(job, *args, **kwargs)
        job.run()
        return job

    def forget_last_commits(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash just after the sinks write their last batch."""
        for commits_dir in (self.root / "job/checkpoints").glob("*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def site(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_ingest_does_not_duplicate_rows_after_restart(site):
    write_text(
        Path(site.feed, "reviews-1.txt"), ["r::u::b::4", "r::u::b::4", "cut::off"]
    )
    write_text(Path(site.feed, "_reviews-2.txt"), ["still::being::copied::1"])
    site.run(routing.ingest_reviews, site.feed)
    site.forget_last_commits()
    write_text(Path(site.feed, "reviews-3.txt"), ["::::::2.5f"])
    job = site.run(routing.ingest_reviews, site.feed)
    assert_rows_equal(
        job.appended(), [(1, "r", "u", "b", 4.0)] * 2 + [(3, "", "", "", 2.5)]
    )
    assert_rows_equal(
        job.appended(QUARANTINE).drop("file"), [(1, "cut::off", "missing_field")]
    )


def test_files_are_ingested_regardless_of_modification_time(site):
    write_text(Path(site.feed, "reviews-2.txt"), ["r::u::b::4"])
    site.run(routing.ingest_reviews, site.feed)
    os.utime(
        write_text(Path(site.feed, "reviews-1.txt"), ["r::u::b::4"]),
        (timestamp_at(days=-900).timestamp(),) * 2,
    )
    assert_rows_equal(
        site.run(routing.ingest_reviews, site.feed).appended().select("file_id"),
        [(1,), (2,)],
    )


def test_long_running_job_stops_all_queries_when_one_fails(site, stop_at_marker):
    job = StreamJob(site.spark, str(site.root / "job"))
    tables.current_reviews(job, site.feed)
    site.deliver(("r", "u", "b", 4.0, timestamp_at()))
    stop_at_marker()
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.run(interval="1 second")
    assert not site.spark.streams.active


def test_job_rejects_output_inside_source_directory(site):
    with pytest.raises(UnsafeOutputError):
        site.run(routing.ingest_reviews, str(site.root))


def test_run_preserves_session_config(site):
    original_conf = site.spark.conf.getAll
    site.run(routing.ingest_reviews, site.feed)
    assert site.spark.conf.getAll == original_conf


def test_redeliveries_are_deduplicated_regardless_of_delay(site):
    businesses = make_df(
        site.spark,
        schemas.BUSINESSES,
        [("b", "Stanford", None), ("b", "Stanford Ave", None), ("far", "Oz", None)],
    )
    anonymous = (None, None, "b", 4.0, None)
    edited = (None, None, "b", 5.0, None)
    site.deliver(
        anonymous,
        anonymous,
        ("r", "u", "far", 4.0, timestamp_at()),
        ("r", "u", "b", math.nan, timestamp_at()),
    )
    assert_rows_equal(
        site.run(routing.location_reviewers, site.feed, businesses).appended(),
        [anonymous],
    )
    site.forget_last_commits()
    site.deliver(anonymous, edited, delay=timedelta(days=900))
    assert_rows_equal(
        site.run(routing.location_reviewers, site.feed, businesses).appended(),
        [anonymous, edited],
    )


def test_all_hot_key_reviews_are_emitted_when_lookup_is_too_large_to_broadcast(
    strained_spark, tmp_path
):
    harness = StreamHarness(strained_spark, tmp_path)
    matched, unmatched = (
        [(f"r{i}", "u", business, 4.0, timestamp_at()) for i in range(50)]
        for business in ("b", "far")
    )
    harness.deliver(*matched, *unmatched, *matched)
    businesses = make_df(strained_spark, schemas.BUSINESSES, [("b", "Stanford", None)])
    assert_rows_equal(
        harness.run(routing.location_reviewers, harness.feed, businesses).appended(),
        matched,
    )


def test_closures_match_reviews_regardless_of_arrival_order(site):
    event_times = {
        "same": timestamp_at(),
        "just after": timestamp_at(microseconds=1),
        "last": timestamp_at(hours=720),
        "beyond": timestamp_at(hours=720, microseconds=1),
    }
    first_closure = (1, "a", "delete", None, None, timestamp_at())
    site.change(
        first_closure, (2, "a", "upsert", "reopened", None, timestamp_at(seconds=1))
    )
    site.deliver(*((name, "u", "b", None, time) for name, time in event_times.items()))
    assert (
        site.run(routing.reviews_after_closure, site.feed, site.changes)
        .store.read_log(routing.MATCHES)
        .isEmpty()
    )

    site.change(
        first_closure,
        (3, "b", "delete", None, None, timestamp_at()),
        (4, "b", "DELETE", None, None, timestamp_at()),
    )
    site.deliver(
        *((name, "u", "a", None, time) for name, time in event_times.items()),
        delay=timedelta(days=900),
    )
    matches = site.run(
        routing.reviews_after_closure, site.feed, site.changes
    ).store.read_log(routing.MATCHES)
    assert_rows_equal(
        matches.select("change_id", "review_id"),
        [(change_id, name) for change_id in (1, 3) for name in ("just after", "last")],
    )


def test_late_older_version_updates_first_review_time_but_not_current_rating(site):
    site.deliver(
        ("r", "u", "b", 2.0, timestamp_at(days=5)),
        ("r", "u", "b", 4.0, timestamp_at(days=5)),
        ("", "u", "b", 1.0, timestamp_at()),
    )
    site.run(tables.current_reviews, site.feed)
    site.forget_last_commits()
    site.deliver(
        ("r", "u", "b", 1.0, timestamp_at(days=1)),
        ("r", "u", "b", None, timestamp_at(days=9)),
        delay=timedelta(days=900),
    )
    job = site.run(tables.current_reviews, site.feed)
    assert_rows_equal(
        job.store.read(tables.CURRENT_REVIEWS),
        [("r", "u", "b", 4.0, timestamp_at(days=5), 2, timestamp_at(days=1))],
    )
    assert_rows_equal(
        job.appended(QUARANTINE).select("delivery_id", "reason"),
        [(3, "no_review_id"), (5, "bad_rating")],
    )


@pytest.mark.parametrize("after", [False, True])
def test_edits_retract_previous_ratings_exactly_once(site, stop_at_marker, after):
    site.deliver(
        ("typo", "u", "a", 1e18, timestamp_at()),
        ("steady", "u", "a", 3.0, timestamp_at()),
        ("moved", "u", "b", 5.0, timestamp_at()),
    )
    top_rated_df = site.run(tables.top_rated, site.feed).store.read(tables.TOP_RATED)
    assert_rows_equal(top_rated_df.select("business_id", "rank"), [("a", 1), ("b", 2)])

    site.deliver(
        ("typo", "u", "a", 1.0, timestamp_at(days=1)),
        ("steady", "u", "a", 3.0, timestamp_at()),
        ("moved", "u", "c", 5.0, timestamp_at(days=1)),
    )
    stop_at_marker(after=after)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        site.run(tables.top_rated, site.feed)
    assert_rows_equal(
        site.run(tables.top_rated, site.feed).store.read(tables.TOP_RATED),
        [("c", 1, 5.0, 1), ("a", 2, 2.0, 2)],
    )


def test_late_earlier_change_corrects_first_occurrence_of_category(site):
    businesses = make_df(site.spark, schemas.BUSINESSES, [(None, "Oz", "List(Known)")])
    static_tables = businesses, make_df(site.spark, schemas.PLACES, [("Oz",)])
    site.change((1, "second", "upsert", "Oz", "List(Known, New)", timestamp_at(days=2)))
    site.run(tables.new_categories, site.changes, *static_tables)
    site.change(
        (2, "first", "upsert", "Oz", "List(New)", timestamp_at(days=1)),
        (3, "first", "delete", "Oz", "List(Other)", timestamp_at(days=3)),
    )
    job = site.run(tables.new_categories, site.changes, *static_tables)
    assert_rows_equal(
        job.store.read(tables.NEW_CATEGORIES),
        [("Oz", "New", timestamp_at(days=1), "first", 2)],
    )


def test_daily_window_allows_exactly_72_hours_of_lateness(site):
    end_of_day = timestamp_at(days=1, microseconds=-1)
    first_review = ("r1", None, "b", 5.0, end_of_day)
    site.deliver(first_review, ("r2", "u", "b", 1.0, end_of_day + ALLOWED_LATENESS))
    assert (
        site.run(windows.daily_ratings, site.feed)
        .store.read_log(windows.DAYS)
        .isEmpty()
    )

    site.deliver(
        first_review, ("r1", None, "b", 4.0, end_of_day), delay=ALLOWED_LATENESS
    )
    site.deliver(
        ("late", "u", "b", 1.0, end_of_day),
        delay=ALLOWED_LATENESS + timedelta(microseconds=1),
    )
    site.deliver(
        ("early", "u", "b", 1.0, timestamp_at(days=500)),
        ("undated", "u", "b", 1.0, None),
        delay=timedelta(days=-496),
    )
    site.deliver(("r3", "u", "b", 2.0, timestamp_at(days=5)))
    job = site.run(windows.daily_ratings, site.feed)
    closed_windows = [("b", timestamp_at().date(), 2, 4.5)]
    assert_rows_equal(job.store.read_log(windows.DAYS), closed_windows)

    site.forget_last_commits()
    windows.mark_end_of_feed(job, site.feed)
    job = site.run(windows.daily_ratings, site.feed)
    closed_windows += [
        ("b", timestamp_at(days=3).date(), 1, 1.0),
        ("b", timestamp_at(days=5).date(), 1, 2.0),
    ]
    assert_rows_equal(job.store.read_log(windows.DAYS), closed_windows)
    assert_rows_equal(
        job.store.read_log(windows.SET_ASIDE).select("review_id", "reason"),
        [("late", "late"), ("early", "early"), ("undated", "no_review_time")],
    )


def test_out_of_order_reviews_are_either_counted_or_quarantined(site):
    watermark = timestamp_at(days=7, seconds=-1)
    site.deliver(("newest", "u", "b", 4.0, timestamp_at(days=10)))
    site.run(windows.daily_ratings, site.feed)
    event_times = {
        "far behind": timestamp_at(),
        "on the mark": watermark,
        "just ahead": watermark + timedelta(microseconds=1),
    }
    site.deliver(*((name, "u", "b", 4.0, time) for name, time in event_times.items()))
    windows.mark_end_of_feed(StreamJob(site.spark, str(site.root / "job")), site.feed)
    store = site.run(windows.daily_ratings, site.feed).store
    assert_rows_equal(
        store.read_log(windows.DAYS).select("day", "n_ratings"),
        [(timestamp_at(days=n).date(), 1) for n in (6, 10)],
    )
    assert_rows_equal(
        store.read_log(windows.SET_ASIDE).select("review_id", "reason"),
        [("far behind", "out_of_order"), ("on the mark", "out_of_order")],
    )


@pytest.mark.parametrize(
    ("declare", "table", "rows_at"),
    [
        (
            windows.daily_ratings,
            windows.DAYS,
            lambda name, time: [(name, time.date(), 5, 1.0)],
        ),
        (
            windows.low_rating_bursts,
            windows.BURSTS,
            lambda name, time: [
                (name, time - timedelta(hours=hours), 5, 5) for hours in (0, 6, 12, 18)
            ],
        ),
        (
            windows.reviewer_sessions,
            windows.SESSIONS,
            lambda name, time: [(user, time, time, 1) for user in "abcde"],
        ),
    ],
)
def test_reviews_at_or_before_unix_epoch_are_counted(site, declare, table, rows_at):
    event_times = {
        str(year): datetime(year, 1, 1, tzinfo=UTC) for year in (2, 1969, 1970)
    }
    site.deliver(
        *(
            ("r", user, name, 1.0, time)
            for name, time in event_times.items()
            for user in "abcde"
        )
    )
    windows.mark_end_of_feed(StreamJob(site.spark, str(site.root / "job")), site.feed)
    expected = [
        row for name, time in event_times.items() for row in rows_at(name, time)
    ]
    assert_rows_equal(site.run(declare, site.feed).store.read_log(table), expected)


@pytest.mark.parametrize(
    "declare",
    [tables.top_rated, routing.reviews_after_closure, windows.reviewer_sessions],
)
def test_batch_reads_only_affected_periods(site, monkeypatch, declare):
    source_dirs = (
        [site.feed, site.changes]
        if declare is routing.reviews_after_closure
        else [site.feed]
    )
    site.deliver(
        *((f"r{day}", "u", "b", 4.0, timestamp_at(days=day)) for day in range(200))
    )
    site.run(declare, *source_dirs)
    row_counts = []

    def read_periods_spy(store, table, periods, read_periods=TableStore.read_periods):
        df = read_periods(store, table, periods)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(TableStore, "read_periods", read_periods_spy)
    site.deliver(("r3", "u", "b", 1.0, timestamp_at(days=201)))
    site.change((1, "b", "delete", None, None, timestamp_at(days=190)))
    site.run(declare, *source_dirs)
    assert 0 < sum(row_counts) <= 20


def test_burst_requires_five_low_rating_users_and_a_majority(site):
    def make_ratings(business: str, stars: float, users: str) -> list[tuple]:
        return [("r", user, business, stars, timestamp_at(hours=6)) for user in users]

    site.deliver(
        *make_ratings("mobbed", 2.0, "abcd"),
        *make_ratings("mobbed", 5.0, "awxyz"),
        *make_ratings("one user", 1.0, "aaaaaa"),
    )
    site.deliver(
        *make_ratings("divisive", 1.0, "abcde"), *make_ratings("divisive", 2.5, "vwxyz")
    )
    site.run(windows.low_rating_bursts, site.feed)
    site.deliver(
        ("r", "e", "mobbed", 1.0, timestamp_at(hours=-12)), delay=timedelta(hours=60)
    )
    windows.mark_end_of_feed(StreamJob(site.spark, str(site.root / "job")), site.feed)
    alerts = site.run(windows.low_rating_bursts, site.feed).store.read_log(
        windows.BURSTS
    )
    assert_rows_equal(alerts, [("mobbed", timestamp_at(hours=-12), 9, 5)])


def test_late_review_merges_sessions_after_source_files_are_archived(
    site, stop_at_marker
):
    site.deliver(
        ("r", "u", "a", None, timestamp_at()),
        ("r", "u", "a", None, timestamp_at(minutes=60)),
        ("r", "u", "c", None, timestamp_at(minutes=90, microseconds=1)),
    )
    site.run(windows.reviewer_sessions, site.feed)
    for processed_file in Path(site.feed).iterdir():
        processed_file.rename(site.root / f"archived-{processed_file.name}")
    site.deliver(
        ("r", "u", "b", None, timestamp_at(minutes=30)),
        ("r", "u", "", None, timestamp_at(minutes=75)),
        delay=timedelta(hours=71),
    )
    site.deliver(
        ("r", "u", "too late", None, timestamp_at(minutes=31)),
        delay=timedelta(hours=73),
    )
    windows.mark_end_of_feed(StreamJob(site.spark, str(site.root / "job")), site.feed)
    stop_at_marker(2, after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        site.run(windows.reviewer_sessions, site.feed)
    sessions = site.run(windows.reviewer_sessions, site.feed).store.read_log(
        windows.SESSIONS
    )
    isolated_time = timestamp_at(minutes=90, microseconds=1)
    assert_rows_equal(
        sessions,
        [
            ("u", timestamp_at(), timestamp_at(minutes=60), 2),
            ("u", isolated_time, isolated_time, 1),
        ],
    )


def test_batch_recomputes_only_affected_businesses_until_reserve_is_exhausted(
    site, monkeypatch
):
    recomputed_ids = []

    def means_spy(counts, compute_means=tables._means):
        recomputed_ids.append(
            "".join(sorted({row["business_id"] for row in counts.collect()}))
        )
        return compute_means(counts)

    def run_top_rated(day: int, **stars: float) -> list[str]:
        recomputed_ids.clear()
        site.deliver(
            *(
                (business, "u", business, rating, timestamp_at(days=day))
                for business, rating in stars.items()
            )
        )
        top_rated_df = site.run(tables.top_rated, site.feed, k=2).store.read(
            tables.TOP_RATED
        )
        return [row["business_id"] for row in top_rated_df.orderBy("rank").collect()]

    monkeypatch.setattr(tables, "RESERVE", 1)
    monkeypatch.setattr(tables, "_means", means_spy)
    assert run_top_rated(0, a=5.0, b=4.0, d=3.0, e=3.0, f=1.0) == ["a", "b"]
    assert (run_top_rated(1, a=2.0, c=3.0, f=3.0), recomputed_ids) == (
        ["b", "c"],
        ["acf"],
    )
    assert (run_top_rated(2, b=1.0, c=2.5), recomputed_ids) == (
        ["d", "e"],
        ["bc", "abcdef"],
    )


def test_state_partition_count_grows_at_most_with_square_root_of_archive_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000000")
    n_rows = 1_000_000 * session.sparkContext.defaultParallelism
    tiny, small, large = (
        queries._new_job(session, SimpleNamespace(n_rows=size))._state_partitions
        for size in (10, n_rows, 100 * n_rows)
    )
    assert tiny == 2
    assert session.sparkContext.defaultParallelism <= small < large <= 11 * small

"""Tests for the analyses, using small synthetic datasets with hand-computed expected results."""

import math
from datetime import date

import pytest

from startally import schemas
from startally.plans import (
    audience,
    audits,
    categories,
    directory,
    network,
    rankings,
    ratings,
    timeline,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import timestamp_at, make_df, make_reviews_df

BUSINESS_ROWS = [
    ("a", "1 Elm St Oz 94301", "List(Food, Bars)"),
    ("b", "2 Elm St Oz 94301", "List(Food, Bars)"),
    ("c", "Oz near Ev 94305", "List(food)"),
]
RATING_ROWS = [
    ("u", "a", 5.0),
    ("u", "a", 3.0),
    ("v", "a", 1.0),
    ("u", "b", 4.0),
    ("v", "b", 4.0),
    ("w", "c", 5.0),
]


@pytest.fixture
def businesses(spark):
    return make_df(spark, schemas.BUSINESSES, BUSINESS_ROWS)


@pytest.fixture
def reviews(spark):
    return make_reviews_df(spark, RATING_ROWS)


@pytest.fixture
def places(spark):
    return make_df(spark, schemas.PLACES, [("Oz",), ("Ev",)])


@pytest.fixture
def changes(spark):
    events = [
        ("upsert", "moved", 1),
        ("upsert", "moved", 2),
        ("delete", None, 3),
        ("upsert", "back", 4),
    ]
    return make_df(
        spark,
        schemas.BUSINESS_CHANGES,
        [
            (day, "a", op, address, None, timestamp_at(days=day))
            for op, address, day in events
        ],
    )


def make_feed_df(spark, rows: list[tuple]):
    """Build a review feed DataFrame from (review ID, user ID, business ID, stars, day written, day received) rows."""
    timestamps = [
        (
            None if written_day is None else timestamp_at(days=written_day),
            timestamp_at(days=received_day),
        )
        for *_, written_day, received_day in rows
    ]
    return make_df(
        spark,
        schemas.REVIEW_FEED,
        [(i, *row[:4], *timestamps[i]) for i, row in enumerate(rows)],
    )


def test_reviewer_consensus_is_numerically_stable_for_equal_and_extreme_ratings(
    either_spark,
):
    equal_ratings = [
        (user, f"{stars} by {n}", stars)
        for stars in (3.3, 4.2, 0.1)
        for n in (3, 4)
        for user in "uvwx"[:n]
    ]
    reviews = make_reviews_df(
        either_spark, [*equal_ratings, ("huge", "b", 1e18), ("plain", "b", 4.0)]
    )
    profiles = {
        row[0]: row[1:] for row in collect_rows(audience.reviewer_profiles(reviews))
    }
    assert [profiles[user][-2:] for user in "uvwx"] == [(0, 0)] * 4
    assert profiles["huge"] == (1, 1, 1e18, 4.0, 1, 0)
    assert profiles["plain"] == (1, 1, 4.0, 1e18, 0, 1)


def test_competitor_rating_is_exact_for_equal_and_extreme_ratings(either_spark):
    ratings_by_category = {
        "Low": [3.3] * 3,
        "High": [4.2] * 4,
        "Apart": [1e18, 4.0],
        "Alone": [2.0],
    }
    rows = [
        (f"{category} {i}", category, stars)
        for category, category_ratings in ratings_by_category.items()
        for i, stars in enumerate(category_ratings)
    ]
    businesses_df = make_df(
        either_spark,
        schemas.BUSINESSES,
        [
            (business_id, "Oz 94301", f"List({category})")
            for business_id, category, _ in rows
        ],
    )
    competitors_df = rankings.local_competitors(
        make_reviews_df(
            either_spark, [("u", business_id, stars) for business_id, _, stars in rows]
        ),
        businesses_df,
    )
    assert set(
        collect_rows(
            competitors_df.select("avg_rating", "n_rivals", "n_better", "rival_rating")
        )
    ) == {
        (3.3, 2, 0, 3.3),
        (4.2, 3, 0, 4.2),
        (1e18, 1, 0, 4.0),
        (4.0, 1, 1, 1e18),
        (2.0, 0, 0, None),
    }


def test_retention_counts_users_returning_after_inactivity(spark, reviews):
    user_days = [
        ("u", 0),
        ("u", 1),
        ("u", 40),
        ("v", 1),
        ("new", 0),
        ("new", 2),
        ("", 0),
        ("undated", None),
    ]
    feed_df = make_feed_df(
        spark, [("r", user, None, None, day, 90) for user, day in user_days]
    )
    cohort_month = date(2025, 1, 1)
    assert_rows_equal(
        audience.reviewer_retention(feed_df, reviews),
        [
            (cohort_month, False, 0, 2, 2, 1.0),
            (cohort_month, False, 2, 2, 1, 0.5),
            (cohort_month, True, 0, 1, 1, 1.0),
            (cohort_month, True, 1, 1, 1, 1.0),
        ],
    )


def test_listing_history_creates_no_version_for_noop_change(businesses, changes):
    assert_rows_equal(
        timeline.listing_history(businesses, changes)
        .where("business_id = 'a'")
        .drop("business_id", "categories"),
        [
            (1, BUSINESS_ROWS[0][1], None, timestamp_at(days=1)),
            (2, "moved", timestamp_at(days=1), timestamp_at(days=3)),
            (3, "back", timestamp_at(days=4), None),
        ],
    )


def test_as_of_join_uses_address_valid_at_review_time(spark, businesses, changes):
    feed_df = make_feed_df(
        spark,
        [
            ("r", "u", business_id, 4.0, day, 9)
            for business_id, day in [("a", 0), ("a", 1), ("a", 3), ("z", 3)]
        ],
    )
    assert_rows_equal(
        timeline.reviews_address_as_of(feed_df, businesses, changes),
        [
            (0, "a", "open", BUSINESS_ROWS[0][1]),
            (1, "a", "open", "moved"),
            (2, "a", "closed", None),
            (3, "z", "unknown", None),
        ],
    )


def test_monthly_trend_counts_edited_review_in_latest_month_only(spark):
    review_events = [
        ("edited", 1.0, 0),
        ("edited", 5.0, 2),
        ("first", 2.0, 0),
        ("last", 2.0, 70),
    ]
    assert_rows_equal(
        timeline.monthly_rating_trend(
            make_feed_df(
                spark,
                [
                    (review_id, "u", "a", stars, day, 90)
                    for review_id, stars, day in review_events
                ],
            )
        ),
        [
            ("a", date(2025, 1, 1), 1, 2.0, None, 2.0),
            ("a", date(2025, 2, 1), 1, 5.0, 2.0, 3.5),
            ("a", date(2025, 4, 1), 1, 2.0, None, 3.0),
        ],
    )


def test_distribution_rounds_half_up_and_counts_out_of_range_ratings_separately(spark):
    reviews = make_reviews_df(
        spark, [("u", "a", stars) for stars in (1.0, 2.5, 4.5, 8.0, math.nan)]
    )
    assert_rows_equal(
        ratings.rating_distribution(reviews),
        [("a", 4, 1, 0, 1, 0, 1, 1, 3.5, math.sqrt(27.5 / 4))],
    )


def test_weighted_ranking_uses_one_vote_per_user_and_global_mean_prior(
    reviews, businesses
):
    """The five votes have a mean of 3.6."""
    assert_rows_equal(
        rankings.top_rated_weighted(reviews, businesses, k=2, prior_votes=5).drop(
            "full_address"
        ),
        [("c", 1, 23 / 6, 1), ("b", 2, 26 / 7, 2)],
    )


def test_rankings_overall_and_by_group(reviews, businesses, places):
    assert_rows_equal(
        rankings.business_percentile_ranks(reviews),
        [("c", 5.0, 1, 2 / 3), ("b", 4.0, 2, 1 / 3), ("a", 3.0, 3, 0.0)],
    )
    by_place_df = rankings.top_rated_by_place(reviews, businesses, places, k=2)
    assert_rows_equal(
        by_place_df,
        [("Oz", 1, "c", 5.0, 1), ("Oz", 2, "b", 4.0, 2), ("Ev", 1, "c", 5.0, 1)],
    )
    by_category_df = rankings.top_rated_by_category(reviews, businesses, k=1)
    assert_rows_equal(
        by_category_df,
        [("Food", 1, "b", 4.0, 2), ("Bars", 1, "b", 4.0, 2), ("food", 1, "c", 5.0, 1)],
    )


def test_subtotals_do_not_double_count_businesses(reviews, businesses, places):
    subtotals_df = ratings.place_category_ratings(reviews, businesses, places).where(
        "level IN ('all', 'place')"
    )
    assert_rows_equal(
        subtotals_df,
        [
            ("all", "", "", 3, 6, 22 / 6),
            ("place", "Oz", "", 3, 6, 22 / 6),
            ("place", "Ev", "", 1, 1, 5.0),
        ],
    )


def test_merged_records_keep_every_rated_business(spark, businesses):
    reviews = make_reviews_df(
        spark, [("u", "c", 5.0), *(("u", f"x{i}", 1.0) for i in range(12))]
    )
    assert_rows_equal(
        ratings.merge_tagged_records(
            ratings.build_tagged_records(ratings.mean_ratings(reviews), businesses)
        ),
        [(*BUSINESS_ROWS[2], 5.0), *((f"x{i}", "", "", 1.0) for i in range(12))],
    )


def test_suggestions_do_not_fall_back_when_home_place_has_no_candidates(
    reviews, businesses, places
):
    suggestions_df = audience.home_place_suggestions(
        reviews, businesses, places, min_reviews=1
    )
    assert_rows_equal(
        suggestions_df, [("u", 1, "Oz", "c", 5.0), ("v", 1, "Oz", "c", 5.0)]
    )


def test_favorite_category_reviewer_overlap_and_also_reviewed(
    reviews, businesses, places
):
    favorites_df = audience.reviewer_favorite_category(reviews, businesses)
    assert_rows_equal(
        favorites_df, [("u", "Bars", 2, 2), ("v", "Bars", 1, 1), ("w", "food", 1, 1)]
    )
    assert_rows_equal(
        audience.place_reviewer_overlap(reviews, businesses, places),
        [("Ev", "Oz", 1, 0, 2, 1 / 3)],
    )
    assert_rows_equal(
        audience.also_reviewed(reviews), [("a", 1, "b", 2), ("b", 1, "a", 2)]
    )


def test_category_counts_by_place_pair_and_spelling(businesses, places):
    by_place_df = categories.categories_by_place(businesses, places)
    assert_rows_equal(
        by_place_df,
        [("Oz", "Food", 2), ("Oz", "Bars", 2), ("Oz", "food", 1), ("Ev", "food", 1)],
    )
    assert_rows_equal(
        categories.category_pairs(businesses), [("Bars", "Food", 2, 2, 2, 1.5)]
    )
    spellings_df = categories.category_spellings(businesses)
    assert_rows_equal(
        spellings_df,
        [
            ("Food", 2, "food", "Food"),
            ("food", 1, "food", "Food"),
            ("Bars", 2, "bars", "Bars"),
        ],
    )


def test_adjusted_ratings_correct_for_negative_user_bias(spark):
    """With a global mean of 3, the first iteration gives business biases +1 and -2, then user biases -0.5 and +1."""
    reviews = make_reviews_df(
        spark, [("harsh", "a", 3.0), ("kind", "a", 5.0), ("harsh", "b", 1.0)]
    )
    adjusted_df = network.bias_adjusted_ratings(reviews, iterations=2, shrinkage=0)
    assert_rows_equal(adjusted_df, [("a", 2, 4.0, 3.75), ("b", 1, 1.0, 1.5)])


def test_businesses_with_shared_reviewers_form_a_community(reviews):
    assert_rows_equal(
        network.business_communities(reviews, iterations=1),
        [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)],
    )


def test_feed_health_counts_data_quality_issues_by_received_date(spark):
    review_events = [
        ("r", 4.0, 0, 0),
        ("", 4.0, 0, 0),
        ("ahead", 4.0, 1, 0),
        ("r", 4.0, 0, 4),
        ("r", None, None, 4),
    ]
    feed_df = make_feed_df(
        spark, [(review_id, "u", "a", *rest) for review_id, *rest in review_events]
    )
    assert_rows_equal(
        audits.feed_health(feed_df),
        [
            (timestamp_at().date(), 3, 1, 0, 1, 0),
            (timestamp_at(days=4).date(), 2, 1, 1, 0, 1),
        ],
    )


def test_audits_key_integrity_and_repairs_only_unambiguous_orphan_ids(spark):
    businesses_df = make_df(
        spark,
        schemas.BUSINESSES,
        zip(["a", "a", "bb", "BB", "BB"], "xxxxy", [None] * 5),
    )
    reviews = make_reviews_df(
        spark,
        [("u", business_id, 4.0) for business_id in ("a", " A\t", " A\t", "Bb", "bb")],
    )
    assert_rows_equal(
        audits.orphan_id_repairs(businesses_df, reviews), [(" A\t", "a", 2)]
    )
    assert_rows_equal(
        audits.key_integrity_audit(businesses_df, reviews),
        [
            ("a", 2, 1, 1, False, False, True, False),
            ("BB", 2, 2, 0, False, True, False, True),
            (" A\t", 0, 0, 2, True, False, False, False),
            ("Bb", 0, 0, 1, True, False, False, False),
        ],
    )


def test_snapshot_diff_reports_changed_removed_and_added_listings(spark, businesses):
    snapshot_df = make_df(
        spark,
        schemas.BUSINESSES,
        [BUSINESS_ROWS[0], ("b", "moved", BUSINESS_ROWS[1][2]), ("d", "new", "List()")],
    )
    diff_df = directory.diff_snapshot(businesses, snapshot_df).select(
        "business_id", "difference"
    )
    assert_rows_equal(diff_df, [("b", "address"), ("c", "removed"), ("d", "added")])

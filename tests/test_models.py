"""Tests for the models on held-out data and small edge-case tables. The injected fake reviews are synthetic."""

import math
import random
from collections import Counter
from itertools import islice, product
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from startally import schemas
from startally.models import queries, suspicion
from startally.models.listing_rating import predict_listing_ratings
from startally.models.main_category import infer_main_category
from startally.models.segments import reviewer_segments
from startally.models.stars import StarsModel
from startally.sources.scratch import materialize
from startally.sources.tables import load_tables
from tests.brute_force import group_values_by_key
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.made_up import timestamp_at, make_df, make_reviews_df

VALID_REVIEW_FILTER = "stars BETWEEN 1 AND 5 AND user_id <> '' AND business_id <> ''"


def root_mean_square(errors) -> float:
    return math.sqrt(fmean(error**2 for error in errors))


def test_predicted_stars_beat_mean_baseline_on_held_out_reviews(spark, data_dir):
    predictions = collect_rows(queries.predict_stars(spark, data_dir))
    held_out = fetch_sql_rows(
        f"SELECT user_id, business_id, stars FROM review_feed WHERE {VALID_REVIEW_FILTER}",
        data_dir,
    )
    [(mean,)] = fetch_sql_rows(
        f"SELECT avg(stars) FROM reviews WHERE {VALID_REVIEW_FILTER}", data_dir
    )
    assert sorted(row[:2] for row in predictions) == sorted(
        {row[:2] for row in held_out}
    )
    predicted = {row[:2]: row[2] for row in predictions}
    assert all(1 <= stars <= 5 for stars in predicted.values())
    rmse = root_mean_square(
        predicted[user, business] - stars for user, business, stars in held_out
    )
    assert rmse < 0.86 * root_mean_square(mean - stars for *_, stars in held_out)


@pytest.mark.parametrize(
    ("ratings", "mean"),
    [
        ([("u", "b", 4.0), ("v", "b", 5.0), ("u", "c", 9.0), ("", "b", 1.0)], 4.5),
        ([], 3.0),
    ],
)
def test_cold_start_predictions_fall_back_to_mean(spark, ratings, mean):
    model = StarsModel.fit(make_reviews_df(spark, ratings), iterations=1)
    assert_rows_equal(
        model.predict(
            make_df(spark, "user_id string, business_id string", [("new", "c")])
        ),
        [("new", "c", mean)],
    )


def get_validated_recommendations(spark, data_dir) -> tuple[dict, dict]:
    """Return each user's reviewed and recommended businesses, asserting that recommendations are unseen and complete."""
    reviewed = group_values_by_key(
        fetch_sql_rows("SELECT user_id, business_id FROM links", data_dir)
    )
    known_businesses = set().union(*reviewed.values())
    rows = collect_rows(queries.recommend_businesses(spark, data_dir))
    expected_counts = {
        user: min(10, len(known_businesses - seen)) for user, seen in reviewed.items()
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (user, rank + 1) for user, n in expected_counts.items() for rank in range(n)
    )
    recommended = group_values_by_key((user, business) for user, _, business in rows)
    assert all(
        len(recommended[user] & (known_businesses - seen)) == expected_counts[user]
        for user, seen in reviewed.items()
    )
    return reviewed, recommended


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    reviewed, recommended = get_validated_recommendations(spark, data_dir)
    held_out = group_values_by_key(
        fetch_sql_rows("SELECT user_id, business_id FROM review_feed", data_dir)
    )
    reviewer_counts = Counter(
        business for seen in reviewed.values() for business in seen
    )
    popularity_ranking = sorted(
        reviewer_counts, key=lambda business: (-reviewer_counts[business], business)
    )
    baseline = {
        user: set(
            islice(
                (business for business in popularity_ranking if business not in seen),
                10,
            )
        )
        for user, seen in reviewed.items()
    }

    def count_hits(recommendations: dict) -> int:
        return sum(
            len(businesses & held_out[user])
            for user, businesses in recommendations.items()
        )

    assert count_hits(recommended) > 2 * count_hits(baseline) > 0


def test_recommendations_are_complete_for_a_user_who_reviewed_almost_everything(
    strained_spark, odd_dir
):
    _, recommended = get_validated_recommendations(strained_spark, odd_dir)
    assert recommended["busy"]


def test_listing_rating_predictions_beat_constant_baseline(spark, data_dir):
    rows = collect_rows(queries.expected_listing_rating(spark, data_dir))
    assert sorted(row[:1] for row in rows) == sorted(
        fetch_sql_rows("SELECT business_id FROM listings", data_dir)
    )
    predicted = dict(rows)
    assert all(1 <= rating <= 5 for rating in predicted.values())
    sql = """
        SELECT business_id, avg(stars) FROM reviews SEMI JOIN listings USING (business_id)
        WHERE stars BETWEEN 1 AND 5 GROUP BY ALL HAVING count(*) >= 5
    """
    observed = dict(fetch_sql_rows(sql, data_dir))
    rmse = root_mean_square(
        predicted[business] - rating for business, rating in observed.items()
    )
    assert rmse < 0.92 * pstdev(observed.values())


def test_listing_rating_prediction_has_no_target_leakage(spark, odd_dir):
    businesses, reviews = load_tables(spark, odd_dir, "businesses", "reviews")
    perturbed_reviews = reviews.withColumn(
        "stars", when(col("business_id") == "hot", 1.0).otherwise(col("stars"))
    )
    before, after = (
        dict(collect_rows(predict_listing_ratings(businesses, df, folds=2)))
        for df in (reviews, perturbed_reviews)
    )
    assert after["hot"] == pytest.approx(before["hot"], abs=1e-9)
    assert after != pytest.approx(before, abs=1e-3)


def test_rare_category_affects_predicted_rating_despite_many_frequent_terms(spark):
    frequent_terms = " ".join(
        "".join(letters) for letters in product("abcdefghijkl", repeat=3)
    )
    listings = [
        (f"b{i}", frequent_terms, "List(Rare)" if i < 30 else "List()")
        for i in range(100)
    ]
    reviews = make_reviews_df(
        spark,
        [
            ("u", business, 5.0 if "Rare" in categories else 2.0)
            for business, _, categories in listings
        ]
        * 9,
    )
    predicted = dict(
        collect_rows(
            predict_listing_ratings(
                make_df(spark, schemas.BUSINESSES, listings), reviews, folds=2
            )
        )
    )
    assert (
        fmean(predicted[f"b{n}"] for n in range(30))
        > fmean(predicted[f"b{n}"] for n in range(30, 100)) + 0.5
    )


def test_inferred_main_category_beats_majority_class_baseline(spark, data_dir):
    rows = collect_rows(queries.infer_main_category(spark, data_dir))
    sql = """
        SELECT business_id FROM reviews SEMI JOIN listings USING (business_id)
        WHERE user_id <> '' GROUP BY ALL HAVING count(DISTINCT user_id) >= 5
    """
    assert sorted(row[:1] for row in rows) == sorted(fetch_sql_rows(sql, data_dir))
    category_counts = Counter(category for _, category, _ in rows if category)
    n_misclassified = sum(
        category != predicted for _, category, predicted in rows if category
    )
    assert n_misclassified < 0.3 * (
        category_counts.total() - max(category_counts.values())
    )


@pytest.mark.parametrize("own", ["Bars", "Food", None])
def test_main_category_prediction_has_no_target_leakage(spark, own):
    main_categories = {
        "bar": "Bars",
        "food": "Food",
        "shop 1": "Shops",
        "shop 2": "Shops",
        "shop 3": "Shops",
        "asked": own,
        "remote": own,
    }
    businesses = make_df(
        spark,
        schemas.BUSINESSES,
        [
            (business, None, category and f"List( ,{category}, Other)")
            for business, category in main_categories.items()
        ],
    )
    review_rows = [
        (f"u{i}", business, None)
        for i in range(5)
        for business in ("asked", "bar", "food", "unlisted")
    ]
    review_rows += [(f"loner{i}", "remote", None) for i in range(5)]
    review_rows += [(user, "shop 1", None) for user in ("", None, "a", "b", "c", "d")]
    assert_rows_equal(
        infer_main_category(businesses, make_reviews_df(spark, review_rows)).where(
            ~col("business_id").isin("bar", "food")
        ),
        [("asked", own, "Bars"), ("remote", own, "Shops")],
    )


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    rows = collect_rows(queries.reviewer_segments(spark, data_dir))
    sql = """
        SELECT user_id, count(*), avg(stars), stddev_pop(stars) FROM reviews
        WHERE stars BETWEEN 1 AND 5 AND user_id <> '' GROUP BY ALL HAVING count(*) >= 3
    """
    assert_rows_equal([row[:-1] for row in rows], fetch_sql_rows(sql, data_dir))
    features = np.array([(math.log(n), mean, stddev) for _, n, mean, stddev, _ in rows])
    points = (features - features.mean(0)) / features.std(0)
    segments = np.array([row[-1] for row in rows])
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    assert ((points - centroids[segments]) ** 2).sum() < 0.42 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() > 0.98


@pytest.mark.parametrize("kinds", [[4.1], [4.1, 1.0]])
def test_identical_users_share_a_segment_with_fewer_distinct_points_than_segments(
    spark, kinds
):
    reviews = make_reviews_df(
        spark, [(f"{stars} {i}", None, stars) for stars in kinds for i in range(4)] * 3
    )
    assignments = set(
        collect_rows(
            reviewer_segments(reviews).select(F.round("avg_stars", 6), "segment")
        )
    )
    assert (
        len(assignments) == len({segment for _, segment in assignments}) == len(kinds)
    )


def test_injected_fake_reviews_score_above_all_genuine_reviews_and_are_discounted(
    spark,
):
    rng = random.Random(4)

    def generate_genuine_review() -> tuple:
        business = "hot" if rng.random() < 1 / 3 else f"b{rng.randrange(80)}"
        return (
            f"honest{rng.randrange(150)}",
            business,
            rng.choice([2.0, 3.0, 4.0, 4.0, 5.0]),
        )

    stored_rows = [generate_genuine_review() for _ in range(900)] + [
        (None, "b1", 10.0),
        ("honest1", None, 5.0),
        ("honest1", "b1", math.nan),
    ]
    stored_rows += [
        (f"ring{member}", f"b{target}", 5.0)
        for member in range(4)
        for target in range(6)
    ]
    feed_rows = [
        (*generate_genuine_review(), timestamp_at(minutes=rng.randrange(60 * 24 * 60)))
        for _ in range(900)
    ]
    feed_rows += [
        (f"mob{member}", "b9", 1.0, timestamp_at(days=20, minutes=20 * member))
        for member in range(25)
    ]
    feed = make_df(
        spark,
        schemas.REVIEW_FEED,
        [(i, f"f{i}", *row, row[-1]) for i, row in enumerate(feed_rows)],
    )

    scores = materialize(
        suspicion.fake_review_scores(make_reviews_df(spark, stored_rows), feed)
    )
    rows = collect_rows(scores.select(col("user_id").rlike("ring|mob"), "fake_score"))
    assert len(rows) == len(stored_rows) - 2 + len(feed_rows)
    fake_scores, genuine_scores = (
        [score for is_fake, score in rows if bool(is_fake) == label]
        for label in (True, False)
    )
    assert (
        0
        <= min(genuine_scores)
        <= max(genuine_scores)
        < 0.5
        < min(fake_scores)
        <= max(fake_scores)
        < 1
    )

    rating_deltas = dict(
        collect_rows(
            suspicion.discounted_ratings(scores).selectExpr(
                "business_id", "discounted_rating - avg_rating"
            )
        )
    )
    assert rating_deltas["b0"] < -0.1
    assert rating_deltas["b9"] > 0.5
    assert abs(rating_deltas["hot"]) < 0.05


def test_scores_all_rated_reviews_and_deduplicates_only_feed_edits_and_redeliveries(
    spark,
):
    stored_rows = [
        (None, "u", "b", 1.0),
        ("", "u", "b", 2.0),
        *[("r", "u", "b", 3.0)] * 2,
        ("r", "v", "c", 4.0),
    ]
    dropped_feed_rows = [
        ("f", "u", "b", 1.0, timestamp_at()),
        (None, "u", "b", 4.0, timestamp_at()),
    ]
    retained_feed_rows = [
        ("f", "u", "b", 2.0, timestamp_at(days=1)),
        ("f", "v", "b", 3.0, timestamp_at()),
        ("g", "v", "b", 3.0, None),
    ]
    retained_feed_rows += [
        (None, "u", "b", 4.0, timestamp_at()),
        (None, "u", "b", 5.0, timestamp_at()),
    ]
    feed = make_df(
        spark,
        schemas.REVIEW_FEED,
        [
            (i, *row, timestamp_at(days=2))
            for i, row in enumerate(retained_feed_rows + dropped_feed_rows)
        ],
    )
    scores = materialize(
        suspicion.fake_review_scores(make_df(spark, schemas.REVIEWS, stored_rows), feed)
    )
    scored_reviews = scores.where("fake_score BETWEEN 0 AND 1").select(
        "review_id", "user_id", "business_id", "stars"
    )
    assert_rows_equal(
        scored_reviews, stored_rows + [row[:4] for row in retained_feed_rows]
    )
    assert_rows_equal(
        suspicion.discounted_ratings(scores).select("business_id", "stored_rating"),
        [("b", 2.25), ("c", 4.0)],
    )


def test_suspect_review_rate_is_low_on_stored_data(spark, data_dir):
    [(n_suspect, n_reviews)] = collect_rows(
        queries.discounted_ratings(spark, data_dir).select(
            F.sum("n_suspect"), F.sum("n_reviews")
        )
    )
    sql = """
        SELECT review_id FROM counted_reviews
        UNION ALL
        SELECT review_id FROM review_feed WHERE business_id IS NOT NULL AND isfinite(stars)
        GROUP BY review_id, user_id, business_id, CASE WHEN coalesce(review_id, '') = '' THEN (stars, reviewed_at) END
    """
    assert n_reviews == len(fetch_sql_rows(sql, data_dir))
    assert 0.005 < n_suspect / n_reviews < 0.05

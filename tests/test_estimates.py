"""Tests comparing approximate queries with exact results on typical and edge-case tables."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from startally.jobs.queries import approx_monthly_place_reach
from startally.plans import estimates, queries
from tests.comparison import collect_rows, fetch_sql_rows


@pytest.fixture(
    params=[("spark", "data_dir"), ("strained_spark", "odd_dir")],
    ids=["typical", "odd"],
)
def setting(request):
    return tuple(map(request.getfixturevalue, request.param))


def assert_close_counts(
    estimated: list[tuple], exact: list[tuple], n_keys: int
) -> None:
    assert sorted(row[:n_keys] for row in estimated) == sorted(
        row[:n_keys] for row in exact
    )
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimated_row[n_keys:] == pytest.approx(
            exact_row[n_keys:], rel=0.03, abs=1
        )


def test_distinct_users_per_category(setting):
    exact_sql = """
        SELECT category, count(DISTINCT user_id) FROM links JOIN business_categories USING (business_id) GROUP BY ALL
    """
    assert_close_counts(
        collect_rows(queries.approx_reviewers_by_category(*setting)),
        fetch_sql_rows(exact_sql, setting[1]),
        1,
    )


def test_distinct_users_per_place_and_month(setting):
    exact_sql = """
        WITH seen AS (
            SELECT place, date_trunc('month', reviewed_at)::DATE AS month, user_id
            FROM review_feed JOIN business_places USING (business_id) WHERE user_id <> '' AND business_id <> ''
        )
        SELECT place, m.month, count(DISTINCT user_id) FILTER (seen.month = m.month), count(DISTINCT user_id)
        FROM (SELECT DISTINCT place, month FROM seen) m JOIN seen USING (place) WHERE seen.month <= m.month GROUP BY ALL
    """
    assert_close_counts(
        collect_rows(approx_monthly_place_reach(*setting)),
        fetch_sql_rows(exact_sql, setting[1]),
        2,
    )


def test_quantiles_are_observed_means_within_rank_tolerance(setting):
    exact_sql = """
        SELECT place, list(avg_rating ORDER BY avg_rating)
        FROM business_places JOIN means USING (business_id) GROUP BY ALL
    """
    means = dict(fetch_sql_rows(exact_sql, setting[1]))
    estimated = collect_rows(queries.approx_rating_quantiles(*setting))
    assert {row[0]: row[1] for row in estimated} == {
        place: len(values) for place, values in means.items()
    }
    for place, n, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, value in zip(
            estimates.QUANTILES.values(), quantiles, strict=True
        ):
            min_rank = bisect_left(means[place], value) + 1
            max_rank = bisect_right(means[place], value)
            assert min_rank <= max_rank
            assert min_rank - 0.01 * n - 1 <= probability * n <= max_rank + 0.01 * n + 1


def assert_heavy_hitters(reported: list[tuple], exact: dict, total: int) -> None:
    assert {key for key, n in exact.items() if n >= 0.001 * total} <= {
        row[0] for row in reported
    }
    for key, estimate, reported_total in reported:
        assert reported_total == total
        assert exact[key] >= 0.0005 * total
        assert abs(estimate - exact[key]) <= 0.00025 * total


def test_most_reviewed_businesses(setting):
    exact = dict(
        fetch_sql_rows(
            "SELECT business_id, count(*) FROM reviews WHERE business_id IS NOT NULL GROUP BY ALL",
            setting[1],
        )
    )
    assert_heavy_hitters(
        collect_rows(queries.approx_most_reviewed(*setting)), exact, sum(exact.values())
    )


def test_most_reviewed_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 600_000, col("id")
    business_id = (
        when(row_id % 1_000 == 1, "exactly a thousandth")
        .when(row_id % 2_500 == 2, "under half of that")
        .when(row_id % 3 == 0, "hot")
        .otherwise(row_id.cast("string"))
    )
    reviews = spark.range(total).select(business_id.alias("business_id"))
    exact = dict(
        collect_rows(reviews.groupBy("business_id").count().where("count > 1"))
    )
    assert_heavy_hitters(collect_rows(estimates.most_reviewed(reviews)), exact, total)


def test_lookalike_reviewers_match_exact_jaccard_join(spark, data_dir):
    exact_sql = """
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM links QUALIFY n >= 5)
        SELECT a.user_id, b.user_id, count(*), count(*) / (a.n + b.n - count(*)) AS jaccard
        FROM sized a JOIN sized b ON a.business_id = b.business_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.n, b.n HAVING jaccard >= 0.7
    """
    exact = set(fetch_sql_rows(exact_sql, data_dir))
    actual = collect_rows(queries.approx_lookalike_reviewers(spark, data_dir))
    assert sorted(actual) == sorted(exact) != []

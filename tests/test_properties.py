"""Property-based tests using inputs generated by Hypothesis."""

from hypothesis import given, settings
from hypothesis import strategies as st

from startally import schemas
from startally.plans.directory import deduplicate_listings
from startally.plans.rankings import top_rated, top_rated_details
from startally.sources.delimited import BUSINESS, parse_lines
from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import make_df, make_reviews_df

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

ids = st.sampled_from(["b1", "b10", "b9", "B1", "", "é", None])
texts = st.none() | st.text("ab ", max_size=2)
business_rows = st.lists(st.tuples(ids, texts, texts), min_size=8, max_size=20)
rating_rows = st.lists(
    st.tuples(texts, ids, st.sampled_from([1.0, 4.5, 5.0, None])),
    min_size=8,
    max_size=30,
)


@property_test_settings
@given(
    st.lists(
        st.lists(st.sampled_from(["::", "::", ":", "a", " ", "é😀"]), max_size=9).map(
            "".join
        ),
        min_size=100,
    )
)
def test_parse_lines_matches_left_to_right_split(spark, lines):
    parsed = parse_lines(
        make_df(spark, "line string", [(line,) for line in lines]), BUSINESS, "skip"
    )
    assert_rows_equal(
        parsed,
        [(line, *line.split("::")[:3]) for line in lines if any(line.split("::")[2:])],
    )


@property_test_settings
@given(rating_rows, business_rows)
def test_details_match_top_rated_regardless_of_row_order_or_duplicates(
    spark, ratings, businesses
):
    reviews = make_reviews_df(spark, ratings)
    details = collect_rows(
        top_rated_details(reviews, make_df(spark, schemas.BUSINESSES, businesses), k=3)
    )
    assert [(row[0], row[-1]) for row in details] == sorted(
        collect_rows(top_rated(reviews, k=3))
    )
    reordered_reviews = make_reviews_df(spark, ratings[::-1]).repartition(3)
    duplicated_businesses = make_df(spark, schemas.BUSINESSES, businesses[::-1] * 2)
    assert (
        collect_rows(top_rated_details(reordered_reviews, duplicated_businesses, k=3))
        == details
    )


@property_test_settings
@given(business_rows)
def test_deduplicate_listings_is_idempotent(spark, businesses):
    deduplicated = deduplicate_listings(make_df(spark, schemas.BUSINESSES, businesses))
    assert set(collect_rows(deduplicated)) <= set(businesses)
    assert_rows_equal(deduplicate_listings(deduplicated), collect_rows(deduplicated))

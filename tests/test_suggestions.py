"""Tests for suggestions based on each user's home place, using synthetic reviews and listings."""

import re

import pytest

from startally import schemas
from startally.plans.audience import home_place_suggestions
from tests.comparison import assert_rows_equal
from tests.made_up import make_df, make_reviews_df

ADDRESSES = [
    ("a", "Oz"),
    ("a", "Oz"),
    ("b", "Oz"),
    ("c", "Oz Ev"),
    ("d", "Ev"),
    ("x", "Oz"),
    ("y", "Oz"),
    (None, "Oz"),
]
ANONYMOUS_RATINGS = [
    (None, "a", 5.0),
    ("", "b", 4.0),
    (None, "c", 3.0),
    (None, "d", 2.0),
]


def get_suggestions(spark, visits: list[tuple]):
    """Return suggestions for unrated (user, business) visits. Oz ranks a, b, c; Ev ranks c, d; x and y are unrated."""
    reviews = make_reviews_df(
        spark, [*ANONYMOUS_RATINGS, *((*visit, None) for visit in visits)]
    ).repartition(3)
    businesses = make_df(
        spark, schemas.BUSINESSES, [(*listing, None) for listing in ADDRESSES]
    )
    places = make_df(spark, schemas.PLACES, [("Oz",), ("Ev",)])
    return home_place_suggestions(reviews, businesses, places, k=2, min_reviews=1)


@pytest.mark.parametrize("copies", [3, 40])
def test_home_place_ignores_duplicates_and_missing_ids_but_counts_unrated_businesses(
    either_spark, copies
):
    visits = [("repeater", "d")] * copies + [("repeater", "a"), ("repeater", "x")]
    visits += [
        ("unrated", "x"),
        ("unrated", "y"),
        ("unrated", "d"),
        ("tied", "c"),
        ("tied", "c"),
    ]
    visits += [("nowhere", "unlisted"), ("nowhere", None), ("nowhere", "")]
    assert_rows_equal(
        get_suggestions(either_spark, visits),
        [
            ("repeater", 1, "Oz", "b", 4.0),
            ("repeater", 2, "Oz", "c", 3.0),
            ("unrated", 1, "Oz", "a", 5.0),
            ("unrated", 2, "Oz", "b", 4.0),
            ("tied", 1, "Ev", "d", 2.0),
        ],
    )


def test_home_place_shuffles_by_user_once_after_hot_key_detection(
    strained_spark, monkeypatch, capsys
):
    dataframe_cls = type(strained_spark.range(0))

    def explain_and_checkpoint(df, checkpoint=dataframe_cls.checkpoint):
        if "rank" not in df.columns:
            df.explain()
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    get_suggestions(strained_spark, [("u", "a"), ("u", "a"), ("v", "d")])
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(user_id.*\n(.*)", capsys.readouterr().out
    )
    assert ["partial_count" in plan_node for plan_node in shuffle_inputs] == [
        True,
        False,
    ]

"""Tests for per-key aggregates and the similarity searches and scores that use them. The reviews are synthetic."""

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from startally import schemas
from startally.models.suspicion import fake_review_scores
from startally.operators.similar_sets import candidate_pairs
from startally.operators.skew import find_hot_keys, with_group_aggregates
from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import make_df, make_reviews_df


def test_group_aggregates_match_window_aggregates_with_hot_keys_nulls_and_duplicates(
    either_spark,
):
    keys = ["hot"] * 60 + [None] * 30 + ["a", "a", ""]
    df = make_df(
        either_spark,
        "key string, value bigint",
        [(key, i % 7 or None) for i, key in enumerate(keys)],
    )
    aggregates = {"n": count("*"), "total": F.sum("value")}
    expected = df.withColumns(
        {
            name: aggregate.over(Window.partitionBy("key"))
            for name, aggregate in aggregates.items()
        }
    )
    assert_rows_equal(
        with_group_aggregates(df, ["key"], find_hot_keys(df, ["key"]), aggregates),
        collect_rows(expected),
    )


def test_random_sets_produce_few_candidate_pairs(spark):
    rng = random.Random(6)
    rows = [
        (set_id, 12, element)
        for set_id in range(1_000)
        for element in rng.sample(range(300), 12)
    ]
    assert (
        candidate_pairs(
            make_df(spark, "set bigint, size bigint, element bigint", rows), 0.7
        ).count()
        < 10
    )


def test_scored_reviews_are_checkpointed_once_and_shuffled_once_per_key_column(
    spark, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    checkpointed_columns = []
    dataframe_cls = type(spark.range(0))

    def record_checkpoint(df, checkpoint=dataframe_cls.checkpoint):
        checkpointed_columns.append(df.columns)
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    ratings = [(f"u{i}", f"b{i}", 5.0) for i in range(20)] + [(None, "b0", 1.0)]
    scores = fake_review_scores(
        make_reviews_df(session, ratings), make_df(session, schemas.REVIEW_FEED, [])
    )
    scores.explain()
    assert sum("review_id" in columns for columns in checkpointed_columns) == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out) == [
        "business_id",
        "user_id",
    ]
    expected = [
        (user, 1 / 16 if user else 0.0, 0.25 if business == "b0" else 0.0)
        for user, business, _ in ratings
    ]
    assert_rows_equal(scores.select("user_id", "one_sided", "outlier"), expected)

"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from startally.llm import near_duplicates, queries
from startally.llm.corpus import exclude_doc_ids
from startally.llm.minhash import SimilarityConfig, expected_distance
from startally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from startally.session import HOT_KEY_ROWS
from startally.sources.scratch import materialize_as_table
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    perturb_text,
    generate_text,
    add_duplicate_and_null_ids,
)


def make_numbered_words(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def generate_mixed_corpus(shingle_size: int) -> dict[int, str | None]:
    rng = random.Random(shingle_size)
    original = generate_text("original", 150)
    boilerplate = generate_text("boilerplate", 100)
    texts = [
        generate_text("first", 30),
        *EDGE_CASE_TEXTS,
        None,
        "",
        "X",
        "É",
        "é",
        "One  TWO",
        "one\ntwo",
        "two one",
        "ab " * 7,
    ]
    texts += [
        perturb_text(original, rng.random() * 0.25 / shingle_size, seed)
        for seed in range(120)
    ] + [original] * 5
    texts += [
        perturb_text(generate_text("lost original", 200), 0.08 / shingle_size, seed)
        for seed in range(40)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randrange(8, 30))}"
        for seed in range(120)
    ]
    texts += [
        make_numbered_words("chain", 8 * step, 8 * step + 100) for step in range(40)
    ]
    texts += [
        make_numbered_words(length, 0, n_shingles + shingle_size - 1)
        for length in (79, 80)
        for n_shingles in (length, 100)
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.mark.parametrize("n_shared", [60, 80, 90, 98])
def test_odd_sketch_distance_estimates_jaccard_similarity(n_shared):
    n_unique = (100 - n_shared) // 2
    texts = [
        make_numbered_words(pair, start, start + 100 - n_unique)
        for pair in range(300)
        for start in (0, n_unique)
    ]
    similarity = SimilarityConfig(shingle_words=1)
    columns = similarity.sketches(
        pa.record_batch({"doc_id": range(600), "text": texts})
    )
    sketches, buckets = (
        np.array(columns[name].to_pylist()) for name in ("sketch", "buckets")
    )
    distances = np.bitwise_count((sketches[::2] ^ sketches[1::2]).view(np.uint64)).sum(
        axis=1
    )
    assert distances.mean() == pytest.approx(
        expected_distance(n_shared / 100), rel=0.06
    )
    if n_shared >= 80:
        assert distances.max() <= similarity.max_distance
        assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    else:
        assert np.median(distances) > similarity.max_distance


@pytest.mark.parametrize(
    ("session", "size", "block_shingles"),
    [("spark", 5, 20_000), ("strained_spark", 2, 1_500)],
)
def test_groups_match_brute_force(request, session, size, block_shingles):
    texts = generate_mixed_corpus(size)
    docs_df = make_documents_df(
        request.getfixturevalue(session),
        add_duplicate_and_null_ids(list(texts.items())),
        partitions=3,
    )
    groups_df = group_near_duplicates(docs_df, SimilarityConfig(size), block_shingles)
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(texts, size, 80))


def test_large_clusters_and_boilerplate_need_few_comparisons_per_document(
    spark, monkeypatch
):
    counts = {}

    def plan_visits_spy(members, similarity, plan_visits=near_duplicates.plan_visits):
        visits_df = plan_visits(members, similarity)
        counts.update(
            outsiders=members.where(col("clan") != col("leader")).count(),
            visits=visits_df.count(),
        )
        return visits_df

    monkeypatch.setattr(near_duplicates, "plan_visits", plan_visits_spy)
    cluster_texts = [
        f"{make_numbered_words('family', 0, 100)} {i}" for i in range(3_000)
    ]
    unrelated_texts = [
        f"{make_numbered_words('boilerplate', 0, 70)} {make_numbered_words(i, 0, 15)}"
        for i in range(3_000)
    ]
    groups_df = group_near_duplicates(
        make_documents_df(
            spark, enumerate(cluster_texts + unrelated_texts), partitions=4
        )
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        [(n, 0 if n < 3_000 else n) for n in range(6_000)],
    )
    assert counts["visits"] < 3_000 and counts["outsiders"] < 3_000


def test_shared_boilerplate_shingles_are_not_emitted_per_document(spark, monkeypatch):
    shingle_row_counts = []
    dataframe_cls = type(spark.range(0))

    def group_by_spy(df, *keys, group_by=dataframe_cls.groupBy):
        if keys == ("shingle",):
            shingle_row_counts.append(df.count())
        return group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    texts = [
        f"{make_numbered_words('boilerplate', 0, 70)} {make_numbered_words(i, 0, 15)}"
        for i in range(300)
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, enumerate([*texts, f"{texts[7]} more"]))
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        [*((n, n) for n in range(300)), (300, 7)],
    )
    assert 0 < sum(shingle_row_counts) < 20 * len(texts)


def test_large_cluster_is_spread_across_tasks_when_broadcast_is_disabled(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(HOT_KEY_ROWS, "50")
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize_as_table(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(near_duplicates, "materialize_as_table", materialize_spy)
    cluster_texts = [f"{make_numbered_words('family', 0, 100)} {i}" for i in range(600)]
    groups_df = group_near_duplicates(
        make_documents_df(
            session,
            enumerate([*cluster_texts, generate_text("apart", 50)]),
            partitions=2,
        )
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        [*((n, 0) for n in range(600)), (600, 600)],
    )

    # Each task writes one file, so per-file row counts show how a key was distributed across tasks.
    for key, column in [("bucket", "n_members"), ("clan", "block")]:
        table_df = next(df for df in materialized_dfs if column in df.columns)
        task_counts_df = table_df.groupBy(key, "_metadata.file_name").count()
        hot_keys_df = (
            task_counts_df.groupBy(key)
            .agg(F.max("count").alias("most"), F.sum("count").alias("n"))
            .where("n > 500")
        )
        assert hot_keys_df.agg(avg(col("most") / col("n"))).first()[0] < 0.5


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (3, generate_text(1, 90)),
            (2, f"{generate_text(1, 90)} more"),
            (2, ""),
            (4, None),
            (5, None),
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        collect_rows(docs_df.where("doc_id > 3 OR endswith(text, 'more')")),
    )


def test_exclude_doc_ids_handles_full_int64_range(either_spark):
    ids = [-(2**63), *range(-130, 130), 2**63 - 1]
    docs_df = make_documents_df(
        either_spark,
        [(doc_id, None, "clash", "clash", "clash") for doc_id in ids],
        "row word bit",
    )
    excluded_df = make_documents_df(
        either_spark, [(doc_id, None) for doc_id in [*ids[::3], *ids[::6], 10**9]]
    )
    assert_rows_equal(
        exclude_doc_ids(docs_df, excluded_df),
        [row for row in collect_rows(docs_df) if row[0] not in ids[::3]],
    )


def test_rejects_similarity_threshold_too_low_for_odd_sketches():
    with pytest.raises(ValueError, match="from 50 to 100"):
        SimilarityConfig(percent=30)


def test_groups_match_brute_force_on_stored_dataset(spark, data_dir):
    texts = dict(
        collect_rows(
            queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    assert_rows_equal(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force.near_duplicate_groups(texts, 2, 80),
    )


def test_exact_duplicates_and_null_texts_are_spread_across_partitions(strained_spark):
    texts = {
        i: [generate_text("copied", 30), None, generate_text(i, 30)][i % 3]
        for i in range(600)
    }
    groups_df = group_near_duplicates(make_documents_df(strained_spark, texts.items()))
    actual = collect_rows(
        groups_df.selectExpr("doc_id", "component_id", "spark_partition_id()")
    )
    assert sorted(row[:2] for row in actual) == [(i, i if i % 3 else 0) for i in texts]
    for text_kind in (0, 1):
        assert (
            len(
                {
                    partition_id
                    for doc_id, _, partition_id in actual
                    if doc_id % 3 == text_kind
                }
            )
            > 2
        )

"""Test the generic operators against plain Spark or brute-force results on skewed data."""

import random
import re
from collections import Counter
from itertools import combinations, count, islice

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from startally.operators import pairs
from startally.operators.components import connected_components
from startally.operators.gaps import first_free_positions
from startally.operators.joins import Lookup, lookup_join
from startally.operators.partners import top_k_partners
from startally.operators.ranking import (
    SMALL_K_THRESHOLD,
    greatest_per_key,
    ranked_top_k,
    top_k,
    top_k_per_group,
)
from startally.operators.scans import SortedGroups, max_of, sum_of, with_rank_stats
from startally.operators.similar_sets import candidate_pairs, find_similar_sets
from startally.operators.skew import (
    SALT_COL,
    repartition_with_salt,
    find_hot_keys,
    salt_facts,
)
from startally.operators.substrings import SubstringIndex
from startally.operators.tagging import merge_tagged
from startally.session import BROADCAST_LIMIT, HOT_KEY_ROWS
from startally.sources.scratch import materialize
from tests import brute_force
from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import make_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_spark, how):
    keys = ["hot"] * 60 + [None] * 30 + ["unlisted"] * 30 + ["a", "b", ""]
    facts = make_df(
        either_spark,
        "key string, n bigint",
        [(key, i % 2) for i, key in enumerate(keys)],
    )
    lookup_df = make_df(
        either_spark,
        "key string, tag string",
        [("hot", "x"), ("hot", "y"), ("", None), (None, "z"), ("c", "z")],
    )
    assert_rows_equal(
        lookup_join(facts, lookup_df, ["key"], how),
        collect_rows(facts.join(lookup_df, ["key"], how)),
    )


def test_find_hot_keys_is_bounded_by_partition_count_and_detects_skewed_key(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "1")
    facts = session.range(90_000).select(
        least(floor(col("id") / 2), lit(30_000)).alias("key")
    )
    assert collect_rows(find_hot_keys(facts, ["key"])) == [(30_000, 11)]


def test_salting_distributes_duplicate_rows(strained_spark):
    facts = strained_spark.range(3000, numPartitions=30).select(
        when(col("id") % 3 > 0, col("id")).alias("key")
    )
    sizes = collect_rows(
        salt_facts(facts, find_hot_keys(facts, ["key"]), ["key"])
        .groupBy("key", SALT_COL)
        .count()
    )
    assert max(n for _, _, n in sizes) < 300
    assert {salt for key, salt, _ in sizes if key is not None} == {0}


def test_repartition_with_salt_splits_only_hot_keys(strained_spark):
    facts = strained_spark.range(300).select(
        "id", least(col("id") % 60, lit(40)).alias("key")
    )
    repartitioned = repartition_with_salt(facts, ["key"], find_hot_keys(facts, ["key"]))
    partitions_by_key = brute_force.group_values_by_key(
        collect_rows(repartitioned.select("key", spark_partition_id()))
    )
    assert [
        key
        for key, partition_ids in partitions_by_key.items()
        if len(partition_ids) > 1
    ] == [40]


def test_broadcast_check_uses_byte_size_not_row_count(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, "10KB")

    def can_broadcast(length: int) -> bool:
        wide_col = array(struct(repeat(lit("x"), length)))
        return Lookup.of(session.range(5).select(wide_col.alias("wide"))).fits_broadcast

    assert can_broadcast(1_000)
    assert not can_broadcast(3_000)


def test_materialized_dataframe_can_be_reused_in_one_plan(spark):
    df = make_df(spark, "key string, tag string", [("a", "x"), ("b", None)])
    materialized = materialize(
        df.where(col("tag") != "").join(df.select("key"), "key", "left").distinct()
    )
    doubled = materialized.union(materialized)
    assert doubled.join(doubled.select("key"), "key").count() == 4


def test_top_k_requires_positive_k_and_avoids_single_partition_for_large_k(
    spark, capsys
):
    with pytest.raises(ValueError, match="k must be"):
        top_k(spark.range(1), ["id"], 0)
    ranked = ranked_top_k(
        spark.range(3 * SMALL_K_THRESHOLD), [desc("id")], 2 * SMALL_K_THRESHOLD
    )
    assert collect_rows(ranked) == [
        (3 * SMALL_K_THRESHOLD - rank, rank)
        for rank in range(1, 2 * SMALL_K_THRESHOLD + 1)
    ]
    ranked.explain()
    assert not re.search("SinglePartition|TakeOrdered", capsys.readouterr().out)


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_k_per_group_for_small_and_large_k(spark, k):
    df = spark.range(4_000).withColumn("group", least(col("id") % 5, lit(2)))
    rank = row_number().over(Window.partitionBy("group").orderBy(desc("id")))
    expected = [
        row for row in collect_rows(df.withColumn("rank", rank)) if row[-1] <= k
    ]
    assert_rows_equal(top_k_per_group(df, ["group"], [desc("id")], k), expected)


def test_greatest_per_key_selects_whole_row_by_byte_order(spark):
    rows = [
        (1, "A", "Y"),
        (1, "B", "X"),
        (2, None, "Z"),
        (2, "", None),
        (3, "～", "X"),
        (3, "😀", None),
        (4, None, None),
    ]
    greatest = greatest_per_key(
        make_df(spark, "key bigint, a string, b string", rows), ["key"], ["a", "b"]
    )
    assert_rows_equal(
        greatest, [(1, "B", "X"), (2, "", None), (3, "😀", None), (4, None, None)]
    )


def test_merge_tagged_keeps_only_keys_from_required_source(spark):
    rows = [
        ("both", "Rating", 4.0, None),
        ("both", "DETAILS", None, "x"),
        ("rated", "rating", 0.0, None),
        ("listed", "details", None, "y"),
    ]
    records = make_df(
        spark, "key string, source string, mean double, address string", rows
    )
    merged = merge_tagged(
        records, "key", {"rating": ["mean"], "details": ["address"]}, required="rating"
    )
    assert_rows_equal(merged, [("both", 4.0, "x"), ("rated", 0.0, None)])


@pytest.fixture
def scored(either_spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("ahhhhhhmz"), row_id, rng.choice([5.0, 5.0, 5.0, 4.5, 1.0]))
        for row_id in range(300)
    ]
    return make_df(either_spark, "group string, id bigint, score double", rows)


@pytest.mark.parametrize("keys", [["group"], []])
def test_sorted_group_scans_match_window_functions(scored, keys):
    sparse_id = when(col("id") % 140 == 20, col("id"))
    groups = SortedGroups.of(scored, keys, ["id"])
    scanned = groups.scan(
        {"sum": sum_of(col("score")), "last": max_of(sparse_id)},
        {"greatest": max_of(sparse_id)},
    )
    window = Window.partitionBy(*keys)
    preceding = window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected_df = scored.select(
        "*",
        zeroifnull(F.sum("score").over(preceding)),
        F.max(sparse_id).over(preceding),
        F.max(sparse_id).over(window),
    )
    assert_rows_equal(scanned.rows, collect_rows(expected_df))


def test_large_group_is_split_into_balanced_slices(strained_spark):
    groups = SortedGroups.of(
        strained_spark.range(1_000).withColumn("group", lit("hot")), ["group"], ["id"]
    )
    assert max(Counter(row[-1] for row in collect_rows(groups.sliced)).values()) < 350


def test_rank_stats_count_ties_across_slices(scored):
    rows, expected = collect_rows(scored), []
    for group, row_id, score in rows:
        peers = [
            (-other_score, other_id)
            for other_group, other_id, other_score in rows
            if other_group == group
        ]
        scores = [-negated for negated, _ in peers]
        position = sorted(peers).index((-score, row_id)) + 1
        n_higher = sum(other > score for other in scores)
        n_lower = sum(other < score for other in scores)
        others_mean = (sum(scores) - score) / (len(scores) - 1)
        expected.append(
            (
                group,
                row_id,
                score,
                position,
                n_higher,
                n_lower,
                len(scores),
                others_mean,
            )
        )
    assert_rows_equal(with_rank_stats(scored, ["group"], "score", "id"), expected)


def test_first_free_positions_skips_occupied_positions(spark):
    occupied = {"none": [], "start": [1, 2, 3, 4, 5], "scattered": [2, 4, 5, 900]}
    owners = make_df(spark, "owner string", [(owner,) for owner in occupied])
    positions = make_df(
        spark,
        "owner string, position bigint",
        [(owner, pos) for owner, used in occupied.items() for pos in used],
    )
    expected = [
        (owner, position, rank)
        for owner, used in occupied.items()
        for rank, position in enumerate(
            islice((pos for pos in count(1) if pos not in used), 3), 1
        )
    ]
    assert_rows_equal(first_free_positions(owners, positions, ["owner"], 3), expected)


@pytest.mark.parametrize("k", [1, 10, 150])
def test_free_positions_are_exploded_after_all_aggregations_and_sorts(
    strained_spark, capsys, k
):
    rng = random.Random(k)
    occupied = [
        [],
        [63, 64, 65, 65],
        [128],
        [2**40],
        *([*range(1, end)] for end in (64, 65, 66, 129, 400)),
    ]
    occupied += [
        rng.choices(range(1, 300), k=n_draws) for n_draws in (5, 100, 600, 1_500)
    ]
    owners = make_df(
        strained_spark, "owner bigint", [(owner,) for owner in range(len(occupied))] * 2
    )
    rows = [(owner, pos) for owner, used in enumerate(occupied) for pos in used]
    result = first_free_positions(
        owners,
        make_df(strained_spark, "owner bigint, position bigint", rows),
        ["owner"],
        k,
    )
    result.explain()
    expected = [
        (owner, position, rank)
        for owner, used in enumerate(occupied)
        for rank, position in enumerate(
            islice((pos for pos in count(1) if pos not in used), k), 1
        )
    ]
    assert_rows_equal(result, expected)
    assert not re.search(
        "Aggregate|Sort|Exchange", capsys.readouterr().out.split("Generate")[0]
    )


def test_substring_index_matches_names_of_any_length_once_per_occurrence(either_spark):
    names = [
        "a",
        "ab",
        "aba",
        "é",
        "e",
        "%",
        "a.c",
        "東京都",
        "Long Valley",
        "Long Valley East",
        "Long Val",
        "absent",
    ]
    texts = [
        "ababa",
        "abc 100%",
        "é",
        "Long Valley Eas",
        "in Long Valley East",
        "東京都東京",
        "",
        "x" * 5_000 + "é",
    ]
    index = SubstringIndex(
        make_df(either_spark, "name string", [(name,) for name in names])
    )
    texts_df = make_df(
        either_spark, "id bigint, text string", enumerate([*texts, None])
    )
    expected = [
        (text_id, name)
        for text_id, text in enumerate(texts)
        for name in names
        for start in range(len(text))
        if text.startswith(name, start)
    ]
    assert_rows_equal(index.occurrences(texts_df, "text"), expected)


def generate_skewed_memberships(n_large_groups: int) -> list[tuple]:
    """Generate (group, item) rows: many small groups, three with nearly all items, and some with over eight."""
    rng = random.Random(n_large_groups)
    items = [f"i{i}" for i in range(60)]
    sizes = [rng.randrange(1, 6) for _ in range(40)] + [60, 55, 50]
    sizes += [rng.randrange(9, 20) for _ in range(n_large_groups)]
    return [
        (group, item)
        for group, size in enumerate(sizes)
        for item in rng.sample(items, size)
    ]


@pytest.mark.parametrize("tile_side", [8, 1_000])
def test_pair_counts_are_independent_of_tile_size(spark, tile_side):
    members = generate_skewed_memberships(3) + [
        (100 + i, item) for i in range(5) for item in ("i1", "i2")
    ]
    counts_df = pairs.pair_counts(
        make_df(spark, "group bigint, item string", members), tile_side
    )
    assert_rows_equal(
        counts_df,
        [(*pair, n) for pair, n in brute_force.count_cooccurrences(members).items()],
    )


@pytest.mark.parametrize(
    ("session", "n_long"),
    [("spark", 0), ("spark", pairs.MAX_BITMASK_GROUPS + 5), ("strained_spark", 4)],
)
def test_cooccurrence_counts_are_exact_for_very_large_groups(request, session, n_long):
    members = generate_skewed_memberships(n_long)
    members_df = make_df(
        request.getfixturevalue(session), "group bigint, item string", members
    )
    expected_pairs = [
        (*pair, n)
        for pair, n in brute_force.count_cooccurrences(members).items()
        if n >= 2
    ]
    assert_rows_equal(pairs.repeated_pairs(members_df, tile_side=8), expected_pairs)
    assert_rows_equal(
        top_k_partners(members_df, 3, tile_side=8),
        brute_force.top_k_cooccurrences(members, 3),
    )


def test_top_k_partners_handles_many_large_overlapping_groups(spark):
    rng = random.Random(3)
    sizes = [rng.randrange(60, 100) for _ in range(100)] + [
        rng.randrange(2, 9) for _ in range(400)
    ]
    members = [
        (group, item)
        for group, size in enumerate(sizes)
        for item in rng.sample(range(300), size)
    ]
    result = top_k_partners(
        make_df(spark, "group bigint, item bigint", members), 10, tile_side=50
    )
    assert_rows_equal(result, brute_force.top_k_cooccurrences(members, 10))


def test_pairs_are_generated_counted_and_pruned_in_one_stage(spark, capsys):
    top_k_partners(
        spark.range(1_000).select(col("id") % 100, col("id") % 77), 3
    ).explain()
    plan_nodes = re.findall(
        r"[+:]- (Exchange|Window |Generate inline)", capsys.readouterr().out
    )
    assert plan_nodes[plan_nodes.index("Generate inline") - 1] == "Window "


def test_small_groups_are_aggregated_in_one_shuffle_without_join(
    strained_spark, capsys
):
    top_k_partners(
        strained_spark.range(500).select(col("id") % 100, col("id") % 77), 3
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(group") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("tile_side", [8, 1_000])
def test_top_k_partners_ignores_duplicate_and_null_memberships(either_spark, tile_side):
    members = generate_skewed_memberships(4) + [(100, "i1"), (100, "i2"), (101, "i1")]
    noise = (
        members[::3]
        + [(100, "i1")] * 30
        + [(None, "i1"), (None, "i2"), (0, None), (1, None)]
    )
    members_df = make_df(
        either_spark, "group bigint, item string", members + noise
    ).repartition(3)
    assert_rows_equal(
        top_k_partners(members_df, 3, tile_side),
        brute_force.top_k_cooccurrences(members, 3),
    )


def test_top_k_partners_avoids_pair_explosion_for_very_large_groups(spark):
    """Enumerating every pair in these two groups would produce ten billion rows."""
    members_df = spark.range(200_000).select(
        col("id") % 2, (col("id") / 2).cast("long")
    )
    top_partners = top_k_partners(members_df, 1)
    assert_rows_equal(
        top_partners.groupBy("partner", "n_shared").count(), [(0, 2, 99_999), (1, 2, 1)]
    )


def test_connected_components_handles_long_chain_star_and_sparse_edges(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(400)] + [
        (1_000, 1_001 + leaf) for leaf in range(200)
    ]
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(110)
    ] + [(-1, -1), (1, 0)]
    labels = collect_rows(
        connected_components(make_df(spark, "first bigint, second bigint", edges))
    )
    nodes_by_component = brute_force.group_values_by_key(
        (component, node) for node, component in labels
    )
    assert len(labels) == len({node for edge in edges for node in edge})
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize(
    ("n_shared", "n_only_a", "n_only_b"), [(5, 1, 1), (7, 3, 0), (70, 15, 15)]
)
def test_find_similar_sets_includes_pairs_at_threshold(
    spark, n_shared, n_only_a, n_only_b
):
    members = []
    for pair in range(200):
        shared = ["everywhere"] + [f"{pair} shared {i}" for i in range(1, n_shared)]
        for side, n_unique in [("a", n_only_a), ("b", n_only_b), ("far", n_shared)]:
            members += [
                (f"{pair}{side}", element)
                for element in shared + [f"{pair}{side}{j}" for j in range(n_unique)]
            ]
    result = set(
        collect_rows(
            find_similar_sets(
                make_df(spark, "owner string, element string", members), 0.7, 5
            )
        )
    )
    assert result == {
        (f"{pair}a", f"{pair}b", n_shared, n_shared / (n_shared + n_only_a + n_only_b))
        for pair in range(200)
    }


def test_find_similar_sets_matches_brute_force_for_identical_nested_and_large_sets(
    either_spark,
):
    rng = random.Random(5)
    sets = {
        owner: set(rng.sample(range(11), rng.randrange(3, 11))) for owner in range(60)
    }
    sets |= {100 + i: set(range(6)) for i in range(4)}
    sets |= {
        200 + i: set(range(size))
        for i, size in enumerate([700, 1_000, 1_001, 1_430, 2_040, 2_900])
    }
    members = make_df(
        either_spark,
        "owner bigint, element bigint",
        [(owner, elem) for owner in sets for elem in sets[owner]],
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations([owner for owner in sets if len(sets[owner]) >= 5], 2)
    ]
    assert_rows_equal(
        find_similar_sets(members, 0.7, 5), [row for row in expected if row[3] >= 0.7]
    )


def test_frequent_elements_alone_do_not_generate_candidate_pairs(spark):
    """Each set has three elements common to all sets and shares one more with each of its two neighbors."""
    set_id = col("id")
    elements = explode(array(lit(-1), lit(-2), lit(-3), set_id, set_id + 1))
    sets = spark.range(4_000).select(
        set_id.alias("set"), lit(5).alias("size"), elements.alias("element")
    )
    assert candidate_pairs(sets, 0.7).count() <= 4_000

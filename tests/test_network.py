"""Tests for graph algorithms and duplicate clustering, checked against brute force because SQL cannot express them."""

import math
import random
import re
from itertools import combinations
from statistics import fmean

import pytest

from startally import schemas
from startally.plans import duplicates, network, queries
from startally.sources.tables import load_table
from tests import brute_force
from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import make_df, make_reviews_df

INVALID_RATINGS = [
    (None, "b0", 5.0),
    ("", "island", 5.0),
    ("", "b0", 5.0),
    ("u0", "", 5.0),
    ("hermit", "", 5.0),
    ("u0", None, 5.0),
]


def expected_components(reviews) -> list[tuple]:
    edges = {
        (("user", user), ("business", business))
        for _, user, business, _ in collect_rows(reviews)
        if user and business
    }
    rows = []
    for component in brute_force.components(edges):
        nodes_by_type = brute_force.group_values_by_key(component)
        rows += [
            (
                business,
                min(nodes_by_type["business"]),
                len(nodes_by_type["business"]),
                len(nodes_by_type["user"]),
            )
            for business in nodes_by_type["business"]
        ]
    return rows


def expected_core(reviews, min_degree: int) -> list[tuple]:
    valid_ratings = [
        row[1:]
        for row in collect_rows(reviews)
        if row[1] and row[2] and row[3] is not None and math.isfinite(row[3])
    ]
    core_edges = brute_force.k_core({row[:2] for row in valid_ratings}, min_degree)
    ratings_by_business = brute_force.group_values_by_key(
        (row[1], (i, *row))
        for i, row in enumerate(valid_ratings)
        if row[:2] in core_edges
    )
    return [
        (
            business,
            len({row[1] for row in rows}),
            len(rows),
            fmean(row[3] for row in rows),
        )
        for business, rows in ratings_by_business.items()
    ]


def expected_matches(normalized_addresses) -> list[tuple]:
    blocks = brute_force.group_values_by_key(
        (re.sub("[a-z]", "", address), address) for address in normalized_addresses
    )
    blocks.pop("", None)
    return [
        pair
        for block in blocks.values()
        for pair in combinations(sorted(block), 2)
        if brute_force.edit_distance(*pair) <= 2
    ]


def expected_clusters(businesses) -> list[tuple]:
    addresses_by_id = brute_force.group_values_by_key(
        row[:2] for row in collect_rows(businesses) if None not in row[:2]
    )
    ids_by_address = brute_force.group_values_by_key(
        (re.sub("[^A-Za-z0-9]", "", max(addresses)).lower(), business)
        for business, addresses in addresses_by_id.items()
    )
    edges = expected_matches(ids_by_address) + [
        (address, address) for address in ids_by_address if re.search("[0-9]", address)
    ]
    clusters = [
        set().union(*(ids_by_address[address] for address in component))
        for component in brute_force.components(edges)
    ]
    return [
        (business, min(cluster), len(cluster))
        for cluster in clusters
        if len(cluster) > 1
        for business in cluster
    ]


def test_connected_components_match_brute_force_on_stored_reviews(spark, data_dir):
    expected = expected_components(load_table(spark, data_dir, "reviews"))
    assert_rows_equal(queries.review_graph_components(spark, data_dir), expected)


def test_connected_components_distinguish_users_and_businesses_with_same_id(
    strained_spark,
):
    chain_ratings = [
        (f"u{i}", f"b{i + offset}", None) for i in range(6) for offset in (0, 1)
    ]
    hot_key_ratings = [(f"fan{i}", "b3", 4.0) for i in range(30)]
    hot_key_ratings += [("busy", f"c{i}", 4.0) for i in range(30)]
    reviews = make_reviews_df(
        strained_spark,
        chain_ratings
        + hot_key_ratings
        + INVALID_RATINGS
        + [("b1", "u1", 3.0), ("hermit", "island", math.nan)] * 2,
    )
    assert_rows_equal(
        network.review_graph_components(reviews), expected_components(reviews)
    )


def test_k_core_matches_brute_force_on_stored_reviews(spark, data_dir):
    assert_rows_equal(
        queries.established_core_ratings(spark, data_dir),
        expected_core(load_table(spark, data_dir, "reviews"), 5),
    )


def test_k_core_pruning_runs_until_convergence(strained_spark):
    core_ratings = [
        (f"fan{i}", business, float(i % 5))
        for i in range(15)
        for business in ("b0", "twin")
    ]
    chain_ratings = [
        (f"u{i}", f"b{i + offset}", 1.0) for i in range(5) for offset in (0, 1)
    ]
    reviews = make_reviews_df(
        strained_spark,
        core_ratings
        + core_ratings[:3]
        + chain_ratings
        + INVALID_RATINGS
        + [("fan0", "b5", math.inf)],
    )
    expected = expected_core(reviews, 2)
    assert sorted(row[0] for row in expected) == ["b0", "twin"]
    assert_rows_equal(network.established_core_ratings(reviews, min_degree=2), expected)


def test_affinity_is_zero_everywhere_for_a_place_without_reviews(spark):
    businesses = make_df(spark, schemas.BUSINESSES, [("unreviewed", "Stanford", None)])
    scores = network.place_affinity(
        make_reviews_df(spark, [("u", "b", 4.0)]), businesses, iterations=1
    )
    assert_rows_equal(scores, [("b", False, 0.0)])


def test_duplicate_clusters_match_brute_force_on_stored_businesses(spark, data_dir):
    expected = expected_clusters(load_table(spark, data_dir, "businesses"))
    assert_rows_equal(queries.duplicate_listing_clusters(spark, data_dir), expected)


def test_duplicate_clusters_include_transitive_matches_with_equal_digits(
    strained_spark,
):
    addresses = [
        "12 Elm St",
        "12 ELM ST.",
        "12 Elm Stre",
        "12 Elm Street",
        "13 Elm St",
        "21 Elm St",
        "1a2",
        "a12",
        "Elm St",
        "Elm St",
    ]
    addresses += ["", None, "№ ٣", *["1 Mall Way"] * 25]
    rows = [(f"b{i}", address, None) for i, address in enumerate(addresses)]
    businesses = make_df(
        strained_spark,
        schemas.BUSINESSES,
        [
            *rows,
            (None, "13 Elm St", None),
            ("b4", "12 Elm St", None),
            ("", "a12", None),
        ],
    )
    expected = expected_clusters(businesses)
    assert sorted({row[1:] for row in expected}) == [("", 3), ("b0", 4), ("b13", 25)]
    assert_rows_equal(duplicates.duplicate_listing_clusters(businesses), expected)


@pytest.mark.parametrize("crowd_limits", [(1_000, 1_000), (1, 1_000), (1, 1), (20, 6)])
def test_splitting_oversized_blocks_preserves_all_matches(spark, crowd_limits):
    rng = random.Random(3)

    def add_typos(address: str) -> str:
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(address) + 1)
            address = (
                address[:start]
                + rng.choice(["", *"etaoinz1"])
                + address[start + rng.randrange(2) :]
            )
        return address

    long_addresses = [
        "7" + "".join(rng.choices("etaoinsh", k=length)) for length in (62, 64, 66)
    ]
    addresses = {
        add_typos(address)
        for address in ["1", "1ab", "a1b2c", "12elmstreet94301", *long_addresses]
        for _ in range(18)
    }
    matches = duplicates.match_normalized_addresses(
        make_df(
            spark,
            "form string",
            [(address,) for address in addresses if re.search("[0-9]", address)],
        ),
        crowd_limits,
    )
    assert_rows_equal(matches, expected_matches(addresses))


def test_cluster_pools_ratings_and_uses_most_reviewed_id_as_canonical(spark):
    members = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("x", "x", 2),
        ("y", "x", 2),
    ]
    clusters = make_df(
        spark, "business_id string, cluster_id string, cluster_size bigint", members
    )
    ratings = [
        ("u", "a", 1.0),
        *[("u", "b", 5.0), (None, "c", 2.0)] * 2,
        ("u", "y", math.nan),
        ("u", "alone", 5.0),
    ]
    pooled_ratings = duplicates.pooled_cluster_ratings(
        clusters, make_reviews_df(spark, ratings)
    )
    assert_rows_equal(pooled_ratings, [("a", 3, "b", 5, 3.0), ("x", 2, "x", 0, None)])

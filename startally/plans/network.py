"""Iterative algorithms on the bipartite graph of users and the businesses they reviewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, zeroifnull

from startally import defaults
from startally.operators.bipartite import BipartiteGraph
from startally.operators.components import connected_components
from startally.operators.joins import Lookup, lookup_join
from startally.operators.ranking import top_k_per_group
from startally.plans.directory import business_ids_in
from startally.plans.reviews import get_edges, get_rated_edges, get_interactions
from startally.sources.scratch import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)

USER_COL = "user_id"
BUSINESS_COL = "business_id"

BIAS_ITERATIONS = 10
BIAS_SHRINKAGE = 5
AFFINITY_ITERATIONS = 10
AFFINITY_DAMPING = 0.85
COMMUNITY_ITERATIONS = 5
CORE_DEGREE = 5


def _raw_rating_aggregates() -> list[Column]:
    return [
        F.sum("n").alias("n_reviews"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
    ]


def fit_biases(
    graph: BipartiteGraph, mean: float, iterations: int, shrinkage: float
) -> tuple[DataFrame, DataFrame]:
    """Fit rating = mean + business bias + user bias on a graph built from ``get_rated_edges``.

    Business and user biases are updated alternately, each shrunk towards 0 as if it had ``shrinkage``
    additional ratings. Returns the business biases (materialized) and the user biases, each as ``offset``.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    residual_sum = F.sum(col("total") - col("n") * (lit(mean) + col("offset")))
    bias = (residual_sum / (F.sum("n") + shrinkage)).alias("offset")
    edges = graph.edges.withColumn("offset", lit(0.0))
    for _ in range(iterations):
        business_biases = materialize(edges.groupBy(BUSINESS_COL).agg(bias))
        user_biases = (
            graph.edges_of(BUSINESS_COL, business_biases).groupBy(USER_COL).agg(bias)
        )
        edges = graph.edges_of(USER_COL, user_biases)
    return business_biases, user_biases


def global_mean_rating(graph: BipartiteGraph) -> float | None:
    """Return the mean of all ratings in a graph built from ``get_rated_edges``."""
    return graph.edges.select(F.sum("total") / F.sum("n")).first()[0]


def bias_adjusted_ratings(
    reviews: DataFrame,
    iterations: int = BIAS_ITERATIONS,
    shrinkage: float = BIAS_SHRINKAGE,
) -> DataFrame:
    """Return each business's rating adjusted for the rating bias of its reviewers."""
    with BipartiteGraph(get_rated_edges(reviews), USER_COL, BUSINESS_COL) as graph:
        mean = global_mean_rating(graph)
        business_biases, _ = fit_biases(graph, mean, iterations, shrinkage)
    adjusted = business_biases.select(
        BUSINESS_COL, (lit(mean) + col("offset")).alias("adjusted_rating")
    )
    return (
        graph.edges.groupBy(BUSINESS_COL)
        .agg(*_raw_rating_aggregates())
        .join(adjusted, BUSINESS_COL)
    )


def place_affinity(
    reviews: DataFrame,
    businesses: DataFrame,
    place: str = defaults.REVIEWER_PLACE,
    iterations: int = AFFINITY_ITERATIONS,
    damping: float = AFFINITY_DAMPING,
) -> DataFrame:
    """Score businesses by personalized PageRank over shared users, seeded with the businesses in ``place``."""
    seeds = business_ids_in(businesses, place).withColumn("in_place", lit(True))
    edges = (
        lookup_join(get_interactions(reviews), seeds, [BUSINESS_COL], "left")
        .fillna({"in_place": False})
        .distinct()
    )
    node_aggs = [F.max("in_place").alias("in_place"), count("*").alias("degree")]

    with BipartiteGraph(edges, USER_COL, BUSINESS_COL) as graph:
        nodes, metrics = materialize_with_metrics(
            graph.edges.groupBy(BUSINESS_COL).agg(*node_aggs),
            n_local=count_if("in_place"),
        )
        seed_score = col("in_place").cast("double") / max(metrics["n_local"], 1)
        business_contrib = (col("score") / col("degree")).alias("share")
        user_contrib = avg("share").alias("share")
        next_score = (
            damping * F.sum("share") + (1 - damping) * F.max(seed_score)
        ).alias("score")
        scores = nodes.withColumn("score", seed_score)
        for _ in range(iterations):
            users = (
                graph.edges_of(
                    BUSINESS_COL, scores.select(BUSINESS_COL, business_contrib)
                )
                .groupBy(USER_COL)
                .agg(user_contrib)
            )
            scores = materialize(
                graph.edges_of(USER_COL, users)
                .groupBy(BUSINESS_COL)
                .agg(*node_aggs, next_score)
            )
    return scores.select(BUSINESS_COL, "in_place", "score")


def business_communities(
    reviews: DataFrame, iterations: int = COMMUNITY_ITERATIONS
) -> DataFrame:
    """Detect communities of businesses with shared users, using bipartite label propagation."""

    def get_majority_labels(neighbor_labels: DataFrame, side: str) -> DataFrame:
        label_counts = neighbor_labels.groupBy(side, "community_id").count()
        return top_k_per_group(
            label_counts, [side], [desc("count"), "community_id"], 1
        ).select(side, "community_id")

    with BipartiteGraph(get_edges(reviews), USER_COL, BUSINESS_COL) as graph:
        labels = (
            graph.edges.select(BUSINESS_COL)
            .distinct()
            .withColumn("community_id", col(BUSINESS_COL))
        )
        for _ in range(iterations):
            user_labels = get_majority_labels(
                graph.edges_of(BUSINESS_COL, labels), USER_COL
            )
            labels = materialize(
                get_majority_labels(graph.edges_of(USER_COL, user_labels), BUSINESS_COL)
            )
    sizes = labels.groupBy("community_id").agg(count("*").alias("community_size"))
    return lookup_join(labels, sizes, ["community_id"]).select(
        BUSINESS_COL, "community_id", "community_size"
    )


def _peel(graph: BipartiteGraph, min_degree: int) -> tuple[DataFrame, bool]:
    """Prune nodes below ``min_degree`` until none remain or half the edges are removed.

    Degrees are updated incrementally by subtracting only the edges of the nodes just pruned.
    Returns the remaining edges and whether pruning has converged.
    """

    def materialize_degrees(degrees: DataFrame) -> tuple[DataFrame, dict]:
        return materialize_with_metrics(
            degrees,
            n_short=count_if(~has_min_degree),
            n_edges=zeroifnull(F.sum("degree")),
        )

    has_min_degree = col("degree") >= min_degree
    nodes, metrics = {}, {}
    for side in (USER_COL, BUSINESS_COL):
        nodes[side], metrics[side] = materialize_degrees(
            graph.edges.groupBy(side).agg(count("*").alias("degree"))
        )
    n_initial_edges = n_edges = metrics[USER_COL]["n_edges"]
    while (
        sides_to_prune := [side for side in nodes if metrics[side]["n_short"]]
    ) and 2 * n_edges > n_initial_edges:
        side, other = (
            (USER_COL, BUSINESS_COL)
            if USER_COL in sides_to_prune
            else (BUSINESS_COL, USER_COL)
        )
        decrements = (
            graph.edges_of(side, nodes[side].where(~has_min_degree).select(side))
            .groupBy(other)
            .count()
        )
        degree = (col("degree") - zeroifnull("count")).alias("degree")
        nodes[other], metrics[other] = materialize_degrees(
            nodes[other].join(decrements, other, "left").select(other, degree)
        )
        nodes[side], metrics[side], n_edges = (
            nodes[side].where(has_min_degree),
            {"n_short": 0},
            metrics[other]["n_edges"],
        )
    user_edges = graph.edges_of(
        USER_COL, nodes[USER_COL].where(has_min_degree).select(USER_COL)
    )
    remaining = lookup_join(
        user_edges,
        nodes[BUSINESS_COL].where(has_min_degree).select(BUSINESS_COL),
        [BUSINESS_COL],
        "left_semi",
    )
    return materialize_as_table(remaining), not sides_to_prune


def established_core_ratings(
    reviews: DataFrame, min_degree: int = CORE_DEGREE
) -> DataFrame:
    """Compute business ratings in the k-core: the largest subgraph where every degree is at least ``min_degree``.

    Low-degree users and businesses are pruned alternately. The graph is rebuilt whenever its edge count halves.
    """
    edges, converged = get_rated_edges(reviews), False
    while not converged:
        with BipartiteGraph(edges, USER_COL, BUSINESS_COL) as graph:
            edges, converged = _peel(graph, min_degree)
    return edges.groupBy(BUSINESS_COL).agg(
        count("*").alias("n_users"), *_raw_rating_aggregates()
    )


def review_graph_components(reviews: DataFrame) -> DataFrame:
    """Assign businesses to connected components and count each component's businesses and users.

    Each user node is first contracted into one of its businesses, which leaves a business-only graph.
    """
    interactions = get_interactions(reviews)
    anchors = Lookup.of(
        interactions.groupBy(USER_COL).agg(F.min(BUSINESS_COL).alias("anchor"))
    )
    edges = anchors.join_to(interactions, [USER_COL]).select(
        col("anchor").alias("first"), col(BUSINESS_COL).alias("second")
    )
    components = materialize(
        connected_components(edges.distinct()).withColumnRenamed("node", BUSINESS_COL)
    )

    user_counts = anchors.table.groupBy(col("anchor").alias(BUSINESS_COL)).agg(
        count("*").alias("n_users")
    )
    summaries = (
        components.join(user_counts, BUSINESS_COL, "left")
        .groupBy("component")
        .agg(
            F.min(BUSINESS_COL).alias("component_id"),
            count("*").alias("n_businesses"),
            F.sum("n_users").alias("n_users"),
        )
    )
    return lookup_join(components, summaries, ["component"]).drop("component")

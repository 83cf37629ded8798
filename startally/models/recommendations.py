"""Recommend the businesses that each user is likely to review next: those most popular in their community.

Every step is linear in the number of edges; no business pairs are generated. Businesses are keyed by their popularity
rank (``position``) until the final join. Integers are cheaper than ids, and ties resolve to the more popular business.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rint, struct

from startally import defaults
from startally.operators.bipartite import BipartiteGraph
from startally.operators.gaps import first_free_positions
from startally.operators.joins import Lookup, lookup_join
from startally.operators.scans import with_row_number
from startally.plans.reviews import get_edges
from startally.sources.scratch import materialize, materialize_with_metrics

ITERATIONS = 4

# Modularity resolution: the weight of the expected edge count in a community's score. Higher gives smaller communities.
RESOLUTION = 3.0


def _assign_communities(
    graph: BipartiteGraph,
    neighbor_labels: DataFrame,
    node_col: str,
    resolution_per_edge: float,
) -> DataFrame:
    """Assign each node of one side the ``community`` with the highest modularity gain, given the other side's labels.

    Input and output rows are (node, ``community``, ``degree``). Without subtracting the expected edge count, one
    business reviewed by every user would pull all nodes into its community.
    """
    volumes = neighbor_labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    labels_with_volume = neighbor_labels.drop("degree").join(volumes, "community")
    edge_counts = (
        graph.edges_of(neighbor_labels.columns[0], labels_with_volume)
        .groupBy(
            node_col, col(f"{node_col}_degree").alias("degree"), "community", "volume"
        )
        .count()
    )
    modularity_gain = rint(
        col("count") - resolution_per_edge * col("degree") * col("volume")
    )
    best_community = F.min(struct(-modularity_gain, "community"))["community"]
    return materialize(
        edge_counts.groupBy(node_col, "degree").agg(best_community.alias("community"))
    )


def _with_user_community(
    edges: DataFrame, businesses: DataFrame, n_edges: int, iterations: int
) -> DataFrame:
    """Add the user's ``community`` to each edge, using bipartite label propagation."""
    resolution_per_edge = RESOLUTION / max(n_edges, 1)
    with BipartiteGraph(edges, "user_id", "position") as graph:
        initial_labels = businesses.select(
            "position",
            col("position").alias("community"),
            col("position_degree").alias("degree"),
        )
        user_labels = _assign_communities(
            graph, initial_labels, "user_id", resolution_per_edge
        )
        for _ in range(iterations - 1):
            business_labels = _assign_communities(
                graph, user_labels, "position", resolution_per_edge
            )
            user_labels = _assign_communities(
                graph, business_labels, "user_id", resolution_per_edge
            )
        return materialize(
            graph.edges_of("user_id", user_labels).select(
                "user_id", "position", "community", "degree"
            )
        )


def _recommend_from_community(edges: DataFrame, k: int) -> DataFrame:
    """Return up to k unreviewed businesses per user, ranked by reviewer count within the user's community."""
    counts = edges.groupBy("community", "position").count()
    rankings = Lookup.of(
        with_row_number(
            counts, ["community"], [desc("count"), "position"], "place"
        ).drop("count")
    )
    reviewed = (
        rankings.join_to(edges, ["community", "position"])
        .where(col("place") <= col("degree") + k)
        .select("user_id", "community", col("place").alias("position"))
    )
    keys = ["user_id", "community"]
    unreviewed = first_free_positions(edges, reviewed, keys, k).withColumnRenamed(
        "position", "place"
    )
    return rankings.join_to(unreviewed, ["community", "place"], costly=True).select(
        "user_id", "position", "rank"
    )


def _fill_with_popular_businesses(
    recommendations: DataFrame, edges: DataFrame, k: int
) -> DataFrame:
    """Return fallback rows that pad each list to k with the most reviewed businesses that are new to the user."""
    seen = recommendations.unionByName(edges, allowMissingColumns=True)
    users_to_fill = Lookup.of(
        seen.groupBy("user_id")
        .agg(count("rank").cast("int").alias("n_chosen"), count("*").alias("n_seen"))
        .where(col("n_chosen") < k)
    )
    excluded = users_to_fill.join_to(seen, ["user_id"]).where(
        col("position") <= col("n_seen") + k
    )
    candidates = first_free_positions(
        users_to_fill.table, excluded, ["user_id", "n_chosen"], k
    )
    rank = col("rank") + col("n_chosen")
    return candidates.where(rank <= k).select("user_id", "position", rank.alias("rank"))


def recommend_businesses(
    reviews: DataFrame, k: int = defaults.TOP_K, iterations: int = ITERATIONS
) -> DataFrame:
    """Recommend k unreviewed businesses to each user, ranked from most to least likely.

    Users and businesses are clustered into communities with far more reviews between them than expected by chance.
    Each user gets the most reviewed businesses in their community. Remaining slots fall back to overall popularity,
    so a user gets fewer than k only if they have reviewed nearly every business.
    """
    raw_edges, metrics = materialize_with_metrics(
        get_edges(reviews), n_links=count("*")
    )
    business_degrees = raw_edges.groupBy("business_id").agg(
        count("*").alias("position_degree")
    )
    popularity = Lookup.of(
        with_row_number(
            business_degrees, [], [desc("position_degree"), "business_id"], "position"
        )
    )
    user_degrees = raw_edges.groupBy("user_id").agg(count("*").alias("user_id_degree"))
    indexed_edges = popularity.join_to(raw_edges, ["business_id"]).drop("business_id")
    edges = lookup_join(indexed_edges, user_degrees, ["user_id"], costly=True)
    labeled_edges = _with_user_community(
        edges, popularity.table, metrics["n_links"], iterations
    )

    recs = materialize(_recommend_from_community(labeled_edges, k))
    padded_recs = recs.unionByName(
        _fill_with_popular_businesses(
            recs, labeled_edges.select("user_id", "position"), k
        )
    )
    return popularity.join_to(padded_recs, ["position"], costly=True).select(
        "user_id", "rank", "business_id"
    )

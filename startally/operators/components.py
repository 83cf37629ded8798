"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from startally.operators.joins import Lookup, lookup_join
from startally.operators.pairs import symmetrize_pairs
from startally.sources.scratch import materialize, materialize_as_table


def _priority(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> Lookup:
    """Map each node to its minimum-hash neighbor or that neighbor's minimum-hash neighbor, whichever hashes lower."""
    min_neighbor = F.min(_priority("partner", seed))["node"].alias("near")
    pointers = Lookup.of(symmetrize_pairs(edges).groupBy("item").agg(min_neighbor))
    two_hops = pointers.renamed("near", "far").join_to(pointers.table, ["near"])
    target = least(_priority("near", seed), _priority("far", seed))["node"]
    return Lookup.of(
        two_hops.select(col("item").alias("node"), target.alias("component"))
    )


def _contract_edges(edges: DataFrame, targets: Lookup) -> DataFrame:
    for side in ("first", "second"):
        edges = (
            targets.renamed(side, f"new_{side}")
            .join_to(edges, [side], costly=side == "second")
            .drop(side)
        )
    return (
        edges.where(col("new_first") != col("new_second"))
        .select(
            least("new_first", "new_second").alias("first"),
            greatest("new_first", "new_second").alias("second"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``first``, ``second``) edges with a ``component``, identified by a member node.

    Each iteration orders the nodes by a newly seeded hash and merges each into a nearby node with a low hash.
    A star graph collapses in one iteration and any other graph shrinks by a constant factor on average, so even a
    path graph takes a logarithmic number of iterations, each on fewer edges than the last.
    """
    edges = materialize(edges.select("first", "second"))
    mappings = []
    while True:
        mappings.append(_find_merge_targets(edges, seed=len(mappings)))
        edges = materialize_as_table(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    components = mappings.pop().table
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping.table, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components

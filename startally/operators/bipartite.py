"""A bipartite graph partitioned for iterative message-passing algorithms."""

from pyspark.sql import DataFrame

from startally.operators.skew import SALT_COL, find_hot_keys, salt_facts, salt_lookup
from startally.session import shuffle_partitions
from startally.sources.scratch import materialize


class _PartitionedEdges:
    """Cached edges, partitioned and sorted by one side's node column, with hot keys salted."""

    def __init__(self, edges: DataFrame, side: str):
        self._side = side
        self._n_tasks = shuffle_partitions(edges.sparkSession)
        self._hot = find_hot_keys(edges, [side])
        self._keys = [side] if self._hot is None else [side, SALT_COL]
        salted = edges if self._hot is None else salt_facts(edges, self._hot, [side])
        self.edges = (
            salted.repartition(self._n_tasks, *self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )

    def join(self, node_values: DataFrame) -> DataFrame:
        if self._hot is not None:
            node_values = salt_lookup(node_values, self._hot, [self._side])
        copartitioned = node_values.repartition(self._n_tasks, *self._keys).hint(
            "merge"
        )
        return self.edges.join(copartitioned, self._keys).drop(SALT_COL)


class BipartiteGraph:
    """A bipartite graph whose edges are shuffled once per side and then cached.

    Each later step shuffles only one value per node. The cached partitions are backed by a
    checkpoint, from which Spark recomputes them if an executor is lost. Use the graph as a context
    manager, and materialize results before exiting it.
    """

    def __init__(self, edges: DataFrame, left: str, right: str):
        self.edges = materialize(edges)
        self._layouts = {
            side: _PartitionedEdges(self.edges, side) for side in (left, right)
        }

    def __enter__(self) -> "BipartiteGraph":
        return self

    def __exit__(self, *exc_info) -> None:
        for layout in self._layouts.values():
            layout.edges.unpersist()

    def edges_of(self, side: str, node_values: DataFrame) -> DataFrame:
        """Inner join the edges with ``node_values``, which has one row per node of the given side."""
        return self._layouts[side].join(node_values)

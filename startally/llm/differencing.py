"""Multiway number partitioning by the differencing method of Karmarkar and Karp (1982)."""

import heapq
from collections.abc import Sequence

Subset = tuple[int, list[int]]


def _merge(
    first: list[Subset], second: list[Subset], n_subsets: int
) -> tuple[list[Subset], int]:
    """Merge two partial partitions, pairing the largest sums of one with the smallest of the other to balance them.

    A partial partition is a heap of its non-empty subsets, so the cost scales with the smaller partition.
    Returns the merged partition and the maximum sum among the subsets that changed.
    """
    larger, smaller = (first, second) if len(first) >= len(second) else (second, first)
    n_empty = n_subsets - len(larger)
    merged_subsets = sorted(smaller, reverse=True)
    for i in range(n_empty, len(merged_subsets)):
        min_sum, min_items = heapq.heappop(larger)
        max_sum, max_items = merged_subsets[i]
        min_items += max_items
        merged_subsets[i] = (min_sum + max_sum, min_items)
    for subset in merged_subsets:
        heapq.heappush(larger, subset)
    return larger, max(merged_subsets)[0]


def partition(sizes: Sequence[int], n_subsets: int) -> list[Subset]:
    """Split items of positive size into at most ``n_subsets`` subsets of near-equal sum, as (sum, item indices).

    Each item starts as its own partial partition. The two with the largest difference between their maximum and
    minimum subset sums are merged repeatedly until one remains.
    """
    heap = [(-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, partition_id, first_max_sum, first = heapq.heappop(heap)
        _, _, second_max_sum, second = heapq.heappop(heap)
        merged, max_sum = _merge(first, second, n_subsets)
        max_sum = max(max_sum, first_max_sum, second_max_sum)
        min_sum = merged[0][0] if len(merged) == n_subsets else 0
        heapq.heappush(heap, (min_sum - max_sum, partition_id, max_sum, merged))
    return heap[0][3] if heap else []

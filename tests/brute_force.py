"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations


def group_values_by_key(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a set of values per key."""
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return values_by_key


def count_cooccurrences(memberships: Iterable[tuple]) -> Counter:
    """Count the groups shared by each sorted pair of items, given (group, item) pairs."""
    return Counter(
        pair
        for items in group_values_by_key(memberships).values()
        for pair in combinations(sorted(items), 2)
    )


def top_k_cooccurrences(memberships: Iterable[tuple], k: int) -> list[tuple]:
    """Return (item, neighbor, count, rank) for each item's top k neighbors with at least two shared groups."""
    frequent_pairs = [
        (*pair, n) for pair, n in count_cooccurrences(memberships).items() if n >= 2
    ]
    neighbors_by_item = group_values_by_key(
        entry for a, b, n in frequent_pairs for entry in [(a, (-n, b)), (b, (-n, a))]
    )
    return [
        (item, neighbor, -negated_count, rank)
        for item, neighbors in neighbors_by_item.items()
        for rank, (negated_count, neighbor) in enumerate(sorted(neighbors)[:k], 1)
    ]


def components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    result: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in result if not component.isdisjoint(edge)
        }
        result = (result - overlapping) | {frozenset(edge).union(*overlapping)}
    return result


def k_core(edges: set[tuple], min_degree: int) -> set[tuple]:
    """Return the bipartite edges left after repeatedly removing nodes with degree below ``min_degree``."""
    while True:
        left_degrees, right_degrees = Counter(a for a, _ in edges), Counter(
            b for _, b in edges
        )
        remaining_edges = {
            (a, b)
            for a, b in edges
            if left_degrees[a] >= min_degree and right_degrees[b] >= min_degree
        }
        if remaining_edges == edges:
            return remaining_edges
        edges = remaining_edges


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(right) + 1))
    for row, left_character in enumerate(left, 1):
        previous, costs = costs, [row]
        for column, right_character in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous[column + 1] + 1,
                    previous[column] + (left_character != right_character),
                )
            )
    return costs[-1]

"""Brute-force reference implementations of the graph and similarity operators."""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations


def connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    """Find the connected components using breadth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    unvisited, components = set(neighbours), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return components


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check if the edit distance is at most `max_edits`, trying each edit at the first mismatch."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b:
        return len(a) + len(b) <= max_edits
    suffix_pairs = ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    return max_edits > 0 and any(
        within_edit_distance(x, y, max_edits - 1) for x, y in suffix_pairs
    )


def near_pairs(texts: Iterable[str]) -> list[tuple[str, str, int]]:
    """Find the pairs at edit distance 1 or 2 using an all-pairs comparison."""
    pairs = combinations(sorted(texts), 2)
    return [
        (a, b, 1 if within_edit_distance(a, b, 1) else 2)
        for a, b in pairs
        if within_edit_distance(a, b, 2)
    ]

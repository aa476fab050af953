"""Binary labelling of a small graph using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source side of a minimum cut, breaking ties by fewest nodes.

    A positive gain is the capacity of an edge from the source; a negative gain gives that of an
    edge to the sink. ``edges`` are undirected ``(node, node, capacity)`` tuples. The result
    maximises the total gain of the source-side nodes minus the capacity of the cut ``edges``.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for left, right, capacity in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + capacity
        )
    source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[int]:
        """Return a shortest path, sink end first. If none, mark visited nodes as source-side."""
        parents, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = [node]
                while path[-1] != start:
                    path.append(parents[path[-1]])
                return path
            for neighbour, capacity in residual[node].items():
                if capacity and not source_side[neighbour] and neighbour not in parents:
                    parents[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            source_side[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not source_side[start]
            and (path := find_augmenting_path(start))
        ):
            bottleneck = min(residual[src][dst] for dst, src in pairwise(path))
            flow = min(excess[start], bottleneck, -excess[path[0]])
            excess[start] -= flow
            excess[path[0]] += flow
            for dst, src in pairwise(path):
                residual[src][dst] -= flow
                residual[dst][src] += flow
    return source_side

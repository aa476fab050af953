"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping

import numpy as np

_LLOYD_ROUNDS = 8


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def _split(vectors: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Split vectors into at most ``k`` non-empty clusters using Lloyd's algorithm."""
    centres = rng.choice(vectors, k, replace=False)
    for _ in range(_LLOYD_ROUNDS):
        labels = _nearest_centres(vectors, centres)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


class KMeansTree:
    """A k-means tree fitted on a sample in which each vector represents ``weight`` rows.

    The children of each node have consecutive IDs.
    """

    def __init__(
        self,
        sample: np.ndarray,
        branching: int,
        leaf_size: int,
        weight: float = 1,
        seed: int = 0,
    ) -> None:
        rng = np.random.default_rng(seed)
        self._children: dict[int, tuple[int, int]] = {}
        self.leaves: list[int] = []
        centres, radii = [sample.mean(axis=0)], [0.0]
        stack = [(0, sample)]
        while stack:
            node, vectors = stack.pop()
            k = min(branching, math.ceil(len(vectors) / leaf_size))
            clusters = _split(vectors, k, rng) if k > 1 else []
            if len(clusters) < 2:
                self.leaves.append(node)
                continue
            self._children[node] = len(centres), len(centres) + len(clusters)
            for cluster in clusters:
                stack.append((len(centres), cluster))
                centres.append(cluster.mean(axis=0))
                n_rows = len(cluster) * weight
                radii.append(
                    math.sqrt(2 * math.log(n_rows) * cluster.var(axis=0).mean())
                )
        # Each radius is the expected maximum offset of a member from its centre in any direction.
        self._centres = np.array(centres)
        self._reaches = np.array(radii)

    @property
    def n_nodes(self) -> int:
        """The number of nodes, equal to the highest node ID plus one."""
        return len(self._centres)

    def graft(self, subtrees: Mapping[int, KMeansTree]) -> None:
        """Replace each given leaf with a subtree fitted on that leaf's rows."""
        centres = [self._centres]
        radii = [self._reaches]
        leaves = []
        offset = self.n_nodes - 1
        for leaf in self.leaves:
            if (subtree := subtrees.get(leaf)) is None:
                leaves.append(leaf)
                continue
            node_ids = [leaf, *range(offset + 1, offset + subtree.n_nodes)]
            for node, (start, end) in subtree._children.items():
                self._children[node_ids[node]] = start + offset, end + offset
            leaves += [node_ids[node] for node in subtree.leaves]
            centres.append(subtree._centres[1:])
            radii.append(subtree._reaches[1:])
            offset += subtree.n_nodes - 1
        self._centres, self._reaches = np.concatenate(centres), np.concatenate(radii)
        self.leaves = leaves

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        nodes = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node in self._children and len(rows):
                start, end = self._children[node]
                nodes[rows] = start + _nearest_centres(
                    vectors[rows], self._centres[start:end]
                )
                stack += [
                    (child, rows[nodes[rows] == child]) for child in range(start, end)
                ]
        return nodes

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, expanding the branch with the highest estimated inner product first."""
        norm = math.hypot(*query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node not in self._children:
                yield node
                continue
            start, end = self._children[node]
            scores = self._centres[start:end] @ query + norm * self._reaches[start:end]
            for branch in zip((-scores).tolist(), range(start, end)):
                heapq.heappush(queue, branch)

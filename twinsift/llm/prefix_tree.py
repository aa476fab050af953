"""A trie of sorted sets for batched Jaccard similarity search.

Sets with a common prefix share a path, so the overlap with that prefix is computed only once.
A subtree is pruned for a probe set as soon as the remaining elements on either side can no longer
reach the threshold, and is accepted in full as soon as the accumulated overlap meets it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from twinsift.functions.batches import find_component_roots
from twinsift.llm.blocks import concatenated_ranges, lengths_to_offsets

# Maximum elements per edge. Bounds are checked after each edge, and its overlap must fit in a byte.
_EDGE_LENGTH = 128

# Maximum probes per traversal, and maximum cells in their element-by-probe membership matrix.
_BLOCK_PROBES = 2048
_BLOCK_CELLS = 32 << 20


class SetBatch(NamedTuple):
    """A batch of sets, where set ``i`` has ``sizes[i]`` elements.

    Only elements that may also occur in other sets are stored, in ascending order.
    """

    sizes: np.ndarray
    offsets: np.ndarray
    elements: np.ndarray

    def take(self, indices: np.ndarray) -> SetBatch:
        """Return the sets at the given indices."""
        starts = self.offsets[indices]
        lengths = np.diff(self.offsets)[indices]
        elements = self.elements[concatenated_ranges(starts, lengths)]
        return SetBatch(self.sizes[indices], lengths_to_offsets(lengths), elements)


class _Node(NamedTuple):
    """A node with its incoming ``edge``, whose subtree covers sets ``low:high`` in trie order."""

    edge: np.ndarray
    low: int
    high: int
    smallest: int
    largest: int
    height: int
    children: list[int]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


class PrefixTree:
    """A path-compressed trie of one or more sets. ``order`` holds their indices in leaf order."""

    def __init__(self, sets: SetBatch, threshold: Fraction) -> None:
        self._threshold = threshold
        self._alphabet, codes = np.unique(sets.elements, return_inverse=True)
        paths = np.split(codes, sets.offsets[1:-1])
        sort_keys = [path.astype(">u4").tobytes() for path in paths]
        self.order = np.array(sorted(range(len(paths)), key=sort_keys.__getitem__))
        self._nodes = self._grow(
            [paths[i] for i in self.order], sets.sizes[self.order].tolist()
        )

    @staticmethod
    def _grow(paths: list[np.ndarray], sizes: list[int]) -> list[_Node]:
        prefix_lengths = [
            _common_prefix_length(left, right) for left, right in pairwise(paths)
        ]
        nodes: list[_Node] = []
        stack = [(0, len(paths), 0, [])]
        while stack:
            low, high, depth, siblings = stack.pop()
            end = min(
                depth + _EDGE_LENGTH, len(paths[low]), *prefix_lengths[low : high - 1]
            )
            height = max(map(len, paths[low:high])) - end
            set_sizes = sizes[low:high]
            node = _Node(
                paths[low][depth:end],
                low,
                high,
                min(set_sizes),
                max(set_sizes),
                height,
                [],
            )
            siblings.append(len(nodes))
            nodes.append(node)
            if height or node.smallest < node.largest:
                splits = [
                    i for i in range(low + 1, high) if prefix_lengths[i - 1] == end
                ]
                stack += [
                    (*span, end, node.children)
                    for span in pairwise([low, *splits, high])
                ]
        return nodes

    def matches(self, probes: SetBatch) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield probe indices with a range of ``order`` whose sets all match each of those probes."""
        step = min(_BLOCK_PROBES, 1 + _BLOCK_CELLS // (1 + len(self._alphabet)))
        candidates = self._hopeful(probes)
        for block in (
            candidates[start : start + step]
            for start in range(0, len(candidates), step)
        ):
            for matched, low, high in self._traverse(probes.take(block)):
                yield block[matched], low, high

    def _hopeful(self, probes: SetBatch) -> np.ndarray:
        """Apply the prefix filter: return indices of probes with a prefix element in this trie."""
        numerator, denominator = self._threshold.as_integer_ratio()
        lengths = np.maximum(
            0, np.diff(probes.offsets) + -probes.sizes * numerator // denominator + 1
        )
        prefixes = probes.elements[concatenated_ranges(probes.offsets[:-1], lengths)]
        in_trie = (
            self._alphabet[np.searchsorted(self._alphabet[:-1], prefixes)] == prefixes
        )
        return np.unique(np.repeat(np.arange(len(lengths)), lengths)[in_trie])

    def _is_enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= numerator * size_sum

    def _traverse(self, probes: SetBatch) -> Iterator[tuple[np.ndarray, int, int]]:
        n_probes = len(probes.sizes)
        n_codes = len(self._alphabet)
        codes = np.searchsorted(self._alphabet[:-1], probes.elements)
        in_trie = self._alphabet[codes] == probes.elements
        codes = codes[in_trie]
        probe_idx = np.repeat(np.arange(n_probes), np.diff(probes.offsets))[in_trie]
        membership = np.zeros((n_codes, n_probes), np.uint8)
        membership[codes, probe_idx] = 1
        keys = probe_idx * n_codes + codes
        ends = np.cumsum(np.bincount(probe_idx, minlength=n_probes))

        stack = [(0, np.arange(n_probes), np.zeros(n_probes, np.int64))]
        while stack:
            node_idx, active, overlap = stack.pop()
            node, sizes = self._nodes[node_idx], probes.sizes[active]
            overlap = (
                overlap + membership[node.edge].sum(axis=0, dtype=np.uint8)[active]
            )
            matches_all = self._is_enough(overlap, sizes + node.largest)
            if matches_all.any():
                yield active[matches_all], node.low, node.high
            if node.children:
                last_code = node.edge.max(initial=-1)
                suffix_starts = np.searchsorted(
                    keys, active * n_codes + last_code, "right"
                )
                max_overlap = overlap + np.minimum(
                    ends[active] - suffix_starts, node.height
                )
                undecided = ~matches_all & self._is_enough(
                    max_overlap, sizes + node.smallest
                )
                if undecided.any():
                    state = active[undecided], overlap[undecided]
                    stack += [(child, *state) for child in node.children]

    def connect(self, probes: SetBatch, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Aggregate all matches without enumerating the matching pairs.

        Returns three arrays: one matching stored set per probe (or -1), the sum of ``weights`` over
        each probe's matches, and each stored set's root, the lowest index in the connected component
        formed through these probes.
        """
        n_sets = len(self.order)
        match_idx = np.full(len(probes.sizes), -1)
        totals = np.zeros(len(probes.sizes), np.int64)
        # The extra row absorbs writes at index -1 from probes that have no match yet.
        adjacency = np.zeros((n_sets + 1, n_sets), bool)
        for matched, low, high in self.matches(probes):
            set_idx = self.order[low:high]
            adjacency[set_idx, set_idx[0]] = adjacency[
                match_idx[matched], set_idx[0]
            ] = True
            match_idx[matched] = set_idx[0]
            totals[matched] += weights[set_idx].sum()
        return (
            match_idx,
            totals,
            find_component_roots(n_sets, *np.nonzero(adjacency[:-1])),
        )

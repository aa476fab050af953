"""Mergeable Misra-Gries summaries of integer keys (Agarwal et al., 2012).

When a summary exceeds its capacity, all counts are decremented by the same amount. Each unit of
``error`` therefore removes more than ``capacity`` from the total count. If the capacity exceeds
the total count divided by a threshold, the error stays below that threshold and every key whose
count reaches it is retained.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from twinsift.llm.blocks import run_starts

# Buffer small summaries until they total this many keys to amortise the sort in each merge.
_MIN_MERGE_KEYS = 1 << 16


class Summary(NamedTuple):
    """Distinct ``keys`` with ``counts`` underestimated by up to ``error``; absent keys count 0."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def candidates(self, threshold: int) -> np.ndarray:
        """Return the tracked keys whose true count may be at least ``threshold``."""
        return self.keys[self.counts + self.error >= threshold]


def merge(summaries: Sequence[Summary], capacity: int) -> Summary:
    """Merge summaries into a single summary with at most ``capacity`` keys."""
    keys = np.concatenate([summary.keys for summary in summaries])
    counts = np.concatenate([summary.counts for summary in summaries], dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    group_starts = run_starts(keys[order])
    keys = keys[order[group_starts]]
    counts = np.add.reduceat(counts[order], group_starts)
    cutoff = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(keys) > capacity
        else 0
    )
    mask = counts > cutoff
    return Summary(
        keys[mask], counts[mask] - cutoff, cutoff + sum(s.error for s in summaries)
    )


def merge_stream(summaries: Iterable[Summary], capacity: int) -> Summary:
    """Merge a non-empty stream of summaries, buffering at most about ``2 * capacity`` keys."""
    buffer, free_slots = [], _MIN_MERGE_KEYS
    for summary in summaries:
        buffer.append(summary)
        free_slots -= len(summary.keys)
        if free_slots <= 0:
            buffer = [merge(buffer, capacity)]
            free_slots = max(
                _MIN_MERGE_KEYS, capacity if buffer[0].error else len(buffer[0].keys)
            )
    return merge(buffer, capacity)

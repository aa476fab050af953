"""Multi-string Burrows-Wheeler transforms (BWTs), merged by refining their interleave.

The interleave records the source shard of each suffix in merged order (Holt and McMillan, 2014).
After pass h it is correct except within blocks of suffixes that share h leading symbols, so the
pass in which a boundary appears gives the longest common prefix (LCP) length there (Egidi and
Manzini, 2017). Only a new boundary can induce another in the next pass (Beller et al., 2013). Each
is therefore processed once regardless of LCP length, and suffixes are never compared across shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from twinsift.llm.blocks import concatenated_ranges, lengths_to_offsets, run_starts

# String terminator. It sorts first and never matches any symbol, including other terminators.
END = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    depth = 63 // bits
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(n, np.int64)
    for shift in range(depth):
        keys = keys << bits | padded[shift : shift + n]
    order, ranks = np.arange(n), np.empty(n, np.int64)
    slots, suffixes = np.arange(n), np.arange(n)
    while len(slots):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[slots], ranks[suffixes] = suffixes, np.maximum.accumulate(
            slots * is_boundary[:-1]
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        next_starts = suffixes + depth
        next_ranks = np.where(
            next_starts < n, ranks.take(next_starts, mode="clip"), n - 1 - next_starts
        )
        keys = (ranks[suffixes] << 32) + next_ranks
        depth = 2 * depth
    return order


class ShardBwt:
    """The suffix array (``suffixes``) and BWT (``preceding``) of one shard."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.suffixes = suffix_array(symbols)
        self.preceding = symbols[self.suffixes - 1]
        self.counts = np.bincount(symbols, minlength=n_symbols)
        # Rank index: one bit vector per symbol, with a cumulative count before each 64-bit word.
        self._n_words = len(symbols) // 64 + 1
        rows = np.arange(len(symbols))
        self._bits = np.zeros(n_symbols * self._n_words, np.int64)
        np.add.at(
            self._bits,
            self._words(self.preceding.astype(np.int64), rows),
            1 << (rows & 63),
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._bits.view(np.uint64)))

    def _words(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return symbols * self._n_words + (rows >> 6)

    def prepend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Map each insertion point in ``rows`` to its position after prepending a symbol.

        This is the LF mapping used in backward search.
        """
        word_indices = self._words(symbols, rows)
        lower_bits = self._bits[word_indices] & ~(-1 << (rows & 63))
        return self._before[word_indices] + np.bitwise_count(lower_bits.view(np.uint64))


class MergedBwt(NamedTuple):
    """The source shard of each merged suffix (``interleave``) and the LCP array (``common``)."""

    interleave: np.ndarray
    common: np.ndarray


def _initial_blocks(shards: Sequence[ShardBwt]) -> np.ndarray:
    """Count suffixes per shard and first-symbol block. Each terminator gets its own block."""
    counts = np.array([shard.counts for shard in shards])
    terminator_blocks = np.repeat(
        np.eye(len(shards), dtype=np.int64), counts[:, END], axis=1
    )
    sizes = np.hstack([terminator_blocks, counts[:, END + 1 :]])
    return sizes[:, sizes.any(axis=0)]


def merge(shards: Sequence[ShardBwt], depth: int) -> MergedBwt:
    """Order all suffixes by their first ``depth`` symbols, breaking ties by shard order.

    Each column of ``low`` and ``high`` describes a block, with one row range per shard.
    """
    n_shards = len(shards)
    n_symbols = len(shards[0].counts)
    *shard_starts, n = lengths_to_offsets([len(shard.suffixes) for shard in shards])
    # For blocks larger than the alphabet, try every symbol instead of scanning the rows.
    preceding = np.concatenate(
        [*(shard.preceding for shard in shards), np.arange(n_symbols)]
    )

    def find_left_extensions(
        low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.minimum(high - low, n_symbols)
        starts = np.where(lengths.T == n_symbols, n, low.T + shard_starts)
        symbols = preceding[concatenated_ranges(starts.ravel(), lengths.T.ravel())]
        blocks = np.repeat(np.arange(low.shape[1]), lengths.sum(axis=0))
        candidates = run_starts(blocks * n_symbols + symbols)
        candidates = candidates[symbols[candidates] != END]
        return blocks[candidates], symbols[candidates]

    def lf_map(symbols: np.ndarray, rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        return np.array(
            [
                shard.prepend(symbols, shard_rows[blocks])
                for shard, shard_rows in zip(shards, rows)
            ]
        )

    lcp = np.full(n + 1, depth, np.int32)
    block_by_boundary = np.empty(n + 1, np.int32)
    rows_before = np.zeros((n + 1, n_shards), np.int32)
    sizes = _initial_blocks(shards)
    high = sizes.cumsum(axis=1)
    low, boundaries = high - sizes, high.sum(axis=0)
    lcp[0], lcp[boundaries], rows_before[boundaries] = 0, 0, high.T
    for length in range(1, depth):
        blocks, symbols = find_left_extensions(low, high)
        low, high = lf_map(symbols, low, blocks), lf_map(symbols, high, blocks)
        boundaries = high.sum(axis=0)
        new_blocks = np.flatnonzero(
            (lcp[boundaries] == depth) & (low.sum(axis=0) < boundaries)
        )
        block_by_boundary[boundaries[new_blocks]] = new_blocks
        new_blocks = new_blocks[block_by_boundary[boundaries[new_blocks]] == new_blocks]
        if not len(new_blocks):
            break
        low, high, boundaries = (
            low.take(new_blocks, axis=1),
            high.take(new_blocks, axis=1),
            boundaries[new_blocks],
        )
        lcp[boundaries], rows_before[boundaries] = length, high.T
    sizes = np.diff(rows_before[lcp < depth], axis=0)
    shard_ids = np.tile(np.arange(n_shards, dtype=np.int16), len(sizes))
    return MergedBwt(np.repeat(shard_ids, sizes.ravel()), lcp[:-1])


def interval_weights(
    data: np.ndarray,
    offsets: np.ndarray,
    weights: np.ndarray,
    length: int,
    n_shards: int,
) -> np.ndarray:
    """For each byte position, sum ``weights`` over positions with the same next ``length`` bytes.

    Matching positions form one interval of the merged suffix order. A position with fewer than
    ``length`` bytes left in its string matches only itself.
    """
    codes = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.int16)
    symbols = np.insert(codes[data], offsets[1:], END)
    starts = offsets + np.arange(len(offsets))
    shard_offsets = np.unique(
        starts[np.searchsorted(starts, np.linspace(0, len(symbols), n_shards + 1))]
    )
    shards = [
        ShardBwt(symbols[low:high], int(codes[-1]) + 1)
        for low, high in pairwise(shard_offsets)
    ]
    merged = merge(shards, length)
    positions = np.empty(len(symbols), np.int64)
    for shard_id, shard in enumerate(shards):
        positions[merged.interleave == shard_id] = (
            shard_offsets[shard_id] + shard.suffixes
        )
    interval_starts = np.flatnonzero(merged.common < length)
    totals = np.insert(weights, offsets[1:], 0)
    interval_totals = np.add.reduceat(totals[positions], interval_starts)
    totals[positions] = np.repeat(
        interval_totals, np.diff(interval_starts, append=len(symbols))
    )
    return totals[symbols != END]

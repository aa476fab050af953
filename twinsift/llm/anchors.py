"""Split byte strings so that identical windows fall in segments with the same anchor.

A window's anchor is the minimum hash of its substrings of a fixed, shorter length (a minimiser:
Roberts et al., 2004). It depends only on the window's bytes, and adjacent windows usually share it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from twinsift.llm.blocks import concatenated_ranges, run_starts
from twinsift.llm.words import mix_hashes

# The number of windows hashed at a time, which bounds hash memory regardless of string length.
_SLICE_WINDOWS = 1 << 16


class WindowSegments(NamedTuple):
    """Segments of ``n_windows`` windows at ``starts``, with source string indices in ``owners``."""

    owners: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


def _rolling_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen a rolling aggregate from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:])
        width = width + shift
    return values


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    windows = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    hashes = mix_hashes(windows.astype(np.uint64))
    return _rolling_reduce(
        hashes, width, length, lambda left, right: mix_hashes(left) + right
    )


def _find_anchor_runs(
    data: np.ndarray, string_starts: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of windows that share an anchor within a string.

    A run can contain duplicate windows only if its anchor occurs at multiple positions. Such runs
    are split in two, so an anchor with a single segment is guaranteed to have no duplicate windows.
    """
    hashes = _substring_hashes(data, anchor_length)
    anchors = _rolling_reduce(hashes, 1, length - anchor_length + 1, np.minimum)
    repeat_starts = 1 + np.flatnonzero(hashes[: len(anchors) - 1] == anchors[1:])
    interior_starts = string_starts[
        (string_starts > 0) & (string_starts < len(anchors))
    ]
    starts = np.union1d(run_starts(anchors), interior_starts)
    repeat_starts = np.setdiff1d(repeat_starts, starts, assume_unique=True)
    starts = np.union1d(
        starts, repeat_starts[run_starts(np.searchsorted(starts, repeat_starts))]
    )
    return starts, anchors[starts].view(np.int64)


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> WindowSegments:
    """Assign each window of ``length`` bytes to exactly one segment of at most ``length`` windows.

    String ``i`` is ``data[offsets[i]:offsets[i + 1]]``. At least one must contain a full window.
    """
    starts, anchors = [], []
    for chunk_start in range(0, len(data) - length + 1, _SLICE_WINDOWS):
        chunk = data[chunk_start : chunk_start + _SLICE_WINDOWS + length - 1]
        anchor_runs = _find_anchor_runs(
            chunk, offsets - chunk_start, length, anchor_length
        )
        starts.append(chunk_start + anchor_runs[0])
        anchors.append(anchor_runs[1])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    boundaries = np.union1d(starts, offsets)
    string_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    ends = np.minimum(boundaries[1:], offsets[string_ids + 1] - length + 1)
    n_segments = np.maximum(0, -((boundaries[:-1] - ends) // length))
    run_ids = np.repeat(np.arange(len(ends)), n_segments)
    segment_starts = boundaries[run_ids] + length * concatenated_ranges(
        np.zeros_like(n_segments), n_segments
    )
    segment_anchors = anchors[np.searchsorted(starts, segment_starts, "right") - 1]
    return WindowSegments(
        string_ids[run_ids],
        segment_starts,
        np.minimum(length, ends[run_ids] - segment_starts),
        segment_anchors,
    )

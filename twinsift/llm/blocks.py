"""Split Arrow batches into size-limited blocks to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totalling under ``limit`` excluding its last item."""
    return pairwise(
        [*run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in blocks of about ``limit`` bytes, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    for start, end in bounded_ranges(pc.binary_length(texts).to_numpy(), limit):
        yield texts[start:end].cast(pa.string())
    # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    if texts.nbytes > BLOCK_BYTES:
        pa.default_memory_pool().release_unused()


def row_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split the ``text`` column with :func:`text_blocks` and yield ``(rows, texts)`` pairs."""
    for batch in batches:
        start = 0
        for texts in text_blocks(batch["text"], limit):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, limit: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel`` on each block to produce one value per text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(block) for texts in batches for block in text_blocks(texts, limit)
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF for every reference.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into offsets and values, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return lengths_to_offsets(lengths.to_numpy()), pc.list_flatten(lists).to_numpy()


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into offsets and bytes. It must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

"""MinHash signatures.

A signature is stored as a binary value with four little-endian bytes per position. This is half the
size of an array of bigints, is fast to sort and group, and lets a band be read as a substring.

The permutations rely on 64-bit multiplication overflow, which Spark rejects in ANSI mode, so this
step runs in NumPy on Arrow batches of hashes. It requires no shuffle, and the query plan size is
independent of the signature length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Coefficients = tuple[tuple[int, int], ...]
Reduction = Callable[[np.ndarray], np.ndarray]

# The modulus of the permutations, and the largest signature value.
MERSENNE_PRIME = 2**61 - 1
MAX_VALUE = 2**32 - 1

VALUE_BYTES = 4
_VALUE_TYPE = np.dtype("<u4")

# Hashes are permuted in chunks of roughly this size so that they fit in the CPU cache.
_HASHES_PER_CHUNK = 32_768


def signed_remainder(wrapped: np.ndarray) -> np.ndarray:
    """Reduce the wrapped product modulo the Mersenne prime, preserving its sign."""
    return np.fmod(wrapped, MERSENNE_PRIME)


def unsigned_remainder(wrapped: np.ndarray) -> np.ndarray:
    """Reduce the unsigned product modulo the Mersenne prime and keep the low 32 bits."""
    return (wrapped.view(np.uint64) % np.uint64(MERSENNE_PRIME)).astype(np.uint32)


def no_remainder(wrapped: np.ndarray) -> np.ndarray:
    """Return the wrapped product unchanged."""
    return wrapped


def segment_minima(
    hashes: np.ndarray,
    lengths: np.ndarray,
    coefficients: Coefficients,
    reduction: Reduction,
) -> np.ndarray:
    """Compute the minimum ``reduction(h * a + b)`` per permutation and segment of ``hashes``.

    Segments are consecutive. Empty segments get ``MAX_VALUE`` at every position.
    """
    values = np.full((len(lengths), len(coefficients)), MAX_VALUE, np.int64)
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    nonempty = np.flatnonzero(lengths)
    if len(nonempty):
        for rows in np.split(
            nonempty, np.flatnonzero(np.diff(starts[nonempty] // _HASHES_PER_CHUNK)) + 1
        ):
            chunk = hashes[starts[rows[0]] : ends[rows[-1]]]
            offsets = starts[rows] - starts[rows[0]]
            minima = [
                np.minimum.reduceat(reduction(chunk * a + b), offsets)
                for a, b in coefficients
            ]
            values[rows] = np.transpose(minima)
    return values


def pack(values: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary signature, keeping the low 32 bits of each value."""
    rows = np.ascontiguousarray(values.astype(_VALUE_TYPE))
    row_type = pa.binary(rows.shape[1] * VALUE_BYTES)
    return pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)]).cast(
        pa.binary()
    )


def _to_list_array(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1])
    return pa.ListArray.from_arrays(offsets, (values & MAX_VALUE).ravel())


def unpack_signatures(signatures: pa.Array) -> np.ndarray:
    """Unpack one or more signatures of equal length into a matrix."""
    packed = b"".join(signatures.to_numpy(zero_copy_only=False))
    return np.frombuffer(packed, _VALUE_TYPE).reshape(len(signatures), -1)


def minhash(
    hashes: Column,
    coefficients: Coefficients,
    reduction: Reduction,
    packed: bool = True,
) -> Column:
    """Compute a struct of ``signature`` and ``is_short`` from an array of shingle hashes.

    A text is short when it has no shingles. All short texts have the same signature.
    """
    serialize, signature_type = (
        (pack, "binary") if packed else (_to_list_array, "array<bigint>")
    )

    @F.arrow_udf(f"signature {signature_type}, is_short boolean")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        values = segment_minima(
            batch.flatten().to_numpy(), lengths, coefficients, reduction
        )
        return pa.StructArray.from_arrays(
            [serialize(values), lengths == 0], ["signature", "is_short"]
        )

    return compute_signatures(hashes)


def signature_values(packed: Column) -> Column:
    """Unpack a signature or band into an array of unsigned integers."""

    @F.arrow_udf("array<bigint>")
    def unpack_batch(batch: pa.Array) -> pa.Array:
        rows = batch.fill_null(b"").to_numpy(zero_copy_only=False)
        offsets = np.cumsum([0, *map(len, rows)]) // VALUE_BYTES
        values = np.frombuffer(b"".join(rows), _VALUE_TYPE).astype(np.int64)
        return pa.ListArray.from_arrays(offsets, values, mask=batch.is_null())

    return unpack_batch(packed)


def signature_text(packed: Column) -> Column:
    """Format a signature or band as space-separated decimal values."""
    return F.array_join(signature_values(packed).cast("array<string>"), " ")


def slice_signature(
    signature: Column, start: Column | int, count: Column | int = 1
) -> Column:
    """Return the bytes of ``count`` signature positions, beginning at zero-based ``start``."""
    return F.substring(signature, start * VALUE_BYTES + 1, count * VALUE_BYTES)


def similarity(left: Column, right: Column, num_perm: int) -> Column:
    """Return the fraction of the first ``num_perm`` positions at which two signatures match.

    This estimates the Jaccard similarity of the two shingle sets.
    """

    @F.arrow_udf("double")
    def estimate_jaccard(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        valid = pc.and_(left_batch.is_valid(), right_batch.is_valid()).to_numpy(
            zero_copy_only=False
        )
        scores = np.zeros(len(valid))
        if valid.any():
            matches = unpack_signatures(left_batch.filter(valid)) == unpack_signatures(
                right_batch.filter(valid)
            )
            scores[valid] = matches[:, :num_perm].mean(axis=1)
        return pa.array(scores, mask=~valid)

    return estimate_jaccard(left, right)

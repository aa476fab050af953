"""Resolve vocabulary file paths and handle the two representations of a token id column.

Ids are either an ``array<int>`` or *packed*: a binary value of little-endian unsigned 32-bit
integers, which Spark moves and hashes as one value and ``numpy.frombuffer`` reads without a copy.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from twinsift.llm.blocks import list_array

PACKED_ID_DTYPE = np.dtype("<u4")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def ids_type(packed: bool) -> str:
    """Return the Spark type of a token id column."""
    return "binary" if packed else "array<int>"


def ids_array(offsets: np.ndarray, ids: np.ndarray, packed: bool) -> pa.Array:
    """Build an Arrow array with one value per slice of ``ids``, as delimited by ``offsets``."""
    if not packed:
        return list_array(offsets, ids.astype(np.int32))
    byte_offsets = pa.array(offsets * PACKED_ID_DTYPE.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(ids, PACKED_ID_DTYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data_buffer]
    )


def ids_to_numpy(value: pa.Scalar) -> np.ndarray:
    """Convert packed or array ids to NumPy, skipping null elements. Null gives an empty array."""
    if not value.is_valid:
        return np.empty(0, PACKED_ID_DTYPE)
    if isinstance(value, pa.BinaryScalar):
        return np.frombuffer(value.as_buffer(), PACKED_ID_DTYPE)
    return value.values.drop_null().to_numpy()

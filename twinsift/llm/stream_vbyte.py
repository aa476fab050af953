"""Byte-aligned variable-length integer encoding with separate control bytes.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018). A value uses 1 to 4 little-endian data bytes.
Each control byte stores ``length - 1`` for four values, with the first in its lowest two bits.
"""

from __future__ import annotations

import numpy as np

# The smallest values that need 2, 3 and 4 bytes.
_THRESHOLDS = (1 << 8, 1 << 16, 1 << 24)

# Lookup tables by control byte: the four value lengths, and which of their 16 bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def count_control_bytes(n_values: int) -> int:
    """Return the number of control bytes needed for ``n_values`` values."""
    return (n_values + 3) // 4


def _stored_byte_mask(control: np.ndarray, n_values: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * n_values]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * count_control_bytes(len(values)), np.uint8)
    for threshold in _THRESHOLDS:
        codes[: len(values)] += values >= threshold
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8)[_stored_byte_mask(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode unsigned 32-bit values using one table lookup per control byte."""
    byte_mask = _stored_byte_mask(control, n_values)
    if len(control) != count_control_bytes(n_values) or np.count_nonzero(
        byte_mask
    ) != len(data):
        raise ValueError("the control bytes do not match the data bytes")
    values = np.zeros(n_values, "<u4")
    values.view(np.uint8)[byte_mask] = data
    return values

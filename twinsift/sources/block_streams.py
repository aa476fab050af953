"""Streaming decompression of Hadoop's LZ4 and Snappy block format, one chunk at a time.

A file is a sequence of blocks. Each block starts with its uncompressed length, followed by chunks
that together decompress to that length. Each chunk is prefixed with its compressed length. All
lengths are big-endian 32-bit integers.
"""

from __future__ import annotations

import io
from bisect import bisect_left

import pyarrow as pa

_LENGTH_BYTES = 4


def _decompress_chunk(codec: pa.Codec, chunk: bytes, max_bytes: int) -> bytes:
    """Decompress a chunk whose uncompressed size is at most ``max_bytes``.

    The exact size is not stored, so search for the smallest output buffer that fits.
    """

    def can_decompress(size: int) -> bool:
        try:
            codec.decompress(chunk, size)
        except (OSError, pa.ArrowInvalid):
            return False
        return True

    is_last_chunk = not can_decompress(max_bytes - 1)
    size = (
        max_bytes
        if is_last_chunk
        else bisect_left(range(max_bytes), True, key=can_decompress)
    )
    return codec.decompress(chunk, size, asbytes=True)


class BlockStream(io.RawIOBase):
    """A readable stream that decompresses ``packed``.

    Closing this stream also closes ``packed``. Reading a truncated block raises ``OSError``.
    """

    def __init__(self, packed: pa.NativeFile, codec: str) -> None:
        self._packed = packed
        self._codec = pa.Codec(codec)
        self._chunk, self._left_in_block = io.BytesIO(), 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (n_bytes := self._chunk.readinto(buffer)) and len(buffer):
            if self._left_in_block:
                chunk = self._take(int.from_bytes(self._take(_LENGTH_BYTES), "big"))
                decompressed = _decompress_chunk(
                    self._codec, chunk, self._left_in_block
                )
                self._chunk = io.BytesIO(decompressed)
                self._left_in_block -= len(decompressed)
            elif first_byte := self._packed.read(1):
                self._left_in_block = int.from_bytes(
                    first_byte + self._take(_LENGTH_BYTES - 1), "big"
                )
            else:
                break
        return n_bytes

    def close(self) -> None:
        self._packed.close()
        super().close()

    def _take(self, n_bytes: int) -> bytes:
        data = self._packed.read(n_bytes)
        if len(data) < n_bytes:
            raise OSError("the packed file ends inside a block")
        return data

"""Compact binary array serialization, for shuffles where one row per value is too expensive."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

# Per-array header: element count, bytes stored per value, and compressed size.
_HEADER_FORMAT = "<IBI"


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 64-bit integer arrays, compressing by byte plane so small values take few bits."""
    parts = []
    for values in arrays:
        byte_width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        planes = values.view(np.uint8).reshape(-1, 8).T[:byte_width]
        frames = b"".join(
            pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
        )
        parts += [
            struct.pack(_HEADER_FORMAT, len(values), byte_width, len(frames)),
            frames,
        ]
    return b"".join(parts)


def unpack_arrays(packed: pa.Buffer) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays`` into signed 64-bit integer arrays."""
    arrays, offset = [], 0
    while offset < len(packed):
        length, byte_width, compressed_size = struct.unpack_from(
            _HEADER_FORMAT, packed, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT) + compressed_size
        values = np.zeros((length, 8), np.uint8)
        if byte_width:
            planes = pa.decompress(
                packed[offset - compressed_size : offset], length * byte_width, "zstd"
            )
            values[:, :byte_width] = (
                np.frombuffer(planes, np.uint8).reshape(byte_width, length).T
            )
        arrays.append(values.reshape(-1).view(np.int64))
    return arrays

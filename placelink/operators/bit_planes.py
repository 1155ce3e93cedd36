"""Bit-sliced arithmetic (Rinfret, O'Neil and O'Neil 2001).

Values are stored as bit planes, where one machine word holds the same bit of 64 values.
"""

from __future__ import annotations

from functools import reduce

import numpy as np


def pack_nonzero_mask(values: np.ndarray) -> np.ndarray:
    """Pack each row into a bit plane with one bit set for each nonzero value."""
    planes = np.zeros((len(values), -(-values.shape[1] // 64) * 8), np.uint8)
    planes[:, : -(-values.shape[1] // 8)] = np.packbits(
        values, axis=1, bitorder="little"
    )
    return planes.view("<u8")


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Split unsigned integers into one plane per bit, least significant first."""
    value_bytes = values.view(np.uint8).reshape(len(values), -1).T.copy()
    masks = (1 << np.arange(8, dtype=np.uint8))[:, None]
    return pack_nonzero_mask((value_bytes[:, None] & masks).reshape(-1, len(values)))


def sum_reaches_top_bit(terms: list[list[np.ndarray]]) -> np.ndarray:
    """Return a bitmask of where the weighted sum of all planes is at least the highest weight.

    Each plane in ``terms[n]`` has weight ``2**n``.
    """
    carries: list[np.ndarray] = []
    for planes in terms[:-1]:
        planes, carries = [*planes, *carries], []
        while len(planes) > 2:
            a, b, c = planes.pop(), planes.pop(), planes.pop()
            half_sum = a ^ b
            carries.append(a & b | half_sum & c)
            if planes:
                planes.append(half_sum ^ c)
        if len(planes) == 2:
            carries.append(planes[0] & planes[1])
    return reduce(np.bitwise_or, [*terms[-1], *carries])


def find_set_bits(planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit position of each set bit, in ascending order."""
    nonzero_idx = np.flatnonzero(planes != 0)
    row_idx, word_idx = np.divmod(nonzero_idx, planes.shape[1])
    word_bytes = planes.ravel()[nonzero_idx].view(np.uint8)
    bit_idx = np.flatnonzero(np.unpackbits(word_bytes, bitorder="little").view(bool))
    return row_idx[bit_idx >> 6], word_idx[bit_idx >> 6] << 6 | bit_idx & 63

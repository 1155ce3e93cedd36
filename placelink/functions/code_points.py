"""Convert Arrow strings to code point matrices for vectorized pairwise comparison in NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_CELLS_PER_BLOCK = 1 << 17


class PairBlock(NamedTuple):
    """String pairs of similar length, as matrices with a column per pair and a row per position.

    ``rows`` holds the input indices of the pairs. Cells past the end of a string are undefined.
    """

    rows: np.ndarray
    short: np.ndarray
    long: np.ndarray
    short_length: np.ndarray
    long_length: np.ndarray


class CodePointBatch:
    """A batch of strings stored as one contiguous code point array. Nulls are treated as empty."""

    def __init__(self, *arrays: pa.Array):
        combined = pa.concat_arrays(
            [arr.cast(pa.large_string()) for arr in arrays]
        ).fill_null("")
        _, offsets, data = combined.buffers()
        n_bytes = int(np.frombuffer(offsets, np.int64)[len(combined)])
        self.lengths = pc.utf8_length(combined).to_numpy()
        self.starts = self.lengths.cumsum() - self.lengths
        self._is_ascii = pc.binary_length(combined).to_numpy() == self.lengths
        padding = "\0" * int(self.lengths.max(initial=0) + 1)
        padded = (str(data[:n_bytes], "utf-8") if n_bytes else "") + padding
        self._wide = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        self._narrow = self._wide.astype(np.uint8)
        self.codes = self._wide[: -len(padding)]

    def at(self, position: int) -> np.ndarray:
        """Return each string's code point at ``position``, or -1 if the string is too short."""
        codes = self._wide.take(self.starts + position, mode="clip").astype(np.int64)
        return np.where(position < self.lengths, codes, -1)

    def pair_blocks(self, left: np.ndarray, right: np.ndarray) -> Iterator[PairBlock]:
        """Bucket the string pairs ``(left[i], right[i])`` by length and character width.

        Bucketing keeps one long or non-ASCII name from inflating the matrices of all other pairs.
        The shorter string of each pair comes first, which assumes a symmetric measure.
        """
        swap = self.lengths[left] > self.lengths[right]
        short = np.where(swap, right, left)
        long = np.where(swap, left, right)
        size_class = np.ceil(2 * np.log2(np.maximum(self.lengths, 11))).astype(np.uint8)
        buckets = 2 * size_class[long] + (self._is_ascii[short] & self._is_ascii[long])
        for bucket in np.flatnonzero(np.bincount(buckets)):
            bucket_rows = np.flatnonzero(buckets == bucket)
            codes = self._narrow if bucket % 2 else self._wide
            block_size = max(1, int(_CELLS_PER_BLOCK / 2 ** (bucket // 2 / 2)))
            for start in range(0, len(bucket_rows), block_size):
                rows = bucket_rows[start : start + block_size]
                sides = short[rows], long[rows]
                lengths = [self.lengths[side] for side in sides]
                matrices = [
                    sliding_window_view(codes, length.max())[self.starts[side]].T.copy()
                    for side, length in zip(sides, lengths)
                ]
                yield PairBlock(rows, *matrices, *lengths)


def concat_text_columns(
    left: pa.Array, right: pa.Array
) -> tuple[CodePointBatch, np.ndarray, np.ndarray]:
    """Return both string columns as one ``CodePointBatch``, with the indices of each side."""
    indices = np.arange(len(left))
    return CodePointBatch(left, right), indices, indices + len(left)


def either_null(left: pa.Array, right: pa.Array) -> np.ndarray:
    return pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)

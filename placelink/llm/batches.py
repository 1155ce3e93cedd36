"""Helpers for splitting a task's Arrow batches into bounded slices, and for ragged NumPy arrays.

A ragged array is a flat array of values with row offsets in ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take tens of bytes per byte of text; at this size they stay in the CPU cache.
SLICE_BYTES = 1 << 20

_BYTES_PER_ROW = 128


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def remaining_in_row(bounds: np.ndarray) -> np.ndarray:
    """For each value in a ragged array, count the values left in its row, including itself."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def distinct_per_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each row's sorted distinct values, their bounds and their counts."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    run_starts = np.flatnonzero(is_first)
    return (
        values[run_starts[:-1]],
        np.searchsorted(run_starts, bounds),
        np.diff(run_starts),
    )


def to_ragged_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to a ragged array of bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one binary value per row."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices of consecutive rows whose total size exceeds ``limit`` by at most one row."""
    bucket_ids = sizes_to_bounds(sizes)[:-1] // limit
    bounds = [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))


def split_by_text_size(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return split_by_size(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, limit)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``limit`` bytes of ``text`` each. Texts are never split."""
    for batch in batches:
        for row_slice in split_by_text_size(batch["text"], limit):
            yield batch[row_slice]
        _release_unused_memory()


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the bounds of consecutive rows with equal values in the integer columns ``keys``."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(group_bounds(batch, keys)[-2])
        if (
            last_group_start
            or pending
            and any(pending[0][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
        _release_unused_memory()


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by ``keys``."""
    for batch in rebatch_by_group(batches, keys):
        for start, end in pairwise(group_bounds(batch, keys).tolist()):
            yield batch[start:end]


def _release_unused_memory() -> None:
    """Return unused memory to the OS.

    Python workers outlive their tasks, and each allocator would otherwise retain its peak usage.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)

"""Requests and responses exchanged between document chunks and language model shards.

There are three kinds of shards. The first stores *pairs* of a context and a word in the shard's
class, the second *steps* (transitions) from a range of regular contexts to a class, and the third
steps from hot contexts. A shard's address has its kind in the high bits and its index within that
kind in the low bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from placelink.llm.batches import sizes_to_bounds
from placelink.llm.messages import pack_arrays, unpack_arrays
from placelink.llm.pitman_yor import PitmanYor
from placelink.llm.word_classes import Tokens, WordClasses

SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, score double, new_words long"
)

# Surprisals are sent as integer multiples of this unit, which also makes sums order-independent.
_LOG_UNIT = 2.0**-18

# A hot context has at most one count per class, so several contexts fit in one shard.
_CONTEXTS_PER_HOT_PART = 16

_PAIRS, _STEPS, _HOT_STEPS = range(3)
_PARTS_PER_KIND = 1 << 32

_EMPTY_ARRAY = np.empty(0, np.int64)


class CountRequest(NamedTuple):
    """Sorted distinct keys of one kind, with their counts in the training texts.

    A key is a flat index into a matrix with sorted ``rows`` and ``columns``. These are words and
    contexts for pairs, and contexts and classes for steps. Words and contexts are identified by
    their full hashes, except that steps from a hot context use the context's index.
    """

    kind: int
    keys: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def unpack(cls, kind: int, payload: pa.Buffer) -> CountRequest:
        counts, *deltas = unpack_arrays(payload)
        keys, rows, columns = map(np.cumsum, deltas)
        return cls(kind, keys, counts, rows.view(np.uint64), columns.view(np.uint64))

    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column index of each key."""
        row = self.keys // max(len(self.columns), 1)
        return row, self.keys - row * len(self.columns)

    def split(self, classes: WordClasses, span: int) -> Iterator[tuple[int, bytes]]:
        """Yield the first address and packed subrequest for each affected range of ``span`` shards."""
        row, column = self.cells()
        for range_id, key_slice in _iter_value_slices(
            (self._parts(classes) // span)[row]
        ):
            (first, last), (used_columns, inverse) = row[key_slice][
                [0, -1]
            ], _unique_with_inverse(column[key_slice])
            keys = (row[key_slice] - first) * len(used_columns) + inverse
            sorted_arrays = (
                keys,
                self.rows[first : last + 1],
                self.columns[used_columns],
            )
            deltas = (
                np.diff(values.view(np.int64), prepend=0) for values in sorted_arrays
            )
            yield self.kind * _PARTS_PER_KIND + range_id * span, pack_arrays(
                self.counts[key_slice], *deltas
            )

    def _parts(self, classes: WordClasses) -> np.ndarray:
        if self.kind == _HOT_STEPS:
            return self.rows.view(np.int64) // _CONTEXTS_PER_HOT_PART
        return classes.class_of(self.rows)


class CountResponse(NamedTuple):
    """A value for each key in a request, and the training count of each of its words.

    ``new_words`` holds counts of distinct training words. Each count is sent to only one chunk, so
    their sum over the corpus is the vocabulary size.
    """

    values: np.ndarray
    word_counts: np.ndarray = _EMPTY_ARRAY
    new_words: np.ndarray = _EMPTY_ARRAY

    @classmethod
    def joined(cls, payloads: Iterable[pa.Buffer]) -> CountResponse:
        """Concatenate the packed responses to a split request, given in address order."""
        responses = [
            (np.cumsum(deltas)[values] if len(deltas) else values, *rest)
            for deltas, values, *rest in map(unpack_arrays, payloads)
        ]
        return cls(*map(np.concatenate, zip(*responses)))

    def pack(self) -> bytes:
        """Serialize, using dictionary encoding if it is smaller, as rare words often share values."""
        distinct, inverse = np.unique(self.values, return_inverse=True)
        encodings = (_EMPTY_ARRAY, self.values), (np.diff(distinct, prepend=0), inverse)
        packed_values = min((pack_arrays(*encoding) for encoding in encodings), key=len)
        return packed_values + pack_arrays(self.word_counts, self.new_words)


class MergedRequests:
    """All requests sent to one address, merged into the single request ``question``."""

    def __init__(self, address: int, payloads: Sequence[pa.Buffer]):
        kind, self._number = divmod(address, _PARTS_PER_KIND)
        requests = [CountRequest.unpack(kind, payload) for payload in payloads]
        _, _, counts, rows, columns = zip(*requests)
        (rows, row_maps), (columns, column_maps) = _merge_unique(rows), _merge_unique(
            columns
        )
        self._words = row_maps if kind == _PAIRS else [_EMPTY_ARRAY] * len(requests)
        cells = map(CountRequest.cells, requests)
        keys = [
            row_map[row] * len(columns) + column_map[column]
            for (row, column), row_map, column_map in zip(cells, row_maps, column_maps)
        ]
        distinct, inverse = _unique_with_inverse(np.concatenate(keys))
        self._places = _split_like(inverse, keys)
        totals = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
        self.question = CountRequest(kind, distinct, totals, rows, columns)

    def learn(self, classes: WordClasses, model: PitmanYor) -> CountResponse:
        """Fit the model shard at this address and return the surprisal of every pair or step.

        The requests from all chunks must already have been merged.
        """
        kind, _, counts, rows, columns = self.question
        row, column = self.question.cells()
        chain_id = kind * classes.n_shared + self._number

        def compute_surprisals(
            contexts: np.ndarray, outcomes: np.ndarray, n_outcomes: int
        ) -> np.ndarray:
            return -_to_log_units(
                model.predict(contexts, outcomes, counts, n_outcomes, chain_id)
            )

        if kind != _PAIRS:
            return CountResponse(
                compute_surprisals(row, columns.view(np.int64)[column], len(classes))
            )
        word_counts = np.bincount(row, counts, len(rows)).astype(np.int64)
        n_known = np.count_nonzero(word_counts)
        values = compute_surprisals(column, row, n_known + 1)
        return CountResponse(values, word_counts, np.array([n_known]))

    def replies(self, response: CountResponse) -> list[bytes]:
        """Split the response to the merged request into one packed response per sender."""
        new_words = [
            response.new_words.sum(keepdims=True),
            *[_EMPTY_ARRAY] * (len(self._places) - 1),
        ]
        return [
            CountResponse(
                response.values[key_indices], response.word_counts[word_indices], n_new
            ).pack()
            for key_indices, word_indices, n_new in zip(
                self._places, self._words, new_words
            )
        ]


class TokenChunk:
    """The tokens of a chunk of documents, reduced to distinct keys in model shard order."""

    def __init__(
        self, tokens: Tokens, classes: WordClasses, class_ids: np.ndarray | None = None
    ):
        self._tokens, self._classes = tokens, classes
        self._class = (
            classes.class_of(tokens.hashes) if class_ids is None else class_ids
        )
        self._hot = self._class - classes.n_shared
        is_hot, codes = self._hot >= 0, self._tokens.codes
        prev_codes = np.roll(codes, 1)

        positions = np.flatnonzero(~is_hot[codes])
        row = sizes_to_bounds(~is_hot)
        self._pairs = _KeyIndex(
            positions, (row * len(is_hot))[codes[positions]] + prev_codes[positions]
        )
        positions = np.flatnonzero(~is_hot[prev_codes])
        self._steps = _KeyIndex(
            positions,
            (row * len(classes))[prev_codes[positions]] + self._class[codes[positions]],
        )
        positions = np.flatnonzero(is_hot[prev_codes])
        self._hot_steps = _KeyIndex(
            positions,
            self._hot[prev_codes[positions]] * len(classes)
            + self._class[codes[positions]],
        )

    @staticmethod
    def packed_for_scores(tokens: Tokens, classes: WordClasses) -> list[bytes]:
        """Pack only what scoring needs: the word classes, and tokens with hashes replaced by indices."""
        indexed = replace(tokens, hashes=np.arange(len(tokens.hashes), dtype=np.uint64))
        return [pack_arrays(classes.class_of(tokens.hashes)), indexed.pack()]

    def questions(self, span: int = 1) -> dict[int, bytes]:
        """Return the request for each affected range of ``span`` shards, keyed by its first address."""
        is_training = self._tokens.trains
        hashes = self._tokens.hashes
        regular_hashes = hashes[self._hot < 0]
        class_ids = np.arange(len(self._classes), dtype=np.uint64)
        requests = [
            CountRequest(kind, keys.distinct, keys.counts(is_training), rows, columns)
            for kind, keys, rows, columns in (
                (_PAIRS, self._pairs, regular_hashes, hashes),
                (_STEPS, self._steps, regular_hashes, class_ids),
                (_HOT_STEPS, self._hot_steps, class_ids, class_ids),
            )
        ]
        return dict(
            subrequest
            for request in requests
            for subrequest in request.split(self._classes, span)
        )

    def scores(self, responses: Iterable[pa.Buffer]) -> dict[str, np.ndarray]:
        """Compute the ``SCORE_SCHEMA`` columns from responses given in shard order."""
        values, regular_counts, new_words = CountResponse.joined(responses)
        key_indexes = [self._pairs, self._steps, self._hot_steps]
        pair_values, step_values, hot_step_values = _split_like(
            values, [keys.distinct for keys in key_indexes]
        )
        word_counts = np.empty_like(self._hot)
        is_hot = self._hot >= 0
        word_counts[is_hot] = self._classes.hot_training_counts[self._hot[is_hot]]
        word_counts[~is_hot] = regular_counts

        codes = self._tokens.codes
        bounds = self._tokens.bounds
        hot_steps = self._hot_steps
        surprisal = np.empty(len(codes), np.int64)
        surprisal[hot_steps.tokens] = hot_step_values[hot_steps.inverse]
        surprisal[self._steps.tokens] = step_values[self._steps.inverse]
        surprisal[self._pairs.tokens] += pair_values[self._pairs.inverse]
        return {
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat(np.sign(word_counts)[codes], bounds[:-1]),
            "log_counts": np.add.reduceat(
                np.log10(word_counts + 1)[codes], bounds[:-1]
            ),
            "score": -np.add.reduceat(surprisal, bounds[:-1]) * _LOG_UNIT,
            "new_words": np.pad([new_words.sum()], (0, len(bounds) - 2)),
        }


class _KeyIndex:
    """The ``distinct`` keys of a subset of a chunk's ``tokens``, and each token's index into them."""

    def __init__(self, tokens: np.ndarray, keys: np.ndarray):
        self.tokens = tokens
        self.distinct, self.inverse = _unique_with_inverse(keys)

    def counts(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.inverse[mask[self.tokens]], minlength=len(self.distinct)
        )


def _to_log_units(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) / _LOG_UNIT).astype(np.int64)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique`` with the inverse for non-negative keys.

    When a key and its index fit in one integer, this uses a plain sort, which is much faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    indexed = np.sort(keys << index_bits | np.arange(len(keys)))
    keys = indexed >> index_bits
    is_first = np.diff(keys, prepend=-1) != 0
    inverse = np.empty(len(keys), np.int32)
    inverse[indexed & (1 << index_bits) - 1] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], inverse


def _merge_unique(arrays: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct values across all arrays, and each array's indices into them."""
    distinct, inverse = np.unique(np.concatenate(arrays), return_inverse=True)
    return distinct, _split_like(inverse, arrays)


def _split_like(values: np.ndarray, arrays: Iterable[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, sizes_to_bounds([len(arr) for arr in arrays])[1:-1])


def _iter_value_slices(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value with the slice it occupies."""
    bounds = [
        *np.flatnonzero(np.diff(sorted_values, prepend=-1)).tolist(),
        len(sorted_values),
    ]
    return (
        (int(sorted_values[start]), slice(start, end))
        for start, end in pairwise(bounds)
    )

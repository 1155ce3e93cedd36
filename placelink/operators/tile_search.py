"""Executor-side part of the similarity join: find similar pairs within tiles.

A tile is a bounded set of left and right keys that share a signature. Its pairs are pruned in
three steps, each more expensive per pair than the last and none dropping a true match:

1. by length and by the number of bits each key skipped to produce this signature (positional
   filtering: Xiao et al. 2008), which prunes whole ranges of keys without comparing them;
2. by the number of common bits (bitmap filtering: Sandes et al. 2020);
3. by the exact common prefix, and by whether this is the first signature the two keys share. Each
   pair is therefore scored in only one tile, so no shuffle is needed to deduplicate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placelink.functions.code_points import CodePointBatch
from placelink.functions.jaro_winkler import MAX_PREFIX
from placelink.operators.bit_planes import (
    pack_nonzero_mask,
    to_bit_planes,
    sum_reaches_top_bit,
    find_set_bits,
)
from placelink.operators.signatures import (
    N_BITS,
    SignatureScheme,
    encode_key_bitmaps,
    expand_ranges,
)

_KEYS_PER_RUN = 50_000
_BYTES_PER_RUN = 2 << 20
_SMALL_TILE_PAIRS = 8192
_TESTS_PER_STEP = 1 << 16
_PAIRS_PER_BATCH = 1 << 18
_PAIRS_PER_SORT = 1 << 20
_ROWS_PER_BATCH = 10_000

# Minimum numbers of left keys and pairs at which converting the right keys to bit planes pays off.
_PLANES_FROM_KEYS = 24
_PLANES_FROM_PAIRS = 100_000
_WORDS_PER_STEP = 1 << 13

BLOCK_ORDER = ["tile", "is_left", "key"]

IndexPairs = tuple[np.ndarray, np.ndarray]


def search_tiles(
    batches: Iterable[pa.RecordBatch],
    scheme: SignatureScheme,
    carry: list[str],
    ordered: bool = False,
    best_of: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Find similar pairs in rows of ``tile``, ``signature``, ``is_left`` and ``key``, sorted by tile.

    An optional ``at_least`` column overrides the threshold for each left row.
    The output has the ``carry`` columns, ``left_key`` and ``right_key``. If the measure has a
    kernel, it also has a ``score`` that meets the threshold; otherwise pairs are only candidates.
    With ``best_of``, a scored pair is dropped if its batch has a better one for that side's key.
    """
    for batch in _align_batches_to_tiles(batches):
        for left, right, *score in _find_similar_row_pairs(
            batch, scheme, ordered, best_of
        ):
            key_columns = {
                "left_key": batch["key"].take(left),
                "right_key": batch["key"].take(right),
            }
            score_column = dict(zip(["score"], score))
            yield pa.record_batch(
                {name: batch[name].take(left) for name in carry}
                | key_columns
                | score_column
            )


def search_blocks(
    batches: Iterable[pa.RecordBatch],
    scheme: SignatureScheme,
    carry: list[dict[str, str]],
    ordered: bool = False,
    best_of: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Find similar pairs in blocks: ``left`` and ``right`` lists of full rows, without signatures.

    The scheme must have depth 1 and a kernel. ``carry`` maps output columns to source columns for
    the left and the right side. Duplicate keys are scored once, and output pairs are clustered by
    left key so that they compress better when stored.
    """
    for block in _unpack_blocks(batches):
        changes = [
            np.asarray(pc.not_equal(block[c][1:], block[c][:-1])) for c in BLOCK_ORDER
        ]
        key_starts = np.flatnonzero(np.append(True, np.any(changes, axis=0)))
        key_counts = np.diff(key_starts, append=len(block))
        matches = (
            (tiles["number"].to_numpy()[left], tiles["number"].to_numpy()[right], score)
            for tiles in _align_batches_to_tiles(
                _signed(block.select(BLOCK_ORDER).take(key_starts), scheme)
            )
            for left, right, score in _find_similar_row_pairs(
                tiles, scheme, ordered, best_of
            )
        )
        for left, right, score in _rebatch_pairs(matches, _PAIRS_PER_SORT):
            order = np.argsort(left)
            if best_of:
                order = order[
                    _is_best_score(left if best_of == "left" else right, score)[order]
                ]
            ends = (key_counts[left] * key_counts[right])[order].cumsum()
            for start in range(0, ends[-1], _ROWS_PER_BATCH):
                output_idx = np.arange(start, min(start + _ROWS_PER_BATCH, ends[-1]))
                sorted_idx = np.searchsorted(ends, output_idx, "right")
                pair_idx = order[sorted_idx]
                offsets = np.divmod(
                    ends[sorted_idx] - 1 - output_idx, key_counts[right[pair_idx]]
                )
                columns = {
                    name: block[source].take(key_starts[side[pair_idx]] + offset)
                    for column_map, side, offset in zip(carry, (left, right), offsets)
                    for name, source in column_map.items()
                }
                yield pa.record_batch(columns | {"score": score[pair_idx]})


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            sides = [pa.Table.from_struct_array(side.values) for side in (left, right)]
            table = pa.concat_tables(sides, promote_options="permissive")
            table = table.sort_by([(name, "ascending") for name in BLOCK_ORDER])
            yield pa.concat_batches(table.to_batches())


def _signed(keys: pa.RecordBatch, scheme: SignatureScheme) -> Iterator[pa.RecordBatch]:
    """Split each tile into one tile per signature. ``number`` is the row index into ``keys``."""
    block_ids = np.unique(keys["tile"].to_numpy(), return_inverse=True)[1]
    chunks = []
    for start in range(0, len(keys), _ROWS_PER_BATCH):
        signatures = scheme.signatures_of(keys["key"][start : start + _ROWS_PER_BATCH])
        key_idx = start + signatures.value_parent_indices().to_numpy()
        chunks.append(
            (block_ids[key_idx] << 9 | signatures.flatten().to_numpy()) << 32 | key_idx
        )
    postings = np.concatenate(chunks)
    chunks.clear()
    postings.sort()
    for chunk in np.split(
        postings, range(_ROWS_PER_BATCH, len(postings), _ROWS_PER_BATCH)
    ):
        tile, key_idx = chunk >> 32, chunk.astype(np.int32)
        key_columns = {name: keys[name].take(key_idx) for name in ("is_left", "key")}
        yield pa.record_batch(
            {"tile": tile, "signature": tile & 511, "number": key_idx} | key_columns
        )


def _find_similar_row_pairs(
    batch: pa.RecordBatch, scheme: SignatureScheme, ordered: bool, best_of: str | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield left and right row indices of pairs in complete tiles, with scores if there is a kernel."""
    tile_batch = _TileBatch(batch, scheme)
    for left, right in _rebatch_pairs(tile_batch.candidates(), _PAIRS_PER_BATCH):
        left, right = tile_batch.first_meetings(left, right, ordered)
        if not scheme.measure.kernel:
            yield left, right
            continue
        score = scheme.measure.kernel(tile_batch.texts, left, right)
        is_match = score >= tile_batch.threshold[left]
        if best_of:
            is_match &= _is_best_score(left if best_of == "left" else right, score)
        yield left[is_match], right[is_match], score[is_match]


class _TileBatch:
    """A batch of complete tiles, decoded together to amortize fixed costs over small tiles."""

    def __init__(self, batch: pa.RecordBatch, scheme: SignatureScheme):
        self.scheme = scheme
        self.keys = batch["key"]
        self.texts = CodePointBatch(self.keys)
        self.length = self.texts.lengths
        self.tile = batch["tile"].to_numpy()
        self.is_left = batch["is_left"].to_numpy(zero_copy_only=False)
        self.threshold = np.full(len(batch), scheme.threshold, float)
        if "at_least" in batch.column_names:
            self.threshold = batch["at_least"].to_numpy()
        self.head = [
            self.texts.at(position).astype(np.int32) for position in range(MAX_PREFIX)
        ]
        self.head_bytes = [characters.astype(np.uint8) for characters in self.head]

        self.tier, self.n_picked, last_signature_bit = scheme.decode(
            batch["signature"].to_numpy()
        )
        words = _words(encode_key_bitmaps(self.texts, self.tier))
        low_mask = _words(np.tri(N_BITS + 2, N_BITS, -1, bool))[
            :, last_signature_bit + 1
        ]
        # Split each key's bitmap into the bits up to its last signature bit and the bits after it.
        self.passed = words & low_mask
        self.ahead = words & ~low_mask
        # Characters assumed to match: the prefix, the signature bits, and any without a dedicated bit.
        self.granted = self.length - _popcount(words) + self.n_picked
        self.most_shared = self.granted + _popcount(self.ahead)

    def candidates(self) -> Iterator[IndexPairs]:
        """Yield pairs that pass steps 1 and 2. Small tiles skip both, as step 3 alone is faster."""
        # Sort left keys by threshold and then length, right keys by length only.
        threshold_rank = (
            np.unique(self.threshold, return_inverse=True)[1] * self.is_left
        )
        group_key = threshold_rank << 32 | self.length
        order = np.lexsort((-self.most_shared, group_key, self.tile))
        left = order[self.is_left[order]]
        right = order[~self.is_left[order]]

        right_start, right_end = _equal_range(self.tile[right], self.tile[left])
        left_start, left_end = _equal_range(self.tile[left], self.tile[left])
        is_small = (right_end - right_start) * (
            left_end - left_start
        ) <= _SMALL_TILE_PAIRS

        batch_ids = np.cumsum((right_end - right_start) * is_small) // _PAIRS_PER_BATCH
        for rows in _split_on_change(np.flatnonzero(is_small), batch_ids):
            left_idx, right_idx = expand_ranges(right_start[rows], right_end[rows] - 1)
            yield left[rows[left_idx]], right[right_idx]
        for rows in _split_on_change(np.flatnonzero(~is_small), right_start):
            yield from self._test_bitmaps(
                _split_on_change(left[rows], group_key),
                right[right_start[rows[0]] : right_end[rows[0]]],
            )

    def _test_bitmaps(
        self, groups: list[np.ndarray], right: np.ndarray
    ) -> Iterator[IndexPairs]:
        """Apply the bitmap filter to groups of left keys against right keys sorted by length.

        Each group has one length and threshold, and is sorted by maximum overlap, descending.
        """
        tier = self.tier[right[0]]
        max_overlap = self.most_shared[right]
        prefixes = np.arange(
            tier, tier + 1 if tier < self.scheme.depth else MAX_PREFIX + 1
        )
        _, length_starts, length_idx = np.unique(
            self.length[right], return_index=True, return_inverse=True
        )
        first_rows = np.array([left[0] for left in groups])
        overlap_tables = self._needed(
            first_rows[:, None, None], right[length_starts], prefixes[:, None]
        )
        for left, min_overlap_by_length in zip(groups, overlap_tables):
            overlap_bound = np.minimum(max_overlap, self.most_shared[left[0]])
            eligible = np.flatnonzero(
                overlap_bound >= min_overlap_by_length[-1][length_idx]
            )
            if not len(eligible):
                continue
            right_candidates = right[eligible]
            min_overlap = min_overlap_by_length.take(length_idx[eligible], axis=1)
            scan_limits = np.searchsorted(
                min_overlap[-1], self.most_shared[left], side="right"
            )
            bits_needed = np.clip(
                min_overlap - self.granted[right_candidates], 0, N_BITS - 1
            ).astype(np.uint8)
            is_large = (
                len(left) >= _PLANES_FROM_KEYS
                and scan_limits.sum() >= _PLANES_FROM_PAIRS
            )
            filter_fn = self._test_planes if is_large else self._test_pairs
            yield from filter_fn(
                left, right_candidates, scan_limits, prefixes, bits_needed
            )

    def _test_planes(
        self,
        left: np.ndarray,
        right: np.ndarray,
        scan_limits: np.ndarray,
        prefixes: np.ndarray,
        bits_needed: np.ndarray,
    ) -> Iterator[IndexPairs]:
        """Run ``_test_pairs`` on 64 right keys at once by summing the planes of each left key's bits."""
        planes = np.concatenate([to_bit_planes(word[right]) for word in self.ahead])
        planes = np.concatenate([planes, np.zeros_like(planes[:1])])
        key_idx, bit = find_set_bits(self.ahead[:, left].T.copy())
        n_bits = np.bincount(key_idx, minlength=len(left))
        left_bits = np.full((n_bits.max(initial=1), len(left)), N_BITS)
        left_bits[
            np.arange(len(key_idx)) - (n_bits.cumsum() - n_bits)[key_idx], key_idx
        ] = bit

        # Start each counter at 2**top_bit minus the bits needed, so reaching that count sets the top bit.
        top_bit = int(bits_needed.max(initial=1)).bit_length()
        initial_planes = to_bit_planes((1 << top_bit) - bits_needed[0])[: top_bit + 1]
        bonuses = []
        for position, bonus in zip(prefixes, bits_needed[:-1] - bits_needed[1:]):
            chars, char_idx = np.unique(
                self.head_bytes[position][left], return_inverse=True
            )
            char_matches = pack_nonzero_mask(
                self.head_bytes[position][right] == chars[:, None]
            )
            bonuses.append(
                (
                    char_idx,
                    char_matches,
                    to_bit_planes(bonus)[: int(bonus.max()).bit_length()],
                )
            )

        start = 0
        while start < len(left) and (n_words := -(-scan_limits[start] // 64)):
            rows = slice(start, start + _WORDS_PER_STEP // n_words + 1)
            terms = [[plane[:n_words]] for plane in initial_planes]
            prefix_matches = ~np.uint64(0)
            terms[0] += [
                planes[bits, :n_words]
                for bits in left_bits[: n_bits[rows].max(initial=1), rows]
            ]
            for char_idx, char_matches, bonus in bonuses:
                prefix_matches = prefix_matches & char_matches[char_idx[rows], :n_words]
                for same_weight_terms, plane in zip(terms, bonus):
                    same_weight_terms.append(prefix_matches & plane[:n_words])
            left_idx, right_idx = find_set_bits(sum_reaches_top_bit(terms))
            yield left[rows][left_idx], right[right_idx]
            start = rows.stop

    def _test_pairs(
        self,
        left: np.ndarray,
        right: np.ndarray,
        scan_limits: np.ndarray,
        prefixes: np.ndarray,
        bits_needed: np.ndarray,
    ) -> Iterator[IndexPairs]:
        """Yield pairs with enough common bits. ``scan_limits`` gives each left key's candidate count."""
        words = [(word, word[right]) for word in self.ahead if word[left].any()]
        # In the last tier, each extra character of common prefix adds a bonus to the bit count.
        bonuses = [
            (self.head_bytes[position], self.head_bytes[position][right], bonus)
            for position, bonus in zip(prefixes, bits_needed[:-1] - bits_needed[1:])
        ]
        start = 0
        while start < len(left) and (n_right := scan_limits[start]):
            rows = left[start : start + _TESTS_PER_STEP // n_right + 1]
            overlap = np.zeros((len(rows), n_right), np.uint8)
            prefix_matches = np.uint8(1)
            for all_words, right_words in words:
                overlap += np.bitwise_count(
                    all_words[rows, None] & right_words[:n_right]
                )
            for all_chars, right_chars, bonus in bonuses:
                prefix_matches = prefix_matches & (
                    all_chars[rows, None] == right_chars[:n_right]
                ).view(np.uint8)
                overlap += prefix_matches * bonus[:n_right]
            hits = np.flatnonzero(overlap >= bits_needed[0, :n_right])
            left_idx = hits // n_right
            yield rows[left_idx], right[hits - left_idx * n_right]
            start += len(rows)

    def first_meetings(
        self, left: np.ndarray, right: np.ndarray, ordered: bool
    ) -> IndexPairs:
        """Return the pairs that pass step 3, which includes the exact form of step 2."""
        prefix = np.zeros(len(left), np.uint8)
        prefix_matches = True
        for characters in self.head:
            prefix_matches = prefix_matches & (characters[left] == characters[right])
            prefix += prefix_matches
        assumed_overlap = np.minimum(self.granted[left], self.granted[right])
        overlap = assumed_overlap + _count_common_bits(self.ahead, left, right)
        keep = (
            (overlap >= self._needed(left, right, prefix))
            & (np.minimum(prefix, self.scheme.depth) == self.tier[left])
            & (_count_common_bits(self.passed, left, right) == self.n_picked[left])
        )
        left, right = left[keep], right[keep]
        if ordered:
            keep = pc.less_equal(self.keys.take(left), self.keys.take(right))
            left, right = (
                side[keep.to_numpy(zero_copy_only=False)] for side in (left, right)
            )
        return left, right

    def _needed(
        self, left: np.ndarray, right: np.ndarray, prefix: np.ndarray
    ) -> np.ndarray:
        lengths = self.length[left], self.length[right]
        return self.scheme.measure.needed(*lengths, prefix, self.threshold[left])


def _is_best_score(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
    best_scores = np.full(rows.max(initial=0) + 1, -np.inf)
    np.maximum.at(best_scores, rows, scores)
    return scores == best_scores[rows]


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack rows of booleans into two rows of 64-bit words, low bits first."""
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").T.copy()


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=0, dtype=np.int64)


def _count_common_bits(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return sum(np.bitwise_count(word[left] & word[right]) for word in words)


def _equal_range(
    ordered: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end (exclusive) index of each value in a sorted array."""
    return np.searchsorted(ordered, values, "left"), np.searchsorted(
        ordered, values, "right"
    )


def _split_on_change(rows: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Split row indices wherever any of the columns changes value."""
    changes = np.any([np.diff(column[rows]) for column in columns], axis=0)
    return np.split(rows, np.flatnonzero(changes) + 1) if len(rows) else []


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that each one ends on a tile boundary."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tile = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile, tile[-1]))
        n_bytes = sum(buffered["key"].nbytes for buffered in buffer)
        is_full = sum(map(len, buffer)) >= _KEYS_PER_RUN or n_bytes >= _BYTES_PER_RUN
        if is_full and buffer[-1]["tile"][-1].as_py() != tile[-1]:
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = [batch[last_tile_start:]]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _rebatch_pairs(
    chunks: Iterable[tuple], limit: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate small chunks of pairs into batches of about ``limit`` pairs."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[0])
        if size >= limit:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*buffer)))

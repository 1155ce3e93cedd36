"""Vectorized word splitting for batches of texts, and 64-bit hashes of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from placelink.llm.batches import to_binary_array, sizes_to_bounds, to_ragged_bytes

# Word separator bytes. All are ASCII, so a multi-byte character is never split.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE_TABLE = bytes(range(256)).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


@dataclass(frozen=True)
class Words:
    """The concatenated, dictionary-encoded words of a batch of texts, with A-Z lowercased."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split texts into words.

        ``codes`` index the vocabulary; ``starts`` and ``ends`` index ``to_ragged_bytes(texts)``.
        """
        data, text_bounds = to_ragged_bytes(texts)
        raw = data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(b not in separators for b in range(256))), bool
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bytes = np.frombuffer(
            raw.translate(_LOWER_CASE_TABLE, separators), np.uint8
        )
        encoded = to_binary_array(
            word_bytes, sizes_to_bounds(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_bounds)
        return cls(bounds, encoded.indices.to_numpy(), encoded.dictionary, starts, ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def characters(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Convert word ranges in the given ``rows`` of ``texts`` to code point ranges."""
        data, text_bounds = to_ragged_bytes(texts)
        first_word = self.bounds[rows]
        byte_offsets = [
            text_bounds[rows],
            self.starts[first_word + starts],
            self.ends[first_word + ends - 1],
        ]
        text_start, *span = code_point_positions(data, np.array(byte_offsets))
        return span - text_start

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` words starting at each position; invalid where the text has fewer left."""
    ngrams = hashes.copy()
    for offset in range(1, min(width, len(hashes))):
        ngrams *= _GOLDEN
        ngrams[:-offset] += hashes[offset:]
    return mix64(ngrams)


def code_point_positions(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return positions - np.searchsorted(np.flatnonzero((data & 0xC0) == 0x80), positions)

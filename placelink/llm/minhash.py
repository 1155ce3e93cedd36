"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from placelink.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_bounds,
    to_ragged_bytes,
    distinct_per_row,
    remaining_in_row,
    bounds_to_row_indices,
)
from placelink.llm.group_links import PairPredicate
from placelink.llm.words import Words, ngram_hashes, mix64

SIGNATURE_SCHEMA = "n_shingles long, set_key binary, bands array<long>, sketch binary"


@dataclass(frozen=True)
class MinHashConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 1.3e-6 and
    fails the sketch test with probability about 1e-7. Both false negative rates drop quickly as
    similarity increases.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 50
    band_samples: int = 5
    sketch_words: int = 16
    sketch_deviations: float = 5.0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and their row bounds.

        A non-empty text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = Words.of(texts)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.shingle_words)
        is_shingle = remaining_in_row(words.bounds) >= self.shingle_words
        for width in range(1, self.shingle_words):
            if len(short_starts := words.bounds[:-1][words.counts == width]):
                shingles[short_starts], is_shingle[short_starts] = (
                    ngram_hashes(hashes, width)[short_starts],
                    True,
                )
        starts = np.flatnonzero(is_shingle)
        return distinct_per_row(
            shingles[starts], np.searchsorted(starts, words.bounds)
        )[:2]

    def signatures(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the ``SIGNATURE_SCHEMA`` columns. An empty set has no bands and no sketch."""
        shingles, bounds = self.shingle_sets(texts)
        non_empty = np.diff(bounds) > 0
        samples = self._samples(shingles, bounds[:-1][non_empty])
        bands = samples.reshape(-1, self.band_samples).sum(axis=1).view(np.int64)
        set_keys = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        return {
            "n_shingles": pa.array(np.diff(bounds)),
            "set_key": pa.array(set_keys, pa.binary()),
            "bands": to_list_array(bands, sizes_to_bounds(non_empty) * self.bands),
            "sketch": to_binary_array(
                self._sketches(samples), sizes_to_bounds(non_empty) * self.sketch_words
            ),
        }

    def sketch_test(self, sketches: pa.Array) -> PairPredicate:
        """Build a predicate for whether two sets may meet the threshold, by sketch Hamming distance."""
        words = (
            to_ragged_bytes(sketches)[0].view(np.uint64).reshape(-1, self.sketch_words)
        )
        max_distance = self.max_differing_bits()
        return (
            lambda left, right: np.bitwise_count(words[left] ^ words[right]).sum(axis=1)
            <= max_distance
        )

    def exact_test(self, texts: pa.Array) -> PairPredicate:
        """Build a predicate for whether the exact Jaccard similarity of two texts meets the threshold.

        Each set is encoded as a bitmap over the shingles that occur in at least two of ``texts``.
        """
        shingles, bounds = self.shingle_sets(texts)
        sizes = np.diff(bounds)
        _, shingle_idx, doc_freq = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq > 1
        shared_positions = np.flatnonzero(is_shared[shingle_idx])
        bit_idx = sizes_to_bounds(is_shared)[shingle_idx[shared_positions]]
        bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            bitmaps,
            (bounds_to_row_indices(bounds)[shared_positions], bit_idx // 64),
            1 << (bit_idx % 64).astype(np.uint64),
        )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            n_shared = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            return 100 * n_shared >= self.min_percent * (
                sizes[left] + sizes[right] - n_shared
            )

        return is_similar

    def max_differing_bits(self) -> float:
        """Return the maximum Hamming distance at which two sketches pass the sketch test.

        This is the expected distance at the threshold plus ``sketch_deviations`` standard
        deviations. Equal samples cancel, and each unequal sample flips two random bits. The
        variance accounts for both the number of unequal samples and flips that cancel each other.
        """
        n_bits = 64 * self.sketch_words
        n_samples = self.bands * self.band_samples
        similarity = self.min_percent / 100
        n_flips = 2 * n_samples * (1 - similarity)
        parity_bias = math.exp(-2 * n_flips / n_bits)
        variance = (
            n_bits / 4 * (1 - parity_bias**2)
            + n_flips * (2 * similarity - 1) * parity_bias**2
        )
        return n_bits / 2 * (1 - parity_bias) + self.sketch_deviations * math.sqrt(
            variance
        )

    def _samples(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute the MinHash value per set and permutation, hashed with the permutation's seed."""
        seeds = mix64(np.arange(1, self.bands * self.band_samples + 1, dtype=np.uint64))
        low = shingles.astype(np.uint32)
        high = (shingles >> 32).astype(np.uint32)
        minima = np.empty((len(seeds), len(starts)), np.uint32)
        permuted = np.empty_like(low)
        for minima_row, multiplier in zip(minima, seeds.astype(np.uint32) | 1):
            np.add(np.multiply(low, multiplier, out=permuted), high, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima_row)
        return mix64(np.ascontiguousarray(minima.T) + seeds)

    def _sketches(self, samples: np.ndarray) -> np.ndarray:
        """Compute each set's odd sketch: the parity of the number of samples hashed to each bit."""
        n_bits = 64 * self.sketch_words
        bit_positions = np.arange(len(samples))[:, None] * n_bits + (
            samples % n_bits
        ).astype(np.int64)
        words = np.zeros(len(samples) * self.sketch_words, np.uint64)
        np.bitwise_xor.at(
            words, bit_positions.ravel() // 64, 1 << (samples.ravel() % 64)
        )
        return words

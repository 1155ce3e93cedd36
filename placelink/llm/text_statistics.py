"""Language-agnostic document statistics, each transformed to be approximately Gaussian."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from placelink.llm.batches import (
    to_ragged_bytes,
    distinct_per_row,
    remaining_in_row,
    bounds_to_row_indices,
)
from placelink.llm.words import Words, ngram_hashes

_PROSE_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "prose_marks": _PROSE_MARKS,
    "exclamations": "!?",
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_MARKS + "!?"
    ),
}
_SHORT_WORD_BYTES = 3

STATISTICS = (
    *_CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "log_words",
    "log_word_length",
    "word_length_spread",
    "byte_entropy",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, with all zeros for an empty text.

    Proportions use the arcsine square root transform to stabilize their variance. Counts and
    lengths are log-transformed.
    """
    data, bounds = to_ragged_bytes(texts)
    histogram = np.bincount(
        bounds_to_row_indices(bounds) * 256 + data, minlength=256 * len(texts)
    )
    byte_freqs = histogram.reshape(-1, 256) / np.maximum(np.diff(bounds), 1)[:, None]
    entropy = -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
        axis=1
    )

    words = Words.of(texts)
    text_indices = bounds_to_row_indices(words.bounds)
    n_words = np.maximum(words.counts, 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / n_words

    lengths = words.ends - words.starts
    log_lengths = np.log(lengths)
    log_length_mean = mean_over_words(log_lengths)
    log_length_std = np.sqrt(
        np.maximum(mean_over_words(log_lengths**2) - log_length_mean**2, 0)
    )

    ratios = [
        byte_freqs[:, list(c.encode())].sum(axis=1) for c in _CHARACTER_CLASSES.values()
    ]
    ratios += [
        mean_over_words(lengths <= _SHORT_WORD_BYTES),
        *(_count_repeats(words) / n_words),
    ]
    arcsine_ratios = np.arcsin(np.sqrt(np.minimum(ratios, 1)))
    return np.column_stack(
        [
            *arcsine_ratios,
            np.log1p(words.counts),
            log_length_mean,
            log_length_std,
            entropy,
        ]
    )


def _count_repeats(words: Words) -> np.ndarray:
    """Count each text's repeated words, repeats of its most frequent word and repeated trigrams."""
    _, bounds, occurrences = distinct_per_row(words.codes, words.bounds)
    top_word_repeats = np.zeros_like(words.counts)
    np.maximum.at(top_word_repeats, bounds_to_row_indices(bounds), occurrences - 1)

    starts = np.flatnonzero(remaining_in_row(words.bounds) >= 3)
    trigrams = ngram_hashes(words.codes.astype(np.uint64), 3)[starts]
    trigram_bounds = np.searchsorted(starts, words.bounds)
    _, distinct_bounds, _ = distinct_per_row(trigrams, trigram_bounds)
    repeated_trigrams = np.diff(trigram_bounds - distinct_bounds)
    return np.array(
        [words.counts - np.diff(bounds), top_word_repeats, repeated_trigrams]
    )

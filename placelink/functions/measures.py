"""Similarity measures supported by the similarity join."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, levenshtein, try_divide

from placelink.functions.code_points import CodePointBatch
from placelink.functions.jaro_winkler import (
    BOOST_THRESHOLD,
    PREFIX_WEIGHT,
    SCORE_DECIMALS,
    jaro_winkler,
    score_texts,
)

# Scores are rounded before they are compared, so a pair just below a threshold may still reach it.
_ROUNDING_MARGIN = 1e-8


def _zero_min_overlap(
    a: ArrayLike, b: ArrayLike, prefix: ArrayLike, threshold: ArrayLike
) -> int:
    return 0


@dataclass(frozen=True)
class Measure:
    """A symmetric key similarity, with the overlap bound used to prune candidate pairs in a join.

    Attributes:
        score: Builds the similarity expression for two key columns; higher means more similar.
        min_overlap: ``min_overlap(a, b, prefix, threshold)`` returns a lower bound on the number
            of characters, counting repeats, that keys of lengths ``a`` and ``b`` must share to
            reach the threshold, given a common prefix of length ``prefix`` (capped at 4). It is
            called with NumPy arrays and must be non-decreasing in both lengths and non-increasing
            in ``prefix``. A loose bound only affects performance. The default of 0 is always safe
            but disables pruning, so every pair of distinct keys is scored, tile by tile.
        kernel: Optional implementation of the same score for strings already decoded in a task.
    """

    score: Callable[[Column, Column], Column]
    min_overlap: Callable[[ArrayLike, ArrayLike, ArrayLike, ArrayLike], ArrayLike] = (
        _zero_min_overlap
    )
    kernel: Callable[[CodePointBatch, np.ndarray, np.ndarray], np.ndarray] | None = None

    def needed(
        self, a: ArrayLike, b: ArrayLike, prefix: ArrayLike, threshold: ArrayLike
    ) -> np.ndarray:
        """Return ``min_overlap`` rounded up, element-wise over the broadcast arguments."""
        overlap = self.min_overlap(a, b, prefix, threshold - _ROUNDING_MARGIN)
        return np.broadcast_to(
            np.ceil(overlap).astype(np.int64), np.broadcast(a, b, prefix).shape
        )


def _jaro_winkler_min_overlap(
    a: ArrayLike, b: ArrayLike, prefix: ArrayLike, threshold: ArrayLike
):
    """Bound the overlap using Jaro <= (m/a + m/b + 1) / 3 for m matches, and 0 for no matches."""
    boost = prefix * PREFIX_WEIGHT
    min_jaro = np.maximum(
        (threshold - boost) / (1 - boost), np.minimum(threshold, BOOST_THRESHOLD)
    )
    return np.maximum((3 * min_jaro - 1) * a * b / (a + b), threshold > 0)


def levenshtein_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute 1 - edit distance / length of the longer string; null if both strings are empty."""
    max_length = greatest(length(left), length(right))
    return F.round(1 - try_divide(levenshtein(left, right), max_length), SCORE_DECIMALS)


def _levenshtein_min_overlap(
    a: ArrayLike, b: ArrayLike, prefix: ArrayLike, threshold: ArrayLike
):
    """Bound the overlap given that each unshared character of the longer key costs one edit."""
    return np.maximum(threshold, 0) * np.maximum(a, b)


JARO_WINKLER = Measure(jaro_winkler, _jaro_winkler_min_overlap, score_texts)
LEVENSHTEIN = Measure(levenshtein_similarity, _levenshtein_min_overlap)

"""Jaro-Winkler similarity (Jaro 1989; Winkler 1990), which Spark does not have built in."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from placelink.functions.code_points import (
    PairBlock,
    CodePointBatch,
    either_null,
    concat_text_columns,
)

PREFIX_WEIGHT = 0.1
MAX_PREFIX = 4
BOOST_THRESHOLD = 0.7
SCORE_DECIMALS = 9


def jaro_winkler(left: Column | str, right: Column | str) -> Column:
    """Compute similarity in [0, 1] over code points; null if either side is null, 0 if empty.

    Scores are rounded so that floating-point error does not affect threshold comparisons.
    """
    # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
    return arrow_udf(score_columns, DoubleType()).asNondeterministic()(left, right)


def score_columns(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        score_texts(*concat_text_columns(left, right)), mask=either_null(left, right)
    )


def score_texts(
    batch: CodePointBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the similarity of each string pair indexed by ``left[i]`` and ``right[i]``."""
    scores = np.zeros(len(left))
    for block in batch.pair_blocks(left, right):
        scores[block.rows] = _score_block(block)
    return scores.round(SCORE_DECIMALS)


def _score_block(block: PairBlock) -> np.ndarray:
    short_mask, long_mask = _match_characters(block)
    matches, half_transpositions = _count_matches_and_transpositions(
        block, short_mask, long_mask
    )
    with np.errstate(invalid="ignore"):
        order_ratio = (matches - half_transpositions // 2) / matches
        jaro = (
            matches / block.short_length + matches / block.long_length + order_ratio
        ) / 3
    jaro[matches == 0] = 0

    prefix_len = np.zeros_like(matches)
    in_prefix = True
    for position, characters in enumerate(block.short[:MAX_PREFIX]):
        in_prefix = (
            in_prefix & short_mask[position] & (characters == block.long[position])
        )
        prefix_len += in_prefix
    return np.where(
        jaro > BOOST_THRESHOLD, jaro + PREFIX_WEIGHT * prefix_len * (1 - jaro), jaro
    )


def _match_characters(block: PairBlock) -> tuple[np.ndarray, np.ndarray]:
    """Match each character to the leftmost equal, unmatched character in its window.

    Returns the masks of matched positions in the shorter and the longer strings.
    """
    dtype = np.min_scalar_type(len(block.long))
    positions = np.arange(len(block.long), dtype=dtype)[:, None]
    short_mask = positions[: len(block.short)] < block.short_length.astype(dtype)
    long_mask = positions < block.long_length.astype(dtype)

    window = np.maximum(block.long_length // 2 - 1, 0).astype(dtype)
    max_window = int(window.max())
    offsets = np.arange(-max_window, max_window + 1)[:, None]
    # Priority is highest at the leftmost position and 0 outside the window, so max picks the match.
    rank = (max_window + 1 - offsets).astype(dtype)
    priority = rank * (np.abs(offsets).astype(dtype) <= window)

    unmatched = long_mask.copy()
    for position, characters in enumerate(block.short):
        start = max(0, position - max_window)
        end = min(len(unmatched), position + max_window + 1)
        offset_slice = slice(start - position + max_window, end - position + max_window)
        candidates = (block.long[start:end] == characters) & unmatched[start:end]
        best = (candidates.view(np.uint8) * priority[offset_slice]).max(
            axis=0
        ) * short_mask[position]
        unmatched[start:end] &= rank[offset_slice] != best
        short_mask[position] = best > 0
    return short_mask, long_mask & ~unmatched


def _count_matches_and_transpositions(
    block: PairBlock, short_mask: np.ndarray, long_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count matches and half-transpositions (cases where the n-th matched characters differ)."""
    dtype = np.min_scalar_type(len(block.long))
    ordinal = long_mask.astype(dtype)
    for position in range(1, len(ordinal)):
        ordinal[position] += ordinal[position - 1]

    matches = np.zeros(len(block.rows), dtype)
    in_order = np.zeros_like(long_mask)
    for characters, matched in zip(block.short, short_mask.view(np.uint8)):
        matches += matched
        in_order |= (ordinal == matches * matched) & (block.long == characters)
    return matches, (long_mask & ~in_order).view(np.uint8).sum(axis=0, dtype=dtype)

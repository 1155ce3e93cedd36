"""Bloom filters and exact Bloom filter cascades, built using only built-in SQL functions."""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from placelink.workspace import materialize_with, release_materialized

BITS_PER_KEY = 16

# Cap filters at 8 MB. Over capacity, false positives increase but there are no false negatives.
MAX_WORDS = 1 << 20

# A hash sets five bits in one 64-bit word: its low 30 bits select the bits, the rest the word.
BIT_FIELDS = (0, 6, 12, 18, 24)
WORD_FIELD = 30


def capacity() -> int:
    """Return the maximum number of keys that keeps the false positive rate at about 0.5%."""
    return MAX_WORDS * 64 // BITS_PER_KEY


@dataclass(frozen=True)
class BloomFilter:
    """A register-blocked Bloom filter (Putze, Sanders and Singler 2007) of 64-bit hashes."""

    words: array

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column, n_keys: int) -> BloomFilter:
        size = min(n_keys * BITS_PER_KEY // 64 + 1, MAX_WORDS)
        words = array("q", bytes(8 * size))
        if n_keys:
            word_masks = df.groupBy(_word(key_hash, size)).agg(
                bit_or(_bit_mask(key_hash))
            )
            index, bits = (column.to_numpy() for column in word_masks.toArrow().columns)
            np.frombuffer(words, np.int64)[index] = bits
        return cls(words)

    def may_hold(self, key_hash: Column, words: Column | None = None) -> Column:
        """Test whether a hash may be present. Without ``words``, the filter is a literal in the plan."""
        if words is None:
            words = split(lit(",".join(map(str, self.words))), ",").cast(
                "array<bigint>"
            )
        word = get(words, _word(key_hash, len(self.words)))
        return bitwise_not(word).bitwiseAND(_bit_mask(key_hash)) == 0

    def may_hold_each(self, hashes: np.ndarray) -> np.ndarray:
        """Apply the ``may_hold`` test to a NumPy array of hashes inside a task."""
        words, hashes = np.frombuffer(self.words, np.uint64), hashes.view(np.uint64)
        word = words[(hashes >> WORD_FIELD) % len(words)]
        bits = (word >> (hashes >> field & 63) for field in BIT_FIELDS)
        return reduce(np.bitwise_and, bits) & 1 == 1


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys from a known universe (Larisch et al. 2017).

    Level 0 holds the members, level 1 the false positives of level 0, level 2 the members that
    pass level 1, and so on until a level has no false positives. Levels shrink geometrically.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade from two DataFrames with a ``key`` column, which may contain duplicates.
        The universe is scanned once, and only keys that pass the first level are shuffled.
        """
        key = col("key")
        levels = [BloomFilter.of(members, _level_hash(key, 0), members.count())]
        candidates = universe.filter(levels[0].may_hold(_level_hash(key, 0)))
        labeled = members.selectExpr("key", "true AS member").union(
            candidates.selectExpr("key", "false")
        )
        unresolved = labeled.groupBy("key").agg(bool_or("member").alias("member"))
        scratch_tables = []
        while True:
            is_false_positive = col("member") == (len(levels) % 2 == 0)
            unresolved, metrics = materialize_with(
                unresolved, mistakes=count_if(is_false_positive)
            )
            scratch_tables.append(unresolved)
            if not metrics["mistakes"]:
                release_materialized(*scratch_tables)
                return cls(tuple(levels))
            key_hash = _level_hash(key, len(levels))
            levels.append(
                BloomFilter.of(
                    unresolved.filter(is_false_positive), key_hash, metrics["mistakes"]
                )
            )
            unresolved = unresolved.filter(
                is_false_positive | levels[-1].may_hold(key_hash)
            )

    def holds(self, key: Column) -> Column:
        """Test membership. A key is a member if the first level to reject it stores non-members."""
        rejections = [
            when(~level.may_hold(_level_hash(key, depth)), depth % 2 == 1)
            for depth, level in enumerate(self.levels)
        ]
        return coalesce(*rejections, lit(len(self.levels) % 2 == 1))


def _level_hash(key: Column, depth: int) -> Column:
    return xxhash64(lit(depth), key)


def _word(key_hash: Column, size: int) -> Column:
    return (shiftrightunsigned(key_hash, WORD_FIELD) % size).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, field).bitwiseAND(63).cast("int") for field in BIT_FIELDS
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in positions),
    )

"""Generate signatures: join keys that any two similar keys are guaranteed to share.

Each key is encoded as a 128-bit bitmap: the n-th occurrence of a character sets one bit, and bits
are ordered from rare to common. The similarity measure defines how many characters two keys must
share, which bounds how many of a key's bits a match may lack: the key's *slack*. The k rarest bits
shared by two similar keys are therefore among the first ``slack + k`` bits of each (prefix
filtering: Chaudhuri et al. 2006; multi-token variant: Wang et al. 2016).

A common prefix lowers the overlap that Jaro-Winkler requires, so pairs are divided into *tiers* by
common prefix length. A signature has ``depth`` symbols: in tier t, the first t characters and
``depth - t`` rare bits of the remaining suffix. The last tier covers all longer prefixes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from placelink.functions.code_points import CodePointBatch
from placelink.functions.measures import Measure

MAX_DEPTH = 3
N_BITS = 128

# Appended to every bitmap so that keys sharing fewer bits than a signature holds are still paired.
_PADDING_SLOT = N_BITS
_N_SYMBOLS = 256
_PREFIX_SYMBOLS = 64
_OCCURRENCE_STRIDE = 29

# Intermediate arrays use about 70 bytes per character; at this size they fit in the CPU cache.
_CHARACTERS_PER_BATCH = 1 << 14

# A signature takes 4 bytes, but over ten times as much memory while it is being computed.
_SIGNATURES_PER_BATCH = 1 << 17

# Characters in Latin-script place names, most frequent first. The order only affects performance.
_LETTERS_BY_FREQUENCY = "eaorinlusthckdmbgy zfpvwxjq"


@dataclass(frozen=True)
class SignatureScheme:
    """Signature generator for a given measure, threshold and depth.

    ``max_skips`` caps the slack, which makes the scheme lossy: a pair is then found only if its
    keys agree on their rarest bits after skipping at most ``max_skips`` bits each.
    """

    measure: Measure
    threshold: float
    depth: int
    max_skips: int | None = None

    def __post_init__(self):
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"depth must be between 1 and {MAX_DEPTH}, not {self.depth}"
            )

    @property
    def is_loose(self) -> bool:
        """Whether the slack exceeds 40% of a key's length, so that names match by chance."""
        return bool(self._slack(np.array([20]), 0)[0] > 8)

    def signatures(self, key: Column | str) -> Column:
        """Return all signatures of a key, as integers whose bytes encode the tier and symbols."""

        def compute_signatures(keys: pa.Array) -> pa.Array:
            return self.signatures_of(keys)

        return arrow_udf(
            compute_signatures, ArrayType(IntegerType())
        ).asNondeterministic()(key)

    def signatures_of(self, keys: pa.Array) -> pa.ListArray:
        """Compute the signatures of an Arrow array of keys inside a task.

        Long keys have many signatures, so they are processed in smaller batches.
        """
        lengths = pc.utf8_length(keys.cast(pa.large_string())).fill_null(0).to_numpy()
        n_choices = np.minimum(self._slack(lengths, 0), N_BITS) + self.depth
        batch_ids = (
            np.cumsum(n_choices**self.depth // math.factorial(self.depth))
            // _SIGNATURES_PER_BATCH
        )
        bounds = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(keys)]
        return pa.concat_arrays(
            [self._signed(keys[start:end]) for start, end in pairwise(bounds)]
        )

    def _signed(self, keys: pa.Array) -> pa.ListArray:
        texts = CodePointBatch(keys)
        tiers = [self._tier_signatures(texts, tier) for tier in range(self.depth + 1)]
        key_idx, signature = np.concatenate(tiers, axis=1)
        order = np.argsort(key_idx, kind="stable")
        offsets = np.searchsorted(key_idx[order], np.arange(len(keys) + 1))
        return pa.ListArray.from_arrays(offsets, signature[order].astype(np.int32))

    def is_last_tier(self, signature: Column) -> Column:
        return signature >= self.depth * _N_SYMBOLS**self.depth

    def decode(
        self, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each signature's tier, number of selected bits, and last bit (-1 if none)."""
        tier = signatures // _N_SYMBOLS**self.depth
        n_selected = sum(
            (offset < self.depth - tier)
            & (signatures // _N_SYMBOLS**offset % _N_SYMBOLS != _PADDING_SLOT)
            for offset in range(self.depth)
        )
        return (
            tier,
            n_selected,
            np.where(tier < self.depth, signatures % _N_SYMBOLS, -1),
        )

    def _tier_signatures(self, texts: CodePointBatch, tier: int) -> np.ndarray:
        """Return one tier as a two-row array: key indices (one per signature) and signatures."""
        key_idx = np.arange(len(texts.lengths))
        signature = np.full_like(key_idx, tier)
        for position in range(tier):
            signature = signature * _N_SYMBOLS + texts.at(position) % _PREFIX_SYMBOLS
        if tier < self.depth:
            bitmaps = np.pad(
                encode_key_bitmaps(texts, tier), ((0, 0), (0, 1)), constant_values=True
            )
            symbols = np.flatnonzero(bitmaps) % (N_BITS + 1)
            padding_idx = np.flatnonzero(symbols == _PADDING_SLOT)
            first = start = np.concatenate([[0], padding_idx + 1])[:-1]
            slack = self._slack(texts.lengths, tier)
            for step in range(self.depth - tier):
                last = np.minimum(start + slack + step, padding_idx)[key_idx]
                range_idx, symbol_idx = expand_ranges(first, last)
                key_idx = key_idx[range_idx]
                signature = signature[range_idx] * _N_SYMBOLS + symbols[symbol_idx]
                first = np.minimum(symbol_idx + 1, padding_idx[key_idx])
        return np.stack([key_idx, signature])

    def _slack(self, lengths: np.ndarray, tier: int) -> np.ndarray:
        """Return, for each key length, the maximum number of characters a match may lack."""
        unique_lengths, inverse = np.unique(lengths, return_inverse=True)
        slack = np.zeros_like(unique_lengths)
        for index, length in enumerate(unique_lengths):
            other_lengths = np.arange(1, length + 1)
            min_overlap = self.measure.needed(
                length, other_lengths, tier, self.threshold
            )
            slack[index] = length - min_overlap[min_overlap <= other_lengths].min(
                initial=length
            )
        return slack.clip(max=self.max_skips)[inverse]


def encode_key_bitmaps(
    texts: CodePointBatch, prefix_length: np.ndarray | int
) -> np.ndarray:
    """Encode each text as ``N_BITS`` booleans, skipping its first ``prefix_length`` characters."""
    bitmaps = np.zeros((len(texts.lengths), N_BITS), bool)
    first = texts.starts + prefix_length
    last = texts.starts + texts.lengths - 1
    batch_starts = np.flatnonzero(
        np.diff(texts.starts // _CHARACTERS_PER_BATCH, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(bitmaps)]):
        key_idx, position = expand_ranges(first[start:end], last[start:end])
        bitmaps.ravel()[
            (start + key_idx) * N_BITS + _build_bitmaps(key_idx, texts.codes[position])
        ] = True
    return bitmaps


def _build_bitmaps(key_idx: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Map characters to bit indices, unordered within each key. ``key_idx`` must be ascending."""
    characters = np.sort(key_idx << 32 | code_points)
    index = np.arange(len(characters))
    run_start = np.maximum.accumulate(index * (np.diff(characters, prepend=-1) != 0))
    slot = (characters + _OCCURRENCE_STRIDE * (index - run_start)) & (N_BITS - 1)
    # Non-ASCII characters map to the rarer half, where they seldom collide with a Latin letter.
    return np.where(
        characters.astype(np.uint32) < 128, _RARITY_RANKS[slot], slot % (N_BITS // 2)
    )


def expand_ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the inclusive ranges ``first[i]`` to ``last[i]`` into (range indices, values)."""
    sizes = np.maximum(last - first + 1, 0)
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (first - sizes.cumsum() + sizes)[range_idx],
    )


def _compute_rarity_ranks() -> np.ndarray:
    """Rank the slots from rare to common, using a Poisson model of ``_LETTERS_BY_FREQUENCY``."""
    slot_frequency = np.zeros(N_BITS)
    for rank, letter in enumerate(_LETTERS_BY_FREQUENCY):
        for character, rate in (
            (letter, 1.1 * 0.9**rank),
            (letter.upper(), 0.06 * 0.99**rank),
        ):
            tail_probability = 1.0
            for n in range(5):
                tail_probability -= math.exp(-rate) * rate**n / math.factorial(n)
                slot_frequency[
                    (ord(character) + _OCCURRENCE_STRIDE * n) % N_BITS
                ] += tail_probability
    return slot_frequency.argsort(kind="stable").argsort()


_RARITY_RANKS = _compute_rarity_ranks()

"""Test that the similarity join filters have no false negatives for any keys or threshold."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from placelink.functions.code_points import CodePointBatch
from placelink.functions.jaro_winkler import score_texts
from placelink.functions.measures import JARO_WINKLER
from placelink.operators import tile_search
from placelink.operators.signatures import SignatureScheme, encode_key_bitmaps
from tests import made_up

# Includes characters that collide on a bitmap bit, a signature symbol or their lowest byte.
ALPHABETS = ["ab", "aeinrst", "aA!š~\0", "abcdefghijklmnopqrstuvwxyz ", "北京市𠀀قة a"]


def search(
    left_keys: list[str], right_keys: list[str], scheme: SignatureScheme
) -> list[tuple]:
    """Run the join's tile search locally, one tile per signature, and return the sorted pairs."""
    side_tables = []
    for is_left, keys in ((True, pa.array(left_keys)), (False, pa.array(right_keys))):
        signatures = scheme.signatures_of(keys)
        flat_signatures = signatures.flatten()
        key_indices = signatures.value_parent_indices()
        columns = {
            "tile": flat_signatures,
            "signature": flat_signatures,
            "key": keys.take(key_indices),
        }
        side_tables.append(
            pa.table(columns | {"is_left": np.full(len(flat_signatures), is_left)})
        )
    batches = pa.concat_tables(side_tables).sort_by("tile").to_batches()
    result_batches = tile_search.search_tiles(batches, scheme, carry=[], ordered=False)
    return sorted(
        tuple(row.values()) for batch in result_batches for row in batch.to_pylist()
    )


@settings(deadline=None, max_examples=150, database=None)
@given(
    seed=st.integers(),
    alphabet=st.sampled_from(ALPHABETS),
    percent=st.integers(0, 100),
    depth=st.integers(1, 2),
    small_tile_pairs=st.sampled_from([20, 10_000]),
)
def test_search_matches_brute_force(seed, alphabet, percent, depth, small_tile_pairs):
    words = sorted(set(made_up.similar_words(seed, 40, alphabet)) - {""})
    left = words[: 3 * len(words) // 4]
    right = words[::2]
    left_idx, right_idx = np.indices((len(left), len(right))).reshape(2, -1)
    scores = score_texts(
        CodePointBatch(pa.array(left + right)), left_idx, right_idx + len(left)
    )
    expected = [
        (left[i], right[j], s)
        for i, j, s in zip(left_idx, right_idx, scores)
        if s >= percent / 100
    ]

    with patch.object(tile_search, "_SMALL_TILE_PAIRS", small_tile_pairs):
        assert (
            search(left, right, SignatureScheme(JARO_WINKLER, percent / 100, depth))
            == expected
        )


def test_bitmap_encoding_memory_is_bounded_for_long_keys():
    keys = [f"Neustadt {n} " * 20 for n in range(5000)]
    code_points = CodePointBatch(pa.array(keys))
    tracemalloc.start()
    bitmaps = encode_key_bitmaps(code_points, 1)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 5 << 20
    assert (
        bitmaps[::499] == encode_key_bitmaps(CodePointBatch(pa.array(keys[::499])), 1)
    ).all()


def test_tile_aligned_batch_size_is_bounded_for_long_keys():
    table = pa.table(
        {"tile": np.arange(40_000) // 7, "key": ["Neustadt " * 50] * 40_000}
    )
    batches = list(tile_search._align_batches_to_tiles(table.to_batches(1000)))
    assert pa.Table.from_batches(batches) == table
    assert all(len(batch) % 7 == 0 for batch in batches[:-1])
    assert max(batch.nbytes for batch in batches) < 4 << 20


@settings(deadline=None, max_examples=80, database=None)
@given(
    seed=st.integers(),
    alphabet=st.sampled_from(ALPHABETS),
    percent=st.integers(0, 100) | st.integers(75, 100),
    depth=st.integers(1, 2),
)
def test_bit_plane_search_matches_default_search(seed, alphabet, percent, depth):
    words = sorted(set(made_up.similar_words(seed, 240 // depth**3, alphabet)) - {""})
    scheme = SignatureScheme(JARO_WINKLER, percent / 100, depth)
    expected = search(words[::4], words, scheme)
    limits = {"_PLANES_FROM_KEYS": 0, "_PLANES_FROM_PAIRS": 0, "_WORDS_PER_STEP": 4}
    with patch.multiple(tile_search, _SMALL_TILE_PAIRS=20, **limits):
        assert search(words[::4], words, scheme) == expected


def test_large_tile_avoids_pairwise_popcount():
    letters = np.random.default_rng(0).choice(
        list("abcdefghijklmnopqrstuvwxyz"), (2000, 10)
    )
    words = sorted("N" + "".join(row) for row in letters)
    with patch.object(np, "bitwise_count", wraps=np.bitwise_count) as popcount_spy:
        pairs = search(words, words, SignatureScheme(JARO_WINKLER, 0.99, 1))
    assert pairs == [(word, word, 1.0) for word in words]
    assert (
        sum(call.args[0].size for call in popcount_spy.call_args_list)
        < len(words) ** 2 / 2
    )


def test_signature_generation_memory_is_proportional_to_output_size():
    keys = pa.array(
        [f"Neustadt an der Weinstrasse, Ortsteil {n}" for n in range(10_000)]
    )
    scheme = SignatureScheme(JARO_WINKLER, 0.8, 2)
    tracemalloc.start()
    signatures = scheme.signatures_of(keys)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 3 * signatures.nbytes
    assert all(
        signatures[n] == scheme.signatures_of(keys[n:][:1])[0]
        for n in range(0, 10_000, 99)
    )

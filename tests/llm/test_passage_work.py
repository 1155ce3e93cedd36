"""Tests that passage search optimizations skip work only when the result is unaffected."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from placelink.llm import alignment, passages, seed_pairs, seeds
from placelink.llm.words import Words
from tests.helpers import rows
from tests.llm import brute_force, made_up

SEARCH = seeds.PassageSearchConfig()


def run_prefilter(*pairs: tuple[list[str], list[str]]) -> list[int]:
    texts = pa.array([" ".join(words) for side in zip(*pairs) for words in side])
    return passages._prefilter_excerpts(Words.of(texts), SEARCH).tolist()


def test_seed_pairs_without_earlier_occurrence_skip_fanout_join(spark, monkeypatch):
    # Synthetic texts: two fragments, the only text containing both, and two copies of another text.
    full_words = made_up.words(1, 80)
    duplicate_text = made_up.random_text(2, 60)
    texts = [
        " ".join(full_words[:40]),
        " ".join(full_words[40:]),
        " ".join(full_words),
        duplicate_text,
        duplicate_text,
    ]
    shared_seeds = seeds.find_shared_seeds(made_up.documents(spark, texts), SEARCH)
    empty_df = spark.createDataFrame([], "doc_id long, word long, n_words long")
    probe_doc_ids = set()
    original_join = seed_pairs.fanout_join

    def spy_fanout_join(probe_df, *args):
        probe_doc_ids.update(row.doc_id for row in probe_df.collect())
        return original_join(probe_df, *args)

    def exact_filter(hashes, _=None):
        known_hashes = hashes.toArrow()[0].to_numpy()
        return lambda values: np.isin(values.view(np.int64), known_hashes)

    monkeypatch.setattr(seed_pairs, "fanout_join", spy_fanout_join)
    monkeypatch.setattr(seed_pairs, "hash_filter", exact_filter)
    marked_seeds = seeds.mark_open_seeds(shared_seeds, empty_df, SEARCH)
    chains = seed_pairs.build_pair_chains(shared_seeds, marked_seeds, SEARCH, True)
    assert rows(chains.select("doc_id", "source_id")) == [(4, 3)]
    assert probe_doc_ids == {4}


def test_packed_seeds_round_trip_from_any_slice():
    x = np.array([7, 8, 2**31 - 1, 0, 2**31 - 1, 5], np.int32)
    columns = {"x": x, "seed": [-1, 2**62, 0, 3, 3, 4], "repeats": [True, False] * 3}
    unpacked = pa.record_batch({"doc_id": [9, 9, 9, -2, -2, 4]} | columns)
    packed = seeds.group_by_document(unpacked)
    assert packed.schema.types == [pa.int64(), *[pa.binary()] * 3]
    assert seeds.one_per_seed(packed) == unpacked
    assert seeds.one_per_seed(packed[1:]) == unpacked[3:]
    assert seeds.one_per_seed(seeds.group_by_document(unpacked[:0])) == unpacked[:0]


def test_prefilter_drops_excerpts_with_low_word_count_overlap():
    # Synthetic repetitive text. The source contains every excerpt word, but one of them only once.
    excerpt, source = (
        ["the"] * 20 + [word] * 30 + ["of"] * 20 for word in ("this", "that")
    )
    assert run_prefilter(
        (excerpt, [*source, "this"]),
        (excerpt, excerpt),
        (excerpt[:49], excerpt),
        ([], excerpt),
    ) == [1]


@settings(deadline=None)
@given(st.integers(0, 10_000), st.integers(50, 220), st.integers(2, 220))
def test_prefilter_keeps_excerpts_containing_a_passage(seed, size, period):
    source = (made_up.words(seed, period) * size)[:size]
    evenly_edited = [
        f"other{n}" if n % 5 == 4 else word for n, word in enumerate(source)
    ]
    randomly_edited = made_up.apply_random_edits(
        " ".join(source), seed, size // 5
    ).split()
    for excerpt in (evenly_edited, randomly_edited):
        if len(excerpt) >= 50 and brute_force.is_within_edit_distance(
            excerpt, source, len(excerpt) // 5
        ):
            assert run_prefilter((["x"] * 60, source), (excerpt, source)) == [1]


def test_exact_match_skips_edit_distance_computation(monkeypatch):
    source = made_up.words(3, 120)
    monkeypatch.setattr(alignment, "_distance_steps", None)
    assert alignment.find_passages_between(["x", *source], source, [], SEARCH) == [
        (1, 121, 0, 120, 0)
    ]

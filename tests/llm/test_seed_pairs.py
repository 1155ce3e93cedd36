import numpy as np
import pyarrow as pa
import pytest

from placelink.llm import alignment, bloom, seed_pairs
from placelink.llm.seeds import PassageSearchConfig, mark_open_seeds, find_shared_seeds
from tests.helpers import row_multiset
from tests.llm import made_up


@pytest.mark.parametrize("every_holder", [False, True])
def test_bloom_filtering_stays_selective_when_pairs_exceed_filter_capacity(
    spark, monkeypatch, every_holder
):
    # Copies of one synthetic text, which all look up the same 496 seed pairs.
    docs = made_up.documents(spark, [made_up.random_text(1, 80)] * 6)
    config = PassageSearchConfig()
    seeds = find_shared_seeds(docs, config)
    empty_df = spark.createDataFrame([], "doc_id long, word long, n_words long")
    marked_seeds = mark_open_seeds(seeds, empty_df, config)
    expected = row_multiset(
        seed_pairs.build_pair_chains(seeds, marked_seeds, config, every_holder)
    )

    filters = []
    original_hash_filter = seed_pairs.hash_filter

    def hash_filter_spy(*args):
        filters.append(original_hash_filter(*args))
        return filters[-1]

    monkeypatch.setattr(seed_pairs, "hash_filter", hash_filter_spy)
    monkeypatch.setattr(bloom, "MAX_WORDS", 80)
    assert (
        row_multiset(
            seed_pairs.build_pair_chains(seeds, marked_seeds, config, every_holder)
        )
        == expected
    )
    assert len(expected) == (15 if every_holder else 5)
    absent_keys = np.random.default_rng(0).integers(0, 1 << 63, 10_000)
    assert max(might_contain(absent_keys).mean() for might_contain in filters) < 0.05


def test_map_side_combine_uses_bounded_batches():
    indices = np.arange(1_000_000)
    input_table = pa.table({"doc_id": indices // 1000, "pair": indices // 2})
    combined = list(
        seed_pairs._local_first_occurrences(iter(input_table.to_batches(50_000)))
    )
    assert max(map(len, combined)) < 100_000
    first_occurrences = pa.Table.from_batches(combined)
    assert first_occurrences.drop_columns("times") == input_table.take(indices[::2])
    assert first_occurrences["times"].unique().to_pylist() == [2]


def test_skips_per_seed_search_when_seeds_are_separated_by_unshared_words(monkeypatch):
    # Highly repetitive synthetic text, in which nearly every seed matches many others.
    target, source = (
        ["the"] * 25 + [filler] * 20 + ["of"] * 25 for filler in ("this", "that")
    )
    monkeypatch.setattr(alignment, "_longest_from", None)
    assert (
        alignment.find_passages_between(
            target, source, [(0, 0), (66, 66)], PassageSearchConfig()
        )
        == []
    )

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from placelink.llm import bloom, group_links
from placelink.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from placelink.llm.minhash import MinHashConfig
from placelink.llm.near_dedup import near_duplicates
from tests.helpers import rows
from tests.llm import brute_force, made_up


@pytest.mark.parametrize(
    "capacity", [bloom.capacity(), 0], ids=["filtered", "unfiltered"]
)
def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch, capacity):
    monkeypatch.setattr(bloom, "capacity", lambda: capacity)
    docs = made_up.documents(spark, ["ab", "cd", "ab", "Ab", None, "", "abc"])
    actual = rows(
        exact_duplicates(docs, content_hash=length), "doc_id", "keep_id", "group_size"
    )
    assert sorted(actual) == [
        (0, 0, 2),
        (1, 1, 1),
        (2, 0, 2),
        (3, 3, 1),
        (4, 4, 2),
        (5, 4, 2),
        (6, 6, 1),
    ]
    deduplicated = rows(drop_exact_duplicates(docs, content_hash=length))
    assert sorted(deduplicated) == [
        (0, "ab"),
        (1, "cd"),
        (3, "Ab"),
        (4, None),
        (6, "abc"),
    ]


def test_retained_duplicate_preserves_null_vs_empty_text(spark):
    docs = made_up.documents(spark, [None, "", "é\x00𠀀", "é\x00𠀀"])
    assert sorted(rows(drop_exact_duplicates(docs))) == [(0, None), (2, "é\x00𠀀")]
    assert sorted(rows(drop_exact_duplicates(docs, keep_largest=True))) == [
        (1, ""),
        (3, "é\x00𠀀"),
    ]


def make_overlapping_pairs(n_shared: int, n_unique: int, n_pairs: int) -> pa.Array:
    """Build consecutive text pairs with ``n_shared`` common shingles and ``n_unique`` more each."""
    texts = []
    for pair in range(n_pairs):
        words = [f"p{pair}w{n}" for n in range(n_shared + 2 * n_unique + 4)]
        texts += [" ".join(words[:-n_unique]), " ".join(words[n_unique:])]
    return pa.array(texts)


def test_lsh_bands_and_sketches_keep_pairs_at_threshold_and_drop_dissimilar_pairs():
    minhash = MinHashConfig()
    left = np.arange(0, 2000, 2)
    similar = minhash.signatures(make_overlapping_pairs(60, 10, 1000))
    bands = similar["bands"].flatten().to_numpy().reshape(-1, minhash.bands)
    assert (bands[left] == bands[left + 1]).mean() == pytest.approx(0.75**5, abs=0.01)
    assert (bands[left] == bands[left + 1]).any(axis=1).all()
    assert minhash.sketch_test(similar["sketch"])(left, left + 1).all()
    dissimilar = minhash.signatures(make_overlapping_pairs(40, 30, 1000))
    assert not minhash.sketch_test(dissimilar["sketch"])(left, left + 1).any()


def test_similarity_threshold_is_exact_and_clustering_is_transitive(spark):
    words = made_up.words(1, 400)
    chain = [" ".join(words[start : start + 74]) for start in (0, 30, 10, 20, 41)]
    actual = rows(near_duplicates(made_up.documents(spark, chain)))
    assert sorted(actual) == [(n, 70, 4 * (n // 4), n % 4 == 0) for n in range(5)]


def test_large_groups_near_threshold_match_brute_force_components(spark, monkeypatch):
    monkeypatch.setattr(group_links, "BLOCK_ROWS", 8)
    texts = [
        made_up.apply_random_edits(made_up.random_text(1, 100), n, 1 + n % 5)
        for n in range(90)
    ]
    texts += [
        made_up.apply_random_edits(text, 100 + n, 2)
        for n, text in enumerate(texts[::2])
    ]
    texts += [
        f"{made_up.random_text(2, 60)} {made_up.random_text(200 + n, 4 + n // 2)}"
        for n in range(40)
    ]
    expected = brute_force.component_ids(texts)
    assert 50 < len(set(expected)) < 130
    actual = rows(
        near_duplicates(made_up.documents(spark, texts)), "doc_id", "component_id"
    )
    assert sorted(actual) == list(enumerate(expected))


@pytest.mark.parametrize(
    "payload, is_aloof, sizes",
    [("'usual'", "false", {2, 2998}), ("string(id)", "id >= 2", {1, 2})],
    ids=["copies", "strangers"],
)
def test_skewed_group_requires_only_linear_work(
    spark, monkeypatch, payload, is_aloof, sizes
):
    monkeypatch.setattr(group_links, "BLOCK_ROWS", 50)
    payload_count = spark.sparkContext.accumulator(0)

    def build_comparator(payloads):
        payload_count.add(len(payloads))
        values = payloads.to_numpy(zero_copy_only=False)
        return lambda left, right: values[left] == values[right]

    members_df = spark.range(3000).selectExpr(
        "0L AS group",
        "id AS node",
        f"IF(id < 2, 'odd', {payload}) AS payload",
        "id AS centrality",
        f"{is_aloof} AS is_aloof",
    )
    edges = rows(
        group_links.find_spanning_edges(
            members_df, group_links.PairComparator(build_comparator, 1)
        )
    )
    assert set(map(len, brute_force.connected_components(edges))) == sizes
    assert payload_count.value < 2.1 * 3000


def test_pages_sharing_a_template_need_no_tile_comparisons(spark, monkeypatch):
    monkeypatch.setattr(group_links, "BLOCK_ROWS", 8)
    tile_counts = []
    original_remaining_tiles = group_links._remaining_tiles

    def spy_remaining_tiles(compared):
        tiles, count = original_remaining_tiles(compared)
        tile_counts.append(count)
        return tiles, count

    monkeypatch.setattr(group_links, "_remaining_tiles", spy_remaining_tiles)
    unique_suffixes = [
        " ".join(f"w{n}x{k}" for k in range(18 + n % 30)) for n in range(300)
    ]
    docs = made_up.documents(
        spark, [f"{made_up.random_text(1, 100)} {suffix}" for suffix in unique_suffixes]
    )
    assert near_duplicates(docs).filter("kept").count() == 300
    assert tile_counts == [0, 0]

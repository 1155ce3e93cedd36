import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from placelink.llm import alignment, seeds
from placelink.llm.chaining import align_chain, find_collinear_chains
from placelink.llm.passages import remove_passages, repeated_passages
from tests.brute_force import group_by_key
from tests.helpers import row_multiset, rows
from tests.llm import brute_force, made_up
from tests.llm.made_up import apply_random_edits, random_text, words

EXACT = random_text(1, 50)
FUZZY = random_text(2, 200)
SPLIT = words(3, 56)
SHORT = random_text(4, 49)

TEXTS = {
    "exact source": f"{random_text(10, 40)} {EXACT} {random_text(11, 70)}",
    "fuzzy source": f"{FUZZY} {random_text(12, 30)} {SHORT}",
    "head": f"{random_text(13, 20)} {' '.join(SPLIT[:45])} {random_text(14, 20)}",
    "tail": f"{random_text(15, 20)} {' '.join(SPLIT[11:])} {random_text(16, 20)}",
    "split source": f"{random_text(17, 20)} {' '.join(SPLIT)}",
    "echo source": "echo " * 90,
    "exact": f"é𠀀 {random_text(20, 100)}\n{EXACT.replace('an', 'AN').replace(' ', '  ')} stop",
    "fuzzy": f"{random_text(21, 33)} {apply_random_edits(FUZZY, 1, 10)} {random_text(22, 50)}",
    "split": f"{' '.join(SPLIT)} {random_text(23, 20)}",
    "twice": f"{EXACT} {random_text(24, 60)} {EXACT}",
    "echo": "echo " * 90,
    "short": f"{random_text(25, 30)} {SHORT} {random_text(26, 30)}",
    "repeats itself": f"{random_text(27, 60)} {random_text(27, 60)}",
}


@pytest.fixture(scope="module")
def planted(spark):
    docs = made_up.documents(spark, [*TEXTS.values(), None]).withColumn(
        "spans", lit("own")
    )
    return docs, repeated_passages(docs)


def test_finds_injected_passages_without_false_positives(planted):
    passages = planted[1].toArrow().to_pylist()
    names = list(TEXTS)
    brute_force.assert_sound_and_complete(dict(enumerate(TEXTS.values())), passages)
    matches_by_doc = group_by_key(
        (names[p["doc_id"]], (names[p["source_id"]], p["n_words"], p["edits"]))
        for p in passages
    )
    ((source, n_words, edits),) = matches_by_doc.pop("fuzzy")
    assert source == "fuzzy source" and n_words > 190 and 0 < edits <= 10
    assert matches_by_doc == {
        "exact": [("exact source", 50, 0)],
        "twice": [("exact source", 50, 0)] * 2,
        "split": [("split source", 56, 0)],
        "echo": [("echo source", 90, 0)],
        "repeats itself": [("repeats itself", 60, 0)],
    }


def replace_words(passage: list[str], positions) -> str:
    return " ".join(
        f"other{n}" if n in positions else word for n, word in enumerate(passage)
    )


def make_edited_copies(count: int) -> list[tuple[str, str]]:
    """Generate synthetic passages of 50 to 100 words, each paired with an edited copy."""
    pairs = []
    for n in range(count):
        rng = random.Random(n)
        size = rng.randint(50, 100)
        passage = words(1000 + n, size)
        inner_positions = range(4, size - 4)
        edited_middle = apply_random_edits(" ".join(passage[4:-4]), n, size // 5)
        copies = [
            replace_words(passage, inner_positions[:: rng.choice([5, 8, 10])]),
            replace_words(passage, rng.sample(inner_positions, size // 5)),
            replace_words(passage, inner_positions[::2][: size // 5]),
            " ".join([*passage[:4], edited_middle, *passage[-4:]]),
        ]
        edited = copies[n % 4].split()
        if len(edited) >= 50 and brute_force.is_within_edit_distance(
            edited, passage, len(edited) // 5
        ):
            pairs.append((" ".join(passage), copies[n % 4]))
    return pairs


def test_finds_complete_passages_up_to_max_edit_rate(spark):
    injected = [passage for pair in make_edited_copies(400) for passage in pair]
    texts = [
        f"{random_text(3000 + n, 30)} {p} {random_text(5000 + n, 30)}"
        for n, p in enumerate(injected)
    ]
    passages = repeated_passages(made_up.documents(spark, texts)).toArrow().to_pylist()
    brute_force.assert_sound_and_complete(dict(enumerate(texts)), passages)
    spans_by_doc = group_by_key(
        (p["doc_id"], texts[p["doc_id"]][p["start"] : p["end"]]) for p in passages
    )
    fully_matched = [
        any(injected[n] in span for span in spans_by_doc[n])
        for n in range(1, len(texts), 2)
    ]
    assert sum(fully_matched) == len(fully_matched) > 350


def test_finds_source_of_edited_copy_despite_earlier_partial_matches(spark):
    # Synthetic texts. The first contains every seed of the last copy but exceeds the edit limit.
    passage = words(5, 50)
    texts = [" ".join([*passage[:10], *words(6, 28), *passage[38:]]), " ".join(passage)]
    texts += [TEXTS["head"], TEXTS["tail"], TEXTS["split source"]]
    texts += [replace_words(SPLIT, [28]), replace_words(passage, range(10, 38, 3))]
    matches = repeated_passages(made_up.documents(spark, texts))
    matches = rows(matches.select("doc_id", "source_id", "n_words", "edits"))
    assert sorted(matches) == [(5, 4, 56, 1), (6, 1, 50, 10)]


def test_deduplicates_within_document_keeping_first_occurrence(spark):
    # Synthetic texts with exact, fuzzy and word-level repetition.
    exact_block = random_text(7, 60)
    fuzzy_source = random_text(8, 60)
    fuzzy_copy = replace_words(fuzzy_source.split(), range(5, 55, 8))
    texts = [
        " ".join([exact_block] * 4),
        f"{fuzzy_source} and {fuzzy_copy}",
        "tick tock " * 200,
        "again " * 300,
    ]
    docs = made_up.documents(spark, texts)
    passages = repeated_passages(docs)
    brute_force.assert_sound_and_complete(
        dict(enumerate(texts)), passages.toArrow().to_pylist()
    )
    remaining = [
        text.split() for _, text in sorted(rows(remove_passages(docs, passages)))
    ]
    assert remaining == [
        exact_block.split(),
        [*fuzzy_source.split(), "and"],
        ["tick", "tock"] * 25,
        ["again"] * 50,
    ]


def test_remove_passages_preserves_sources_and_other_columns(planted):
    cleaned = sorted(rows(remove_passages(*planted)))
    texts = dict(zip([*TEXTS, "null"], (text for _, text, _ in cleaned)))
    assert {spans for *_, spans in cleaned} == {"own"} and texts["null"] is None
    assert texts["exact"] == f"é𠀀 {random_text(20, 100)}\n stop"
    assert texts["twice"] == f" {random_text(24, 60)} "
    assert all(texts[name] == text for name, text in TEXTS.items() if "source" in name)


def test_remove_passages_handles_overlaps_edge_case_ids_and_empty_input(spark):
    input_rows = [
        (1, "abcdefgh"),
        (1, "abcdefgh"),
        (2, None),
        (3, "whole"),
        (None, "no id"),
    ]
    docs = spark.createDataFrame(input_rows, "doc_id int, text string")
    spans = [(1, 1, 5), (1, 2, 3), (1, 4, 6), (2, 0, 1), (None, 0, 2)]
    passages = spark.createDataFrame(spans, "doc_id long, start long, end long")
    assert row_multiset(remove_passages(docs, passages)) == Counter(
        [(1, "agh")] * 2 + input_rows[2:]
    )
    assert row_multiset(remove_passages(docs, passages.limit(0))) == Counter(input_rows)
    assert remove_passages(docs.limit(0), passages).isEmpty()


@given(st.dictionaries(st.integers(0, 60), st.integers(0, 60), min_size=1))
def test_first_chain_has_highest_score(matches):
    def gap_cost(a, b):
        return 0.25 * (b[0] - a[0] + b[1] - a[1])

    anchors, best_scores = sorted(matches.items()), {}
    for b in anchors:
        best_scores[b] = 8 + max(
            [
                0,
                *(
                    score - gap_cost(a, b)
                    for a, score in best_scores.items()
                    if a[1] < b[1]
                ),
            ]
        )
    chains = list(find_collinear_chains(anchors, 8, 0.25))
    assert sorted(sum(chains, [])) == anchors
    assert all(
        a[0] < b[0] and a[1] < b[1] for chain in chains for a, b in pairwise(chain)
    )
    assert 8 * len(chains[0]) - gap_cost(chains[0][0], chains[0][-1]) == max(
        best_scores.values()
    )


@settings(deadline=None)
@given(st.integers(0, 10_000), st.integers(0, 40))
def test_alignment_never_underestimates_edit_distance(seed, n_edits):
    source = words(seed, 12) * 2 + words(seed + 1, 100)
    edited = apply_random_edits(" ".join(source), seed, n_edits).split()
    first_pos = {
        ngram: y
        for y, ngram in reversed(list(enumerate(brute_force.ngrams(source, 4))))
    }
    anchors = [
        (x, first_pos[ngram])
        for x, ngram in enumerate(brute_force.ngrams(edited, 4))
        if ngram in first_pos
    ]
    for chain in find_collinear_chains(anchors, 4, 0.1):
        for start, end, source_start, source_end, edits in align_chain(
            edited, source, chain, 5
        ):
            assert 5 * edits <= end - start
            assert brute_force.is_within_edit_distance(
                edited[start:end], source[source_start:source_end], edits
            )


def test_seeds_map_to_first_occurrence_across_chunks_and_are_grouped_by_document(
    spark, monkeypatch
):
    monkeypatch.setattr(seeds, "CHUNK_BYTES", 500)
    texts = {
        -n: f"{random_text(n, 9)} {random_text(99 + n % 3, 7)} {random_text(n, n % 2 * 5)}"
        for n in range(30)
    }
    ngram_index = group_by_key(
        (tuple(text.split()[x : x + 4]), (doc_id, x))
        for doc_id, text in texts.items()
        for x in range(len(text.split()) - 3)
    )
    expected = [
        (*pos, *min(postings))
        for postings in ngram_index.values()
        if len(postings) > 1
        for pos in postings
    ]
    docs = made_up.documents(spark, [*texts.items(), (1, "")])
    seed_rows = rows(
        seeds.find_shared_seeds(docs, seeds.PassageSearchConfig()),
        "doc_id",
        "x",
        "source_id",
        "y",
    )
    assert len(seed_rows) == len(texts)
    assert sorted(
        (n, *seed) for n, *arrays in seed_rows for seed in zip(*arrays)
    ) == sorted(expected)


def test_search_cleans_up_shuffle_files_without_waiting_for_gc(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).glob("*/shuffle_*")
        }

    docs = made_up.documents(
        spark, [f"{random_text(n, 300)} {EXACT}" for n in range(100, 140)]
    )
    docs = docs.localCheckpoint()
    files_before = list_shuffle_files()
    passages = repeated_passages(docs)
    assert {p.doc_id for p in passages.collect()} == set(range(1, 40))
    assert not list_shuffle_files() - files_before


def test_skips_edit_distance_when_word_overlap_is_too_low(monkeypatch):
    # Highly repetitive synthetic text, in which nearly every seed matches many others.
    target, source = (
        ["the"] * 20 + [filler] * 30 + ["of"] * 20 for filler in ("this", "that")
    )
    monkeypatch.setattr(alignment, "_distance_steps", None)
    assert (
        alignment.find_passages_between(
            target, source, [(0, 0), (66, 66)], seeds.PassageSearchConfig()
        )
        == []
    )

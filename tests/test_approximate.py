"""Check approximate queries against brute-force results, within their documented error bounds."""

import math
from statistics import median

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placelink.functions.code_points import CodePointBatch
from placelink.functions.jaro_winkler import score_texts
from placelink.operators import similarity_join
from placelink.plans import approximate, proposals
from placelink.plans.matching import KINDS
from placelink.sources.tables import ParquetFolder
from tests import brute_force, made_up
from tests.helpers import run_reference_sql, rows


@pytest.fixture(params=["sample_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def keys_by_table(data_dir) -> dict[str, list[tuple]]:
    key_rows = rows(run_reference_sql("normalize_names", data_dir))
    return brute_force.group_by_key(
        (table, (row_id, key)) for table, row_id, key in key_rows if key
    )


def scored_proposals(data_dir) -> list[tuple]:
    verdicts = dict(
        rows(pq.read_table(f"{data_dir}/candidate_pairs.parquet"), "pair_id", "verdict")
    )
    scores = rows(run_reference_sql("score_pairs", data_dir))
    return [
        (pair_id, verdicts[pair_id], score)
        for pair_id, score in scores
        if score is not None
    ]


def assert_near_quantile(value, values, quantile):
    assert value in values
    assert sum(v < value for v in values) / len(values) <= quantile + 0.005
    assert sum(v <= value for v in values) / len(values) >= quantile - 0.005


def test_approximate_matches_are_independent_of_table_size(
    spark, tmp_path, monkeypatch
):
    words = made_up.similar_words(5, 600)

    def find_pairs(size: int) -> set:
        names = [(n, n, word) for n, word in enumerate(words[:size])]
        input_dir = made_up.write_tables(
            tmp_path / str(size), dnb_name=names, gaz_name=names
        )
        pairs = rows(approximate.approx_match_variant_names(spark, input_dir))
        return {pair for pair in pairs if max(pair[:2]) < 400}

    small_table_pairs = find_pairs(400)
    monkeypatch.setattr(similarity_join, "_DEEPER_FROM", 0)
    assert find_pairs(600) == small_table_pairs


def test_unmatched_prefixes_generate_few_candidate_pairs(
    spark, sample_dir, tmp_path, monkeypatch
):
    records = rows(
        pq.read_table(f"{sample_dir}/dnb_meta.parquet"), "id", "dnb_id", "pref_name"
    )
    input_dir = made_up.write_tables(
        tmp_path,
        dnb_meta=[
            (n, dnb_id, name if n % 5 else f"~{name}") for n, dnb_id, name in records
        ],
        gaz_meta=rows(pq.read_table(f"{sample_dir}/gaz_meta.parquet")),
    )
    pair_counts = []

    def similar_keys_spy(*args):
        result = similarity_join.similar_keys(*args)
        pair_counts.append(result.pairs.count())
        return result

    monkeypatch.setattr(approximate, "similar_keys", similar_keys_spy)
    approximate.approx_nearest_place(spark, input_dir)
    assert 0 < sum(pair_counts) < len(records)


def test_nearest_places_are_within_tolerance(spark, data_dir):
    keys = keys_by_table(data_dir)
    places = dict(keys["gaz_meta"])
    records = dict(sorted(keys["dnb_meta"]))
    texts = CodePointBatch(pa.array([*records.values(), *places.values()], pa.string()))
    record, place = np.indices((len(records), len(places)))
    all_scores = score_texts(texts, record.ravel(), place.ravel() + len(records))
    best_scores = all_scores.reshape(record.shape).max(axis=1, initial=0)

    actual = sorted(rows(approximate.nearest_places(ParquetFolder(spark, data_dir))))
    assert [row[0] for row in actual] == list(records)
    for (_, place, score), key, best in zip(actual, records.values(), best_scores):
        assert score == (
            None if place is None else brute_force.jaro_winkler(key, places[place])
        )
        assert best < 0.9 or best - score <= (0 if best == 1 else 0.02)
    score_errors = best_scores - [score or 0 for *_, score in actual]
    assert not any(score_errors > 0.1)


def test_name_profile(spark, data_dir):
    table_keys = keys_by_table(data_dir)
    profiles = rows(approximate.approx_name_profile(spark, data_dir))
    assert len(profiles) == 4
    for table, n_keys, n_non_ascii, max_length, n_distinct, p50, p99 in profiles:
        keys = [key for _, key in table_keys[table]]
        lengths = list(map(len, keys))
        assert (n_keys, max_length) == (len(keys), max(lengths, default=None))
        assert n_non_ascii == sum(not key.isascii() for key in keys)
        assert n_distinct == pytest.approx(len(set(keys)), rel=0.05, abs=2)
        if keys:
            assert_near_quantile(p50, lengths, 0.5)
            assert_near_quantile(p99, lengths, 0.99)
        else:
            assert (n_distinct, p50, p99) == (0, None, None)


def test_score_quantiles(spark, data_dir):
    labels = {True: "confirmed", False: "rejected", None: "open"}
    scores = brute_force.group_by_key(
        (labels[verdict], score) for _, verdict, score in scored_proposals(data_dir)
    )
    quantiles = rows(proposals.approx_score_quantiles(spark, data_dir))
    assert {row[:2] for row in quantiles} == {
        (s, pct) for s in scores for pct in proposals.PERCENTILES
    }
    for label, pct, n_pairs, score in quantiles:
        assert n_pairs == len(scores[label])
        assert_near_quantile(score, scores[label], pct / 100)


def test_stratified_sample_is_uniform_and_deterministic(spark, data_dir):
    eligible = brute_force.group_by_key(
        (
            max(band for band in range(80, 101, 5) if score >= band / 100),
            (pair_id, score),
        )
        for pair_id, verdict, score in scored_proposals(data_dir)
        if verdict is None and score >= 0.8
    )
    sample = rows(proposals.review_sample(spark, data_dir))
    strata = brute_force.group_by_key(
        ((band, n), (pair_id, score)) for pair_id, band, score, n in sample
    )
    assert set(strata) == {(band, len(pairs)) for band, pairs in eligible.items()}
    for (band, n), pairs in strata.items():
        assert len(set(pairs) & set(eligible[band])) == len(pairs) == min(n, 100)
        median_id = median(pair_id for pair_id, _ in eligible[band])
        assert n < 200 or 25 <= sum(pair_id < median_id for pair_id, _ in pairs) <= 75

    repartitioned_df = ParquetFolder(spark, data_dir)["candidate_pairs"].repartition(
        7, "place_name"
    )
    assert sorted(rows(proposals.sample_by_band(repartitioned_df))) == sorted(sample)


def test_candidate_pair_edit_distances(spark, hostile_dir):
    key_pairs = rows(
        run_reference_sql("keyed_proposals", hostile_dir),
        "pair_id",
        "record_key",
        "place_key",
    )
    distances = {
        row[0]: row[1:]
        for row in rows(proposals.pair_edit_distances(spark, hostile_dir))
    }
    spellcheck = dict(rows(proposals.pair_spellcheck_distance(spark, hostile_dir)))
    assert len(distances) == len(spellcheck) == len(key_pairs)
    for pair_id, a, b in key_pairs:
        if a is None or b is None:
            assert {*distances[pair_id], spellcheck[pair_id]} == {None}
            continue
        expected = [
            brute_force.edit_distance(a, b, mode)
            for mode in ("none", "adjacent", "any")
        ]
        hamming = sum(x != y for x, y in zip(a, b)) if len(a) == len(b) else None
        assert distances[pair_id] == (*expected, hamming)
        assert 10 * expected[0] <= spellcheck[pair_id] <= 100 * expected[0]

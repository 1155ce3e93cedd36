from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, spark_partition_id

from placelink.functions.measures import JARO_WINKLER, LEVENSHTEIN, Measure
from placelink.operators import similarity_join as join_limits
from placelink.operators import tile_search
from placelink.operators.similarity_join import Search, similar_keys, similarity_join
from tests import brute_force, made_up
from tests.helpers import row_multiset, executed_plan, count_shuffled_rows

WORDS = [*made_up.similar_words(3, 260), *made_up.EDGE_CASE_NAMES]
LEFT = WORDS[::2] + WORDS[-60:]
RIGHT = WORDS[1::2] + WORDS[-60:]
SCORERS = {
    JARO_WINKLER: brute_force.jaro_winkler,
    LEVENSHTEIN: brute_force.levenshtein_similarity,
}


@cache
def all_pairs(measure: Measure = JARO_WINKLER) -> list[tuple]:
    return [
        (i, j, SCORERS[measure](a, b))
        for i, a in enumerate(LEFT)
        for j, b in enumerate(RIGHT)
        if a and b
    ]


def expected_pairs(threshold: float, measure: Measure = JARO_WINKLER) -> Counter:
    return Counter(pair for pair in all_pairs(measure) if pair[2] >= threshold)


@pytest.fixture(scope="module")
def sides(spark):
    return [
        spark.createDataFrame(pa.table({id_col: range(len(keys)), "key": keys}))
        for id_col, keys in (("i", LEFT), ("j", RIGHT))
    ]


@pytest.fixture(autouse=True)
def few_tiles_are_small(monkeypatch):
    """Lower the small-tile limit so the test data exercises both search code paths."""
    monkeypatch.setattr(tile_search, "_SMALL_TILE_PAIRS", 150)


def run_similarity_join(sides, spec: Search) -> Counter:
    return row_multiset(similarity_join(*sides, spec), "i", "j", "score")


@pytest.mark.parametrize("threshold", [0, 0.3, 0.7, 0.75, 0.8, 0.9, 0.98, 1])
def test_join_has_no_missing_or_duplicate_pairs(sides, threshold):
    assert run_similarity_join(sides, Search(threshold)) == expected_pairs(threshold)


@pytest.mark.parametrize(
    "threshold, depth", [(0, 2), (0.8, 2), (0.95, 2), (0.8, 3), (1, 3)]
)
def test_depth_does_not_change_the_result(sides, threshold, depth):
    assert run_similarity_join(sides, Search(threshold, depth=depth)) == expected_pairs(
        threshold
    )


def test_skewed_key_pairs_are_distributed_across_partitions(spark):
    left_df, right_df = (
        spark.range(900).selectExpr(
            f"id AS {id_col}", "if(id < 600, 'Neustadt', NULL) AS key"
        )
        for id_col in "ij"
    )
    joined_df = similarity_join(left_df, right_df, Search(0.8)).withColumn(
        "task", spark_partition_id()
    )
    table = joined_df.select("i", "j", "task").toArrow()
    assert len(row_multiset(table, "i", "j")) == len(table) == 600 * 600
    assert max(row_multiset(table, "task").values()) < 0.45 * len(table)


def test_tiles_can_span_arrow_batches(spark, sides, monkeypatch):
    for limit_name in ("_KEYS_PER_RUN", "_TESTS_PER_STEP", "_PAIRS_PER_BATCH"):
        monkeypatch.setattr(tile_search, limit_name, 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        assert run_similarity_join(sides, Search(0.8)) == expected_pairs(0.8)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_levenshtein_similarity(sides, threshold):
    assert run_similarity_join(sides, Search(threshold, LEVENSHTEIN)) == expected_pairs(
        threshold, LEVENSHTEIN
    )


def test_measure_without_pruning_bound_scores_all_pairs(sides):
    same_length = Measure(
        lambda a, b: (length(a) == length(b)).cast("double"), lambda *_: 0
    )
    expected = [(i, j, 1.0) for i, j, _ in all_pairs() if len(LEFT[i]) == len(RIGHT[j])]
    assert run_similarity_join(sides, Search(1, same_length)) == Counter(expected)


def test_within_columns_act_as_equi_join_keys(sides):
    keyed_dfs = [df.withColumn("part", df[0] % 3) for df in sides]
    expected = [pair for pair in expected_pairs(0.8) if pair[0] % 3 == pair[1] % 3]
    assert run_similarity_join(keyed_dfs, Search(0.8, within=("part",))) == Counter(
        expected
    )


@pytest.mark.parametrize("measure", SCORERS)
def test_left_side_can_raise_threshold_per_key(sides, measure):
    left_df = sides[0].selectExpr("*", "double(length(key) % 4 * 0.3) AS at_least")
    thresholds = (0.5, 0.5, 0.6, 0.9)
    expected = [
        pair
        for pair in all_pairs(measure)
        if pair[2] >= thresholds[len(LEFT[pair[0]]) % 4]
    ]
    assert run_similarity_join([left_df, sides[1]], Search(0.5, measure)) == Counter(
        expected
    )


def test_ordered_join_keeps_only_pairs_in_key_order(sides):
    expected = [pair for pair in expected_pairs(0.8) if LEFT[pair[0]] <= RIGHT[pair[1]]]
    assert run_similarity_join(sides, Search(0.8, ordered=True)) == Counter(expected)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_lossy_join_keeps_exact_matches_without_false_positives(sides, depth):
    assert (
        expected_pairs(1)
        <= run_similarity_join(sides, Search(0.8, depth=depth, max_skips=0))
        < expected_pairs(0.8)
    )


@pytest.mark.parametrize("empty_side", [0, 1])
def test_empty_side_returns_no_matches(sides, empty_side):
    input_dfs = [
        df.limit(0) if side == empty_side else df for side, df in enumerate(sides)
    ]
    assert not run_similarity_join(input_dfs, Search(0.8))


def test_plan_has_single_shuffle_and_no_cartesian_product(sides):
    plan = executed_plan(similar_keys(*sides, Search(0.8)).pairs)
    assert plan.count("Exchange") == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_high_threshold_search_does_not_replicate_keys_that_fit_one_tile(
    spark, monkeypatch
):
    keys_df = spark.range(240).selectExpr("concat('Neustadt ', id) AS key")
    baseline_count = count_shuffled_rows(
        similar_keys(keys_df, keys_df, Search(0.98)).pairs
    )
    monkeypatch.setattr(join_limits, "TILE_SIDE", 240)
    assert (
        count_shuffled_rows(similar_keys(keys_df, keys_df, Search(0.98)).pairs)
        == baseline_count
    )

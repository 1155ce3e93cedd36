import logging

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from placelink.functions.measures import Measure, levenshtein_similarity
from placelink.plans import matching
from placelink.plans.matching import META, NAMES
from placelink.plans.merges import merge_place_dump
from placelink.sources.store import open_working_store
from placelink.sources.tables import ParquetFolder
from tests.brute_force import edit_distance
from tests.helpers import row_multiset, run_reference_sql, rows


@pytest.fixture
def store(spark, tmp_path, hostile_dir):
    return open_working_store(spark, str(tmp_path / "store"), hostile_dir)


@pytest.fixture
def deliveries(spark, hostile_dir):
    return ParquetFolder(spark, hostile_dir)


def collect_matches(snapshot, kind):
    matches = snapshot[kind.table].toArrow()
    assert len(set(rows(matches, "id"))) == len(matches)
    assert set(rows(matches, "dleven", "edit", "hamm", "leven", "osa")) <= {(None,) * 5}
    return row_multiset(matches, *kind.row_ids, "jarow")


def test_replace_matches_overwrites_only_requested_kind(store):
    initial = store.snapshot()
    first = matching.replace_matches(store, threshold=0.800004)
    second = matching.replace_matches(store, [META], 1.5)
    assert min(score for *_, score in collect_matches(first, META)) == 0.8
    assert not collect_matches(second, META)
    assert collect_matches(second, NAMES) == collect_matches(first, NAMES)
    assert initial.segments.items() <= second.segments.items()


def test_merge_drops_stale_matches(store, deliveries):
    matching.replace_matches(store, [META])
    assert META.table not in merge_place_dump(store, deliveries["gaz_dump"])
    with pytest.raises(LookupError):
        matching.append_new_matches(store, META)


def test_incremental_matching_fails_after_input_is_overwritten(store):
    snapshot = matching.replace_matches(store, [META])
    store.commit(snapshot, overwrite={"gaz_meta": snapshot["gaz_meta"]})
    with pytest.raises(LookupError, match="rewritten"):
        matching.append_new_matches(store, META)


def test_checkpointed_matching_resumes_and_publishes_atomically(store, monkeypatch):
    previous_matches = collect_matches(matching.replace_matches(store, [NAMES]), NAMES)
    join_calls = []
    original_join = matching.similarity_join
    monkeypatch.setattr(
        matching,
        "similarity_join",
        lambda *args: join_calls.append(1) or original_join(*args),
    )

    assert not matching.match_with_checkpoints(
        store, NAMES, 0.9, n_parts=3, max_parts=2
    )
    assert collect_matches(store.snapshot(), NAMES) == previous_matches
    assert matching.match_with_checkpoints(store, NAMES, 0.9, n_parts=3)
    final = store.snapshot()
    assert matching.match_with_checkpoints(store, NAMES, 0.9, n_parts=3)
    assert len(join_calls) == 3 and store.snapshot() == final
    assert sorted(collect_matches(final, NAMES).elements()) == sorted(
        m for m in previous_matches if m[2] >= 0.9
    )


def test_adds_edit_distances_to_stored_matches(spark, hostile_dir):
    keys = {
        row[:2]: row[2]
        for row in rows(run_reference_sql("normalize_names", hostile_dir))
    }
    result = matching.measure_stored_matches(spark, hostile_dir).toArrow()
    assert row_multiset(result, *META.row_ids, "jarow") == row_multiset(
        run_reference_sql("match_preferred_names", hostile_dir)
    )
    actual = {
        (keys["dnb_meta", record], keys["gaz_meta", place], *distances)
        for record, place, *distances in rows(
            result, *META.row_ids, "leven", "dleven", "hamm", "edit"
        )
    }
    for a, b, leven, dleven, hamm, edit in actual:
        assert (leven, dleven) == (edit_distance(a, b), edit_distance(a, b, "any"))
        assert (hamm is None, edit == 0) == (len(a) != len(b), a == b)


def test_resume_and_append_require_same_similarity_measure(store):
    def make_prefix_measure(length: int) -> Measure:
        return Measure(
            lambda a, b: (a.substr(1, length) == b.substr(1, length)).cast("double")
        )

    def match_next_part(measure: Measure) -> bool:
        return matching.match_with_checkpoints(
            store, META, n_parts=2, max_parts=1, measure=measure
        )

    assert [match_next_part(make_prefix_measure(length)) for length in (1, 3, 3)] == [
        False,
        False,
        True,
    ]
    assert (
        matching.append_new_matches(store, META, measure=make_prefix_measure(3))
        == store.snapshot()
    )
    with pytest.raises(ValueError, match="another"):
        matching.append_new_matches(store, META)


def test_each_name_is_normalized_once(spark, deliveries):
    n_normalized = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def normalize_spy(names: pa.Array) -> pa.Array:
        n_normalized.add(len(names))
        return names

    assert matching.find_matches(deliveries, META, normalize=normalize_spy).count() > 0
    assert n_normalized.value == sum(deliveries[table].count() for table in META.inputs)

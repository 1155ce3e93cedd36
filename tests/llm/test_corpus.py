import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from placelink.llm import corpus
from placelink.llm.batches import iter_groups
from placelink.llm.words import Words
from tests.helpers import executed_plan, rows
from tests.llm import brute_force


def test_in_small_batches_limits_batch_size_without_modifying_caller_session(spark):
    @corpus.in_small_batches
    def get_max_batch_size(docs):
        sizes = docs.mapInArrow(
            lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
            "size long",
        )
        return docs.selectExpr(f"{max(rows(sizes))[0]} AS size").distinct()

    original_conf = spark.conf.getAll
    result = get_max_batch_size(
        spark.range(0, 100, 1, 1).selectExpr("repeat('x', 100000) AS text")
    )
    assert rows(result)[0][0] < 2 * corpus.BATCH_BYTES
    assert result.sparkSession is spark and spark.conf.getAll == original_conf


def test_bloom_prefilter_limits_exclusion_join_to_candidates(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    excluded_df = docs.filter("doc_id % 100 = 0").select("doc_id")
    candidates_df = docs.filter(corpus.bloom_prefilter(excluded_df, docs["doc_id"]))
    assert 50 <= candidates_df.count() < 150 and "Exchange" not in executed_plan(
        candidates_df
    )
    remaining_ids = rows(corpus.exclude_documents(docs, excluded_df), "doc_id")
    assert sorted(remaining_ids) == [(n,) for n in range(5000) if n % 100]


@given(st.lists(st.text("aZ \t\n\x00É𠀀"), min_size=1))
def test_word_tokenization_matches_regex_reference(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    decoded = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    words_per_text = [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_per_text == list(map(brute_force.words, texts))


@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 20)))
def test_iter_groups_yields_complete_groups_across_batch_boundaries(keys, split_points):
    chunks = np.split(np.array(sorted(keys), int), sorted(split_points))
    groups = iter_groups([pa.record_batch({"key": chunk}) for chunk in chunks], ["key"])
    expected = [[key] * keys.count(key) for key in sorted(set(keys))]
    assert [group["key"].to_pylist() for group in groups] == expected

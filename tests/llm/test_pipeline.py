from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

import corpus_pipeline
from placelink.llm import queries
from placelink.llm.corpus import read_table
from tests.helpers import row_multiset, run_reference_sql, rows
from tests.llm import brute_force, made_up

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path, encode):
    pieces = corpus_pipeline.run(spark, sample_dir).toArrow().to_pylist()

    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet"), tmp_path / "benchmark.parquet"
    )
    reference_filters = [
        lambda: rows(queries.quality_scores(spark, sample_dir), "doc_id", "predicted"),
        lambda: rows(run_reference_sql("exact_copies", tmp_path), "doc_id", "kept"),
        lambda: rows(run_reference_sql("near_copies", tmp_path), "doc_id", "kept"),
        lambda: [
            (row[0], not row[-1])
            for row in rows(run_reference_sql("benchmark_overlap", tmp_path))
        ],
    ]
    for reference_filter in reference_filters:
        keep_by_id = dict(reference_filter())
        assert 0.8 * len(docs) < sum(keep_by_id.values()) < len(docs)
        docs = docs.filter(
            [bool(keep_by_id[doc_id]) for (doc_id,) in rows(docs, "doc_id")]
        )
        pq.write_table(docs, tmp_path / "documents.parquet")
    encoded_docs = [
        (doc_id, [*encode(text), 1]) for doc_id, text in rows(docs, "doc_id", "text")
    ]
    assert brute_force.assert_valid_packing(encoded_docs, pieces) > 0.99


def test_filters_preserve_full_rows_of_edge_case_documents(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda stage: stage(spark, docs, odd_corpus).toArrow(), FILTERS.values()
        )
    outputs = dict(zip(FILTERS, results))
    input_rows = row_multiset(docs)
    for table in outputs.values():
        assert table.column_names == docs.columns and row_multiset(table) < input_rows

    texts = sorted(text or "" for (text,) in rows(outputs["exact_dedup"], "text"))
    assert texts == sorted({text or "" for _, text in made_up.edge_case_documents()})
    assert rows(outputs["near_dedup"], "doc_id").count((None,)) == 3
    contaminated = {
        text for _, text, *_ in input_rows - row_multiset(outputs["decontamination"])
    }
    assert {"one two", "One\ttwo ", "a b c d", "a b c d e"} <= contaminated and len(
        contaminated
    ) == 5


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert not rows(corpus_pipeline.run(spark, empty_corpus))

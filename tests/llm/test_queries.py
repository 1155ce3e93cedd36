"""Test every query on sample tables, edge-case rows with conflicting columns, and empty tables."""

import hashlib
import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
import xxhash

from placelink.llm import queries
from tests.helpers import row_multiset, run_reference_sql, rows
from tests.llm import brute_force

QUERIES_WITH_SQL = [
    queries.near_copies,
    queries.benchmark_overlap,
    queries.url_verdicts,
    queries.exact_copies,
]
QUERIES_WITHOUT_SQL = [
    queries.passage_occurrences,
    queries.quality_scores,
    queries.secret_spans,
    queries.token_file_index,
    queries.language_model_scores,
    queries.packed_pieces,
]


@pytest.fixture(scope="module", params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request, spark):
    """Provide a corpus folder, its documents, and the query results, computed in a thread pool."""
    folder = request.getfixturevalue(request.param)
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, folder).toArrow(), query
            )
            for query in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL
        }
        yield SimpleNamespace(
            folder=folder,
            is_sample=request.param == "sample_dir",
            documents=rows(
                pq.read_table(f"{folder}/documents.parquet"), "doc_id", "text"
            ),
            result=lambda query: futures[query].result(),
        )


def in_fold(doc_id: int | None, fold: int, of: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % of == fold


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(corpus, query):
    expected = run_reference_sql(query.__name__, corpus.folder)
    actual = corpus.result(query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert row_multiset(actual) == row_multiset(expected)


def test_quality_scores(corpus):
    scored = rows(corpus.result(queries.quality_scores))
    assert Counter(row[:2] for row in scored) == Counter(
        (doc_id, in_fold(doc_id, 0, of=5)) for doc_id, _ in corpus.documents
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scored
    )
    if corpus.is_sample:
        labels = dict(
            rows(pq.read_table(f"{corpus.folder}/labels.parquet"), "doc_id", "quality")
        )
        for label in (0, 1):
            correct = [
                p == label
                for n, held_out, _, p in scored
                if held_out and labels.get(n) == label
            ]
            assert sum(correct) >= 0.9 * len(correct) > 0


def test_secret_spans(corpus):
    def expected_row(doc_id, text):
        spans = brute_force.find_base_secrets(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    actual = corpus.result(queries.secret_spans).drop_columns("spans")
    assert row_multiset(actual) == Counter(
        expected_row(*document) for document in corpus.documents
    )


def test_token_file_index(corpus, encode):
    def sort_key(document: tuple) -> tuple:
        doc_id, text = document
        text_hash = int.from_bytes(
            xxhash.xxh64_digest(text or "", seed=42), "big", signed=True
        )
        return doc_id is not None, doc_id or 0, text_hash

    ordered = sorted(corpus.documents, key=sort_key)
    encoded = [(doc_id, [*encode(text), 0]) for doc_id, text in ordered]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert row_multiset(corpus.result(queries.token_file_index)) == Counter(
        (doc_id, start, len(ids), brute_force.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    )


def test_passage_occurrences(corpus):
    texts = dict(
        sorted((n, text or "") for n, text in corpus.documents if n is not None)
    )
    occurrences = corpus.result(queries.passage_occurrences).to_pylist()
    duplicates = [row for row in occurrences if not row["kept"]]
    brute_force.assert_sound_and_complete(texts, duplicates)
    assert {
        (row["doc_id"], row["start"], row["end"]) for row in occurrences if row["kept"]
    } == {
        (row["source_id"], row["source_start"], row["source_end"]) for row in duplicates
    }


def test_language_model_scores(corpus):
    tokenized = [
        (n, in_fold(n, 2, of=7), [*brute_force.words(t), None])
        for n, t in corpus.documents
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1

    def expected_row(doc_id, held_out, tokens):
        baseline = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        return (
            doc_id,
            held_out,
            len(tokens),
            n_in_vocab,
            counts.total(),
            round(baseline, 5),
        )

    scored = rows(corpus.result(queries.language_model_scores))
    assert Counter((*row[:5], round(row[5], 5)) for row in scored) == Counter(
        expected_row(*document) for document in tokenized
    )
    assert all(
        -math.inf < score < 0 and perplexity > 1 for *_, score, perplexity in scored
    )
    if corpus.is_sample:
        beats_baseline = [
            score > baseline
            for _, held_out, *_, baseline, score, _ in scored
            if held_out
        ]
        assert sum(beats_baseline) >= 0.9 * len(beats_baseline) > 0


def test_packed_pieces(corpus, encode):
    documents = [(doc_id, [*encode(text), 1]) for doc_id, text in corpus.documents]
    fill_ratio = brute_force.assert_valid_packing(
        documents, corpus.result(queries.packed_pieces).to_pylist()
    )
    assert fill_ratio > 0.99 or not corpus.is_sample

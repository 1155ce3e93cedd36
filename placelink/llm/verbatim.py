"""Exact matching that complements seed chaining by finding verbatim repeats no alignment covers.

Seeds are matched only to their first occurrence. If earlier documents each contain part of a
passage, its seeds point to those, never to the first document that contains all of it. Such a
passage appears as a contiguous run of repeated seeds, some of which are still *open* (outside all
alignments). In these runs, every n-gram of ``min_words`` words is hashed and matched to its own
first occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, lit, row_number, struct

from placelink.llm.batches import (
    sizes_to_bounds,
    group_bounds,
    remaining_in_row,
    slice_text_batches,
)
from placelink.llm.corpus import hash_filter, bloom_prefilter
from placelink.llm.seeds import (
    PassageSearchConfig,
    group_by_document,
    one_per_seed,
    packed_schema,
    global_positions,
)
from placelink.llm.words import Words, ngram_hashes
from placelink.operators.skew import lookup_join
from placelink.workspace import materialize


def find_uncovered_repeats(
    texts: DataFrame,
    seeds: DataFrame,
    marked_seeds: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Find additional passages, given all shared ``seeds`` and the ``mark_open_seeds`` output."""

    def prefilter_texts(docs: DataFrame) -> DataFrame:
        return texts.filter(bloom_prefilter(docs.select("doc_id"), col("doc_id")))

    def is_open(batch: pa.RecordBatch, words: Words, hashes: np.ndarray) -> np.ndarray:
        seed_rows = one_per_seed(batch.drop_columns("text"))
        # Within a run of one repeated word, a seed may be numbered differently than in the source.
        may_be_numbered = _seed_start_mask(words, seed_rows) & (
            words.codes == np.roll(words.codes, 1)
        )
        is_new = ~(_seed_start_mask(words, seed_rows, "repeats") | may_be_numbered)
        n_open = _count_in_forward_window(
            _seed_start_mask(words, seed_rows, "uncovered"), config.min_words
        )
        return (_count_in_forward_window(is_new, config.min_distance + 1) == 0) & (
            n_open > 0
        )

    seed_runs = _filter_seeds_in_runs(
        marked_seeds.select("doc_id", "x", "repeats", "uncovered"), config
    )
    open_runs = materialize(seed_runs.filter("contains(uncovered, X'01')"))
    queries = materialize(
        _select_word_runs(
            prefilter_texts(open_runs).join(open_runs, "doc_id"), is_open, config
        )
    )

    may_be_query = hash_filter(queries.select("hash"))
    source_docs = materialize(
        _filter_seeds_in_runs(seeds.select("doc_id", "x"), config).drop("x")
    )
    candidates = _select_word_runs(
        prefilter_texts(source_docs),
        lambda _, words, hashes: may_be_query(hashes),
        config,
    )
    first_occurrence = F.min(struct("doc_id", "word", "start", "end")).alias("source")
    matched = lookup_join(
        queries, candidates.groupBy("hash").agg(first_occurrence), "hash"
    )
    is_earlier = f"source.doc_id < doc_id OR source.word + {config.min_words} <= word"
    repeats = matched.filter(is_earlier).selectExpr(
        "*", "source.doc_id AS source_id", "word - source.word AS diagonal"
    )
    diagonal_cols = ["doc_id", "source_id", "diagonal"]
    island = col("word") - row_number().over(
        Window.partitionBy(*diagonal_cols).orderBy("word")
    )
    n_words = count("*") + config.min_words - 1
    # Split a repeat within one document into segments that do not overlap their sources.
    segment = expr(
        f"IF(doc_id = source_id, word div (diagonal - {config.min_words - 1}), 0)"
    )
    merged = (
        repeats.withColumn("island", island)
        .groupBy(*diagonal_cols, "island", segment)
        .agg(
            F.min("word").alias("word"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            n_words.alias("n_words"),
            F.min("source.start").alias("source_start"),
            F.max("source.end").alias("source_end"),
            n_words.alias("source_words"),
        )
    )
    # Periodic text yields a repeat at every word. Those in the middle of a block add no coverage.
    block = expr(f"word div {config.min_words}")
    block_window = Window.partitionBy("doc_id", "source_id", block).orderBy("word")
    is_outer = (
        lag("word").over(block_window).isNull()
        | lead("word").over(block_window).isNull()
    )
    merged = merged.withColumn("is_outer", is_outer).filter(
        "is_outer OR doc_id != source_id"
    )
    return merged.withColumn("edits", lit(0))


def _filter_seeds_in_runs(seeds: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Keep the seeds in contiguous runs that are long enough to span a passage."""

    def filter_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(one_per_seed, batches):
            run_starts = np.flatnonzero(
                np.diff(global_positions(batch), prepend=-2) > 1
            )
            run_lengths = np.diff(run_starts, append=len(batch))
            yield group_by_document(
                batch.filter(np.repeat(run_lengths > config.min_distance, run_lengths))
            )

    return seeds.mapInArrow(filter_runs, packed_schema(*seeds.columns[1:]))


def _select_word_runs(
    texts: DataFrame,
    predicate: Callable[[pa.RecordBatch, Words, np.ndarray], np.ndarray],
    config: PassageSearchConfig,
) -> DataFrame:
    """Return the n-grams of ``min_words`` words selected by ``predicate(batch, words, hashes)``."""

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            hashes = ngram_hashes(words.hashes(), config.min_words)
            is_complete = remaining_in_row(words.bounds) >= config.min_words
            starts = np.flatnonzero(is_complete & predicate(batch, words, hashes))
            doc_index = words.text_at(starts)
            first_word = starts - words.bounds[doc_index]
            start, end = words.characters(
                batch["text"], doc_index, first_word, first_word + config.min_words
            )
            yield pa.record_batch(
                {
                    "hash": hashes[starts].view(np.int64),
                    "doc_id": batch["doc_id"].take(doc_index),
                    "word": first_word,
                    "start": start,
                    "end": end,
                }
            )

    return texts.mapInArrow(
        extract_ngrams, "hash long, doc_id long, word long, start long, end long"
    )


def _seed_start_mask(
    words: Words, seeds: pa.RecordBatch, flag_col: str | None = None
) -> np.ndarray:
    """Return a mask of the words where a seed starts, requiring ``flag_col`` to be set if given."""
    mask = np.zeros(len(words.codes), bool)
    doc_offsets = np.repeat(words.bounds[:-1], np.diff(group_bounds(seeds, ["doc_id"])))
    mask[doc_offsets + seeds["x"].to_numpy()] = (
        np.asarray(seeds[flag_col]) if flag_col else True
    )
    return mask


def _count_in_forward_window(mask: np.ndarray, width: int) -> np.ndarray:
    """Count the true values in the window of ``width`` elements starting at each position."""
    prefix_sums = sizes_to_bounds(np.pad(mask, (0, width - 1)))
    return prefix_sums[width:] - prefix_sums[:-width]

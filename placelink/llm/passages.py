"""Substring deduplication: find passages shared by documents, exactly or with scattered edits.

Seeds are joined to their first occurrence, so a passage in n documents produces n - 1 pairs and can
be removed from all but the first document. Each pair's seed matches are chained, and only the word
blocks around a chain are shuffled for alignment. The ``verbatim`` and ``seed_pairs`` modules
recover matches that the first-occurrence join can miss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from placelink.llm.alignment import find_passages_between, find_passages_within
from placelink.llm.batches import (
    to_binary_array,
    sizes_to_bounds,
    to_ragged_bytes,
    group_bounds,
    remaining_in_row,
    bounds_to_row_indices,
    slice_text_batches,
)
from placelink.llm.chaining import find_collinear_chains
from placelink.llm.corpus import (
    in_small_batches,
    bloom_prefilter,
    deduplicate_by_id,
    select_texts,
    with_shuffle_cleanup,
)
from placelink.llm.seed_pairs import build_pair_chains, find_shared_pairs
from placelink.llm.seeds import (
    PassageSearchConfig,
    mark_open_seeds,
    one_per_seed,
    find_shared_seeds,
)
from placelink.llm.verbatim import find_uncovered_repeats
from placelink.llm.words import Words, code_point_positions
from placelink.operators.skew import lookup_join, choose_partition_count
from placelink.workspace import materialize, materialize_with, scratch_scope

BLOCK_WORDS = 32

_CHAINS_PER_TASK = 200_000

_ALIGNED_COLUMNS = [
    *("doc_id", "start", "end", "n_words"),
    *("source_id", "source_start", "source_end", "source_words"),
    *("edits", "word"),
]


@in_small_batches
def repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage repeated from the same document or one with a smaller id.

    ``start`` and ``end`` are zero-based, end-exclusive code point offsets, and ``n_words`` counts
    whitespace-separated words. Matching is case-insensitive for A-Z. ``source_id``,
    ``source_start``, ``source_end`` and ``source_words`` describe the source passage, and ``edits``
    is an upper bound on the word-level edit distance. A span that partly matches several earlier
    documents may be reported against each. Within one document, the source ends before the repeat
    starts.

    Null, empty and short texts have no passages. Rows with a null id are ignored, and for duplicate
    ids only the text that sorts last is searched. Empty input returns no rows.
    """
    with scratch_scope() as persist_result:
        texts = deduplicate_by_id(with_shuffle_cleanup(select_texts(docs)))
        seeds = find_shared_seeds(texts, config, packed=True)
        passages = materialize(
            _find_passages_from_chains(_build_chains(seeds, config), texts, config)
        )
        unresolved_seeds = materialize(mark_open_seeds(seeds, passages, config))
        exact_repeats = find_uncovered_repeats(texts, seeds, unresolved_seeds, config)
        passages = passages.union(materialize(exact_repeats.select(*passages.columns)))
        shared_pairs = find_shared_pairs(
            seeds, mark_open_seeds(unresolved_seeds, passages, config), config
        )
        for match_all_docs in (False, True):
            with scratch_scope() as persist_pass_result:
                marked_seeds = mark_open_seeds(unresolved_seeds, passages, config)
                chains = build_pair_chains(
                    seeds, marked_seeds, config, match_all_docs, shared_pairs
                )
                passages = passages.union(
                    persist_pass_result(
                        _find_passages_from_chains(chains, texts, config)
                    )
                )
        return persist_result(_drop_nested_passages(passages).drop("word"))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the spans found by ``repeated_passages`` from ``text``, preserving all columns.

    Overlapping spans are removed once. Null texts stay null. Texts without a span are not shuffled,
    apart from Bloom filter false positives.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    spans = materialize(passages.groupBy(doc_id).agg(sorted_spans))
    might_have_spans = bloom_prefilter(spans.select("doc_id"), doc_id)
    cleaned_text_sql = """aggregate(spans, named_struct('kept', '', 'done', 0L),
        (state, span) -> named_struct(
            'kept', concat(state.kept, substr(row.text, state.done + 1, span.start - state.done)),
            'done', greatest(state.done, span.end)),
        state -> concat(state.kept, substr(row.text, state.done + 1)))"""
    candidate_docs = docs.filter(might_have_spans).select(
        doc_id, struct("*").alias("row")
    )
    cleaned_row = col("row").withField(
        "text", coalesce(expr(cleaned_text_sql), "row.text")
    )
    cleaned_docs = lookup_join(candidate_docs, spans, "doc_id", "left").select(
        cleaned_row.alias("row")
    )
    return docs.filter(~might_have_spans).union(cleaned_docs.select("row.*"))


def _find_passages_from_chains(
    chains: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    chains_with_id = chains.withColumn("chain", monotonically_increasing_id())
    chains, metrics = materialize_with(chains_with_id, chains=count("*"))
    n_partitions = choose_partition_count(
        texts.sparkSession, metrics["chains"] / _CHAINS_PER_TASK
    )
    return _align_chains(_add_excerpts(chains, texts, config, n_partitions), config)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage of the same document pair."""
    sort_keys = ["start", desc("end"), "edits", "source_start", "source_end"]
    pair_window = Window.partitionBy("doc_id", "source_id").orderBy(*sort_keys)
    max_prev_end = F.max("end").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev_end = passages.withColumn("reached", max_prev_end)
    return with_prev_end.filter("reached IS NULL OR reached < end").drop("reached")


def _build_chains(seeds: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Build the anchor chains that are long enough to span a passage.

    A document pair has at most one anchor per word of the ``doc_id`` document.
    """
    pair_keys = ["doc_id", "source_id"]
    positions_type = pa.list_(pa.int32())

    def extract_anchors(packed_seeds: pa.RecordBatch) -> pa.RecordBatch:
        seed_rows = one_per_seed(packed_seeds)
        doc_id, source_id, x, y = (column.to_numpy() for column in seed_rows.columns)
        valid_rows = np.flatnonzero((doc_id != source_id) | (y + config.min_words <= x))
        return seed_rows.take(
            valid_rows[np.lexsort((source_id[valid_rows], doc_id[valid_rows]))]
        )

    def chain_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, map(extract_anchors, batches)):
            batch = batch.filter(
                _select_anchors(batch, group_bounds(batch, pair_keys), config)
            )
            if not len(batch):
                continue
            points = list(
                zip(batch["x"].to_numpy().tolist(), batch["y"].to_numpy().tolist())
            )
            rows, all_xs, all_ys = [], [], []
            for start, end in pairwise(group_bounds(batch, pair_keys).tolist()):
                anchors = points[start:end]
                for chain in find_collinear_chains(
                    anchors, config.seed_words, config.gap_cost
                ):
                    xs, ys = zip(*chain)
                    if xs[-1] - xs[0] >= config.min_distance:
                        rows.append(start)
                        all_xs.append(xs)
                        all_ys.append(ys)
            ids = batch.select(pair_keys).take(pa.array(rows, pa.int64()))
            columns = [
                *ids.columns,
                pa.array(all_xs, positions_type),
                pa.array(all_ys, positions_type),
            ]
            yield pa.record_batch(columns, [*pair_keys, "xs", "ys"])

    schema = "doc_id long, source_id long, xs array<int>, ys array<int>"
    return seeds.select(*pair_keys, "x", "y").mapInArrow(chain_anchors, schema)


def _select_anchors(
    anchors: pa.RecordBatch, bounds: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """Return a mask of the anchors to chain.

    Pairs that cannot span a passage are dropped, and runs of consecutive anchors are thinned to a
    subset that covers the same words.
    """
    x = anchors["x"].to_numpy()
    y = anchors["y"].to_numpy()
    pair_indices = bounds_to_row_indices(bounds)
    is_consecutive = np.pad(
        (np.diff(x) == 1) & (np.diff(y) == 1) & (np.diff(pair_indices) == 0), 1
    )
    is_redundant = (
        is_consecutive[:-1] & is_consecutive[1:] & (x % config.seed_words != 0)
    )
    return (x[bounds[1:] - 1] - x[bounds[:-1]] >= config.min_distance)[
        pair_indices
    ] & ~is_redundant


def _add_excerpts(
    chains: DataFrame, texts: DataFrame, config: PassageSearchConfig, n_partitions: int
) -> DataFrame:
    """Add both sides' ``text`` around each chain, with its starting ``word`` and ``char`` offsets.

    The margins are wide enough to extend the shortest chain into a passage in either direction.
    """
    margin = config.min_words

    def explode_block_range(
        id_col: str, positions_col: str, is_source: bool
    ) -> DataFrame:
        first_block = f"greatest({positions_col}[0] - {margin}, 0) div {BLOCK_WORDS}"
        last_block = f"(element_at({positions_col}, -1) + {config.seed_words + margin - 1}) div {BLOCK_WORDS}"
        block_expr = f"explode(sequence({first_block}, {last_block})) AS block"
        side_exprs = [f"{is_source} AS is_source", f"{id_col} AS doc_id"]
        return chains.selectExpr("chain", *side_exprs, block_expr)

    def build_excerpt_columns(side_filter: Column, prefix: str) -> list[Column]:
        blocks = sort_array(
            collect_list(when(side_filter, struct("block", "char", "text")))
        )
        return [
            array_join(blocks["text"], "").alias(f"{prefix}text"),
            (blocks[0]["block"] * BLOCK_WORDS).alias(f"{prefix}word"),
            blocks[0]["char"].alias(f"{prefix}char"),
        ]

    required_blocks = explode_block_range("doc_id", "xs", False).union(
        explode_block_range("source_id", "ys", True)
    )
    join_keys = ["doc_id", "block"]
    block_keys = materialize(required_blocks.select(join_keys).distinct())
    might_be_required = bloom_prefilter(block_keys, *map(col, join_keys))
    candidate_texts = texts.filter(
        bloom_prefilter(block_keys.select("doc_id").distinct(), col("doc_id"))
    )
    blocks = candidate_texts.mapInArrow(
        _split_into_blocks, "doc_id long, block long, char long, text string"
    )
    chain_blocks = lookup_join(
        required_blocks, blocks.filter(might_be_required), join_keys
    ).drop("doc_id")
    excerpt_cols = [
        *build_excerpt_columns(~col("is_source"), ""),
        *build_excerpt_columns(col("is_source"), "source_"),
    ]
    excerpts = (
        chain_blocks.repartition(n_partitions, "chain")
        .groupBy("chain")
        .agg(*excerpt_cols)
    )
    return excerpts.join(chains.repartition(n_partitions, "chain"), "chain")


def _split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each text into blocks of ``BLOCK_WORDS`` words, each with its character offset."""
    for batch in slice_text_batches(batches):
        words, (data, text_bounds) = Words.of(batch["text"]), to_ragged_bytes(
            batch["text"]
        )
        block_bounds = sizes_to_bounds(np.maximum(-(-words.counts // BLOCK_WORDS), 1))
        doc_indices = bounds_to_row_indices(block_bounds)
        block_indices = np.arange(len(doc_indices)) - block_bounds[doc_indices]
        byte_offsets = text_bounds[doc_indices]
        is_continuation = block_indices > 0
        byte_offsets[is_continuation] = words.starts[
            (words.bounds[doc_indices] + block_indices * BLOCK_WORDS)[is_continuation]
        ]
        char_offsets = code_point_positions(data, byte_offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "block": block_indices,
                "char": char_offsets - char_offsets[block_bounds[doc_indices]],
                "text": to_binary_array(data, np.append(byte_offsets, len(data))).view(
                    pa.string()
                ),
            }
        )


def _align_chains(chains: DataFrame, config: PassageSearchConfig) -> DataFrame:
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = pa.concat_arrays([batch["text"], batch["source_text"]])
            words = Words.of(texts)
            target = _Excerpts(batch, "", "xs", texts, words, 0)
            source = _Excerpts(batch, "source_", "ys", texts, words, len(batch))
            is_same_doc = batch["doc_id"].to_numpy() == batch["source_id"].to_numpy()
            shifts = (target.first_word - source.first_word).tolist()
            matches = []
            for row in _prefilter_excerpts(words, config).tolist():
                chain = list(zip(target.anchors(row), source.anchors(row)))
                alignment_args = target.words(row), source.words(row), chain
                if is_same_doc[row]:
                    alignments = find_passages_within(
                        *alignment_args, shifts[row], config
                    )
                else:
                    alignments = find_passages_between(*alignment_args, config)
                matches += [(row, *alignment) for alignment in alignments]
            rows, *spans, edits = np.array(matches, np.int64).reshape(-1, 6).T
            columns = [batch["doc_id"].take(rows), *target.spans(rows, *spans[:2])]
            columns += [
                batch["source_id"].take(rows),
                *source.spans(rows, *spans[2:]),
                edits,
            ]
            yield pa.record_batch(
                [*columns, target.first_word[rows] + spans[0]], _ALIGNED_COLUMNS
            )

    return chains.mapInArrow(
        align, ", ".join(f"{name} long" for name in _ALIGNED_COLUMNS)
    )


def _prefilter_excerpts(words: Words, config: PassageSearchConfig) -> np.ndarray:
    """Return the indices of the excerpts that may contain a passage.

    ``words`` holds the target excerpts followed by their sources. Every passage contains a window
    shorter than twice ``min_words`` that stays within the allowed edit rate. In a window, each
    occurrence of a word beyond its count in the whole source excerpt costs one edit.
    """
    bounds = words.bounds[: len(words.counts) // 2 + 1]
    n_words = bounds[-1]
    keys = (
        bounds_to_row_indices(words.bounds) % (len(bounds) - 1) * len(words.vocabulary)
        + words.codes
    )
    order = np.argsort(keys[:n_words], kind="stable")
    source_keys = np.sort(keys[n_words:])
    target_keys = keys[order]
    # The word at ``excess_pos`` exceeds its source count in windows that also contain ``prior_pos``.
    lookback = (
        np.arange(n_words)
        - np.searchsorted(source_keys, target_keys, "right")
        + np.searchsorted(source_keys, target_keys)
    )
    is_excess = (lookback >= 0) & (target_keys[np.maximum(lookback, 0)] == target_keys)
    prior_pos = order[lookback[is_excess]]
    excess_pos = order[is_excess]
    step = 2 * config.words_per_edit
    remaining_words = remaining_in_row(bounds)
    is_candidate_start = np.zeros(n_words, bool)
    for window_size in range(config.min_words, 2 * config.min_words, step):
        in_window = excess_pos - prior_pos < window_size
        start_bounds = (
            np.maximum(excess_pos[in_window] - window_size + 1, 0),
            prior_pos[in_window] + 1,
        )
        edits = np.subtract(
            *(
                np.bincount(positions, minlength=n_words + 1)
                for positions in start_bounds
            )
        ).cumsum()
        is_candidate_start |= (remaining_words >= window_size) & (
            edits[:-1] <= (window_size + step - 1) // config.words_per_edit
        )
    return np.flatnonzero(np.diff(sizes_to_bounds(is_candidate_start)[bounds]))


class _Excerpts:
    """The target or source excerpts of a batch of chains.

    ``texts`` holds both sides, with this side starting at ``first_row``. Word positions are
    relative to the start of each excerpt.
    """

    def __init__(
        self,
        batch: pa.RecordBatch,
        prefix: str,
        anchors_col: str,
        texts: pa.Array,
        words: Words,
        first_row: int,
    ):
        self._texts = texts
        self._words = words
        self._first = first_row
        self.first_word = batch[f"{prefix}word"].to_numpy()
        self._first_char = batch[f"{prefix}char"].to_numpy()
        self._anchors = batch[anchors_col].values.to_numpy()
        self._anchor_bounds = batch[anchors_col].offsets.to_numpy()

    def words(self, row: int) -> list[int]:
        return self._words.codes[
            slice(*self._words.bounds[self._first + row :][:2])
        ].tolist()

    def anchors(self, row: int) -> list[int]:
        positions = self._anchors[slice(*self._anchor_bounds[row : row + 2])]
        return (positions - self.first_word[row]).tolist()

    def spans(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        """Convert word ranges to character ranges in the full text, plus their word counts."""
        char_ranges = self._words.characters(
            self._texts, self._first + rows, starts, ends
        )
        return [*(self._first_char[rows] + char_ranges), ends - starts]

"""Passage search configuration and detection of k-mer seeds shared between documents.

There is nearly one seed per word, too many to store one per row. Seeds are instead shuffled as
batched messages between corpus chunks and hash-range partitions, and stored as arrays with one row
per document. Between search stages, each array is *packed* into a single binary value that Spark
can copy as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, struct

from placelink.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_bounds,
    to_ragged_bytes,
    group_bounds,
    concat_ranges,
    bounds_to_row_indices,
)
from placelink.llm.chunks import CHUNK_BYTES, route_messages, materialize_chunks
from placelink.llm.word_classes import Tokens
from placelink.llm.words import ngram_hashes
from placelink.operators.skew import choose_partition_count
from placelink.workspace import materialize, release_materialized, scratch_scope

_CHUNKS_PER_TASK = 8

_MESSAGE_SCHEMA = "part long, chunk long, body binary"
_MARKED_SCHEMA = "chunk long, body binary, asked binary"
_SEEDS_SCHEMA = (
    "doc_id long, x array<int>, seed array<long>, repeats array<boolean>, room array<int>, "
    "source_id array<long>, y array<int>"
)

# Positions mostly increase by one, so they are delta-encoded to compress well.
_POSITION_COLUMNS = ("x", "y", "nth")
_PACKED_DTYPES = {
    **dict.fromkeys([*_POSITION_COLUMNS, "room"], np.int32),
    **dict.fromkeys(["seed", "source_id"], np.int64),
    **dict.fromkeys(["repeats", "uncovered", "untouched", "opens", "closes"], bool),
}

# Request record: a seed's first occurrence in a chunk, and whether it recurs in that chunk.
_FIRST_OCCURRENCE_DTYPE = np.dtype(
    [("seed", np.uint64), ("doc_id", np.int64), ("x", np.int32), ("more", bool)]
)

# Reply record: the seed's global first occurrence, with ``x`` set to -1 if it occurs only once.
_SOURCE_DTYPE = np.dtype([("doc_id", np.int64), ("x", np.int32)])

# Sentinel ``part`` values for a chunk's own messages, which sort before all partition replies: its
# tokens, and a bitmap flagging which of its distinct seeds may occur more than once.
_TOKENS, _ASKED = -2, -1


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds and scoring parameters for the repeated passage search.

    A passage has at least ``min_words`` words and at most one edit per ``words_per_edit`` words. It
    starts and ends with a seed from its source, so chance matches do not extend it. Every n-gram of
    ``seed_words`` words is a seed; even the maximum edit rate leaves runs of that length intact.
    When scoring a chain, each seed adds its word count and each word between seeds costs
    ``gap_cost`` on each side.
    """

    min_words: int = 50
    words_per_edit: int = 5
    seed_words: int = 4
    gap_cost: float = 0.1

    def __post_init__(self):
        if self.seed_words >= min(self.words_per_edit, self.min_words):
            raise ValueError(
                f"a passage may hold no two seeds of {self.seed_words} words"
            )

    @property
    def min_distance(self) -> int:
        """Minimum distance in words between a passage's first and last seed."""
        return self.min_words - self.seed_words


def find_shared_seeds(
    texts: DataFrame, config: PassageSearchConfig, packed: bool = False
) -> DataFrame:
    """Materialize each document's seeds that occur more than once in the corpus as parallel arrays.

    A ``seed`` is at word ``x`` of ``doc_id`` and first occurs at word ``y`` of ``source_id``;
    ``repeats`` is true for all other occurrences. Matching only against the first occurrence gives
    O(n) rather than O(n^2) matches for a seed in n documents. Each chunk sends a seed only once, so
    hot seeds do not cause task skew.

    ``room`` is the distance in words from the first occurrence, capped at twice ``min_words``. The
    cap is also used when the first occurrence is in another document. ``packed`` arrays are faster
    but cannot be read from SQL.
    """
    with scratch_scope() as keep:
        docs = texts.withColumn("held_out", lit(False))
        table, chunks, n_parts = materialize_chunks(docs, CHUNK_BYTES)
        n_tasks = choose_partition_count(texts.sparkSession, n_parts / _CHUNKS_PER_TASK)
        tokens = chunks.selectExpr(f"{_TOKENS}L AS part", "chunk", "tokens AS body")
        steps = _ChunkSteps(config, n_parts)

        def process_requests(requests: DataFrame, handler: Callable) -> DataFrame:
            """Materialize the replies so that the request and reply shuffles need not coexist."""
            return materialize(
                route_messages(
                    requests, "part", "chunk", n_tasks, handler, _MESSAGE_SCHEMA
                )
            )

        def process_replies(
            messages: DataFrame, handler: Callable, schema: str
        ) -> DataFrame:
            return route_messages(messages, "chunk", "part", n_tasks, handler, schema)

        # Most seeds occur once, so filter them out on 32-bit hashes before shuffling full hashes.
        repeat_flags = process_requests(
            tokens.mapInArrow(steps.halves, _MESSAGE_SCHEMA), _flag_repeated_seeds
        )
        marked = materialize(
            process_replies(repeat_flags.union(tokens), steps.marked, _MARKED_SCHEMA)
        )
        release_materialized(table, repeat_flags)
        sources = process_requests(
            marked.mapInArrow(steps.firsts, _MESSAGE_SCHEMA), _resolve_first_occurrences
        )
        unpivot_expr = f"stack(2, {_TOKENS}L, body, {_ASKED}L, asked) AS (part, body)"
        messages = sources.unionByName(marked.selectExpr("chunk", unpivot_expr))
        array_columns = ["x", "seed", "repeats", "room", "source_id", "y"]
        schema = packed_schema(*array_columns) if packed else _SEEDS_SCHEMA
        return keep(
            process_replies(messages, partial(steps.shared, packed=packed), schema)
        )


def mark_open_seeds(
    seeds: DataFrame, passages: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the packed seeds needed to search for more passages, with two added flag arrays.

    A repeated seed is ``uncovered`` if none of the ``passages`` fully contains it, and
    ``untouched`` if none overlaps it. Seeds far from every uncovered seed are dropped.
    """
    width = config.seed_words
    max_distance = config.min_distance + config.min_words

    def mark_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exploded, spans = one_per_seed(batch.drop_columns("spans")), batch["spans"]
            word, n_words = (field.to_numpy() for field in spans.flatten().flatten())
            starts = (_parent_indices(spans) << 32) + word
            order = np.argsort(starts)
            positions = global_positions(exploded)
            running_max_end = np.maximum.accumulate(
                np.append(0, (starts + n_words)[order])
            )
            max_end_at_first, max_end_at_last = running_max_end[
                np.searchsorted(starts[order], [positions + 1, positions + width])
            ]
            repeats = exploded["repeats"].to_numpy(zero_copy_only=False)
            uncovered = repeats & (max_end_at_first < positions + width)
            marked = exploded.append_column("uncovered", pa.array(uncovered))
            marked = marked.append_column(
                "untouched", pa.array(repeats & (max_end_at_last <= positions))
            )
            lo, hi = np.searchsorted(
                positions[uncovered],
                [positions - max_distance, positions + max_distance + 1],
            )
            yield group_by_document(marked.filter(lo < hi))

    covered_spans = passages.groupBy("doc_id").agg(
        collect_set(struct("word", "n_words")).alias("spans")
    )
    array_columns = ["x", "seed", "repeats", "room"]
    schema = packed_schema(*array_columns, "uncovered", "untouched")
    return (
        seeds.select("doc_id", *array_columns)
        .join(covered_spans, "doc_id", "left")
        .mapInArrow(mark_batches, schema)
    )


def packed_schema(*array_columns: str) -> str:
    return ", ".join(["doc_id long", *(f"{name} binary" for name in array_columns)])


def one_per_seed(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Explode rows of ``doc_id`` and parallel arrays, packed or not, into one row per element."""
    values, sizes = zip(
        *(_flatten_column(name, documents[name]) for name in documents.column_names[1:])
    )
    doc_ids = np.repeat(documents["doc_id"].to_numpy(), sizes[0])
    return pa.record_batch([doc_ids, *values], documents.column_names)


def group_by_document(seeds: pa.RecordBatch, packed: bool = True) -> pa.RecordBatch:
    """Collect seed rows into one row of arrays per document; the inverse of ``one_per_seed``."""
    bounds = np.unique(group_bounds(seeds, ["doc_id"]))
    arrays = [
        (
            _pack_column(name, seeds[name], bounds)
            if packed
            else to_list_array(seeds[name], bounds)
        )
        for name in seeds.column_names[1:]
    ]
    return pa.record_batch(
        [seeds["doc_id"].take(bounds[:-1]), *arrays], seeds.column_names
    )


def global_positions(seeds: pa.RecordBatch) -> np.ndarray:
    """Return ascending batch-wide seed positions, with the document index in the high 32 bits."""
    return (bounds_to_row_indices(group_bounds(seeds, ["doc_id"])) << 32) + seeds[
        "x"
    ].to_numpy()


@dataclass(frozen=True)
class _ChunkSteps:
    """Per-chunk processing steps. Input is the chunk's own messages, then the replies in order."""

    search: PassageSearchConfig
    n_parts: int

    def halves(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                seeds, _ = np.unique(self._seeds(batch[row:])[0], return_counts=True)
                yield self._addressed(batch[row:], seeds, seeds.astype(np.uint32))

    def marked(self, messages: pa.RecordBatch) -> pa.RecordBatch:
        _, counts = np.unique(self._seeds(messages)[0], return_counts=True)
        bitmap = np.packbits(
            _decode_replies(messages, np.dtype(bool)) | (counts > 1)
        ).tobytes()
        return (
            messages[:1]
            .select(["chunk", "body"])
            .append_column("asked", pa.array([bitmap]))
        )

    def firsts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                seeds, doc_ids, xs = self._seeds(batch[row:])
                query_seeds, counts = _count_marked_seeds(seeds, batch["asked"][row])
                first_idx = _first_index(query_seeds, seeds)
                fields = [query_seeds, doc_ids[first_idx], xs[first_idx], counts > 1]
                yield self._addressed(
                    batch[row:],
                    query_seeds,
                    np.rec.fromarrays(fields, _FIRST_OCCURRENCE_DTYPE),
                )

    def shared(self, messages: pa.RecordBatch, packed: bool) -> pa.RecordBatch:
        occurrences, replies = self._seeds(messages), _decode_replies(
            messages[1:], _SOURCE_DTYPE
        )
        query_seeds, _ = _count_marked_seeds(occurrences[0], messages["body"][1])
        query_seeds, replies = (
            values[replies["x"] >= 0] for values in (query_seeds, replies)
        )
        reply_idx = _first_index(occurrences[0], query_seeds)
        seeds, doc_ids, xs, reply_idx = (
            values[reply_idx >= 0] for values in (*occurrences, reply_idx)
        )
        source = {
            "source_id": replies["doc_id"][reply_idx],
            "y": replies["x"][reply_idx],
        }
        repeats = (doc_ids != source["source_id"]) | (xs != source["y"])
        seed_columns = {
            "doc_id": doc_ids,
            "x": xs,
            "seed": seeds.view(np.int64),
            "repeats": repeats,
        }
        max_room = 2 * self.search.min_words
        room = np.where(
            doc_ids == source["source_id"],
            np.minimum(xs - source["y"], max_room),
            max_room,
        )
        return group_by_document(
            pa.record_batch(seed_columns | {"room": room} | source), packed
        )

    def _seeds(
        self, messages: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return seed hashes, document IDs and positions, sorted by document ID and position.

        In a run of one repeated word, all seeds would be identical. Each hash is therefore salted
        with its offset in the run, modulo ``min_words``, so that such runs match in order, even
        within a single document.
        """
        tokens = Tokens.unpack(messages["body"][0].as_buffer())
        width = self.search.seed_words
        doc_ids = tokens.doc_ids.to_numpy()
        order = np.argsort(doc_ids)
        starts = tokens.bounds[order]
        sizes = np.maximum(np.diff(tokens.bounds)[order] - width, 0)
        seeds = ngram_hashes(tokens.hashes[tokens.codes], width)[
            concat_ranges(starts, sizes)
        ]
        xs = concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32)
        indices = np.arange(len(seeds))
        run_offsets = indices - np.maximum.accumulate(
            indices * ((xs == 0) | (seeds != np.roll(seeds, 1)))
        )
        seeds += (run_offsets % self.search.min_words).view(np.uint64)
        return seeds, np.repeat(doc_ids[order], sizes), xs

    def _addressed(
        self, chunk_batch: pa.RecordBatch, seeds: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        """Split ``values`` into one message per hash-range partition. ``seeds`` must be sorted."""
        parts = ((seeds >> 32) * self.n_parts >> 32).view(np.int64)
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        bodies = to_binary_array(values, np.append(starts, len(seeds)))
        sender = pa.repeat(chunk_batch["chunk"][0], len(starts))
        return pa.record_batch({"part": parts[starts], "chunk": sender, "body": bodies})


def _flag_repeated_seeds(messages: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = to_ragged_bytes(messages["body"])
    short_hashes = data.view(np.uint32)
    distinct, counts = np.unique(short_hashes, return_counts=True)
    is_repeated = _first_index(short_hashes, distinct[counts > 1]) >= 0
    return _build_replies(messages, is_repeated, bounds // short_hashes.itemsize)


def _resolve_first_occurrences(messages: pa.RecordBatch) -> pa.RecordBatch:
    """Reply to each chunk with its seeds' global first occurrences, or -1 for unique seeds."""
    data, bounds = to_ragged_bytes(messages["body"])
    requests = data.view(_FIRST_OCCURRENCE_DTYPE)
    by_doc_id = requests[np.argsort(requests["doc_id"])]
    first_idx = _first_index(requests["seed"].copy(), by_doc_id["seed"].copy())
    is_shared = requests["more"] | (np.bincount(first_idx)[first_idx] > 1)
    fields = [
        np.where(is_shared, by_doc_id[name][first_idx], -1)
        for name in _SOURCE_DTYPE.names
    ]
    return _build_replies(
        messages, np.rec.fromarrays(fields, _SOURCE_DTYPE), bounds // requests.itemsize
    )


def _count_marked_seeds(
    seeds: np.ndarray, bitmap: pa.Scalar
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's distinct seeds flagged in ``bitmap``, sorted ascending, and their counts."""
    distinct, counts = np.unique(seeds, return_counts=True)
    marked_idx = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8)))
    return distinct[marked_idx], counts[marked_idx]


def _build_replies(
    messages: pa.RecordBatch, values: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    return messages.drop_columns("body").append_column(
        "body", to_binary_array(values, bounds)
    )


def _decode_replies(messages: pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    data, bounds = to_ragged_bytes(messages["body"])
    return data[bounds[1] :].view(kind)


def _first_index(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def _pack_column(name: str, elements: pa.Array, bounds: np.ndarray) -> pa.Array:
    values = np.asarray(elements, _PACKED_DTYPES[name])
    if name not in _POSITION_COLUMNS:
        return to_binary_array(values, bounds)
    deltas = values - np.roll(values, 1)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return to_binary_array(deltas, bounds)


def _flatten_column(
    name: str, arrays: pa.Array
) -> tuple[np.ndarray | pa.Array, np.ndarray]:
    """Return the concatenated elements of all arrays and the length of each array."""
    if isinstance(arrays, pa.ListArray):
        return arrays.flatten(), arrays.value_lengths().to_numpy()
    data, bounds = to_ragged_bytes(arrays)
    values = data.view(_PACKED_DTYPES[name])
    bounds = bounds // values.itemsize
    if name in _POSITION_COLUMNS:
        # The prefix sums may overflow, but their differences remain correct.
        prefix_sums = np.pad(values, (1, 0)).cumsum(dtype=values.dtype)
        values = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return values, np.diff(bounds)


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return bounds_to_row_indices(
        sizes_to_bounds(lists.value_lengths().fill_null(0).to_numpy())
    )

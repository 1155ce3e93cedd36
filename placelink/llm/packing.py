"""Sequence packing by shortest-pack-first histogram packing (Krell et al. 2021).

The packing plan is computed from the length histogram, whose size depends only on the sequence
length. Each piece is then assigned to a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, expr, sort_array, struct

from placelink.llm.batches import (
    to_binary_array,
    sizes_to_bounds,
    concat_ranges,
    slice_text_batches,
)
from placelink.llm.corpus import in_small_batches, select_texts, tie_breaker
from placelink.llm.tokenizing import ID_TYPE, Encoder
from placelink.operators.numbering import add_row_numbers
from placelink.workspace import materialize

SEQUENCE_TOKENS = 2048

# A plan has a few slots per length; at this limit, the broadcast is a few tens of MB.
MAX_BROADCAST_SLOTS = 1_000_000


class Slot(NamedTuple):
    """Placement of ``count`` pieces of the same length, starting at rank ``first_rank``.

    The pieces fill consecutive sequences, each holding ``per_sequence`` adjacent pieces starting
    at ``offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int
    per_sequence: int


@in_small_batches
def cut_pieces(
    docs: DataFrame,
    eos_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_tokens``.

    Returns a materialized table of ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.
    ``eos_id`` is appended to each encoded text. Only documents longer than ``max_tokens`` are
    split, into full-length pieces and a remainder. ``ids`` holds little-endian unsigned 32-bit
    integers. A null or empty text yields only ``eos_id``; null and duplicate document ids are
    passed through unchanged.
    """
    encoder = Encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, bounds = encoder.encode(batch["text"], eos_id)
            doc_lengths = np.diff(bounds)
            n_pieces = -(-doc_lengths // max_tokens)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            starts = concat_ranges(np.zeros_like(doc_lengths), n_pieces) * max_tokens
            lengths = np.minimum(doc_lengths[doc_indices] - starts, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(token_ids, sizes_to_bounds(lengths)),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return materialize(select_texts(docs).mapInArrow(tokenize_and_split, schema))


def plan_slots(histogram: Mapping[int, int], max_tokens: int) -> list[Slot]:
    """Assign lengths, longest first, to the shortest packs with room, opening new packs as needed.

    Packs with the same length pattern share one heap entry: (tokens used, first sequence, count).
    """
    pattern_heap: list[tuple[int, int, int]] = []
    slots, n_sequences = [], 0

    def add_pattern(used_tokens: int, first_sequence: int, count: int) -> None:
        if count and used_tokens < max_tokens:
            heapq.heappush(pattern_heap, (used_tokens, first_sequence, count))

    for length, n_pieces in sorted(histogram.items(), reverse=True):
        if not 0 < length <= max_tokens:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {max_tokens}"
            )
        n_placed = 0
        while (
            n_placed < n_pieces
            and pattern_heap
            and pattern_heap[0][0] + length <= max_tokens
        ):
            used_tokens, first_sequence, count = heapq.heappop(pattern_heap)
            n_assigned = min(count, n_pieces - n_placed)
            slots.append(
                Slot(length, n_placed, n_assigned, first_sequence, used_tokens, 1)
            )
            add_pattern(used_tokens + length, first_sequence, n_assigned)
            add_pattern(used_tokens, first_sequence + n_assigned, count - n_assigned)
            n_placed += n_assigned
        if n_placed < n_pieces:
            per_sequence = max_tokens // length
            n_full, remainder = divmod(n_pieces - n_placed, per_sequence)
            slots.append(
                Slot(
                    length, n_placed, n_pieces - n_placed, n_sequences, 0, per_sequence
                )
            )
            add_pattern(per_sequence * length, n_sequences, n_full)
            add_pattern(remainder * length, n_sequences + n_full, int(remainder > 0))
            n_sequences += n_full + (remainder > 0)
    return slots


def place_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a gap-free ``offset`` in that sequence.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``, and is scanned three times. Other
    columns are passed through, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Duplicate rows are placed separately, the result is independent of partitioning, and empty
    input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = np.array(plan_slots(histogram, max_tokens), np.int64).reshape(
        -1, len(Slot._fields)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Slot._fields, plan.T)))
    )
    slots = broadcast(slots) if len(plan) <= MAX_BROADCAST_SLOTS else slots
    placed = _rank_within_length(pieces, histogram).join(slots, "length")
    placed = placed.withColumn("nth", expr("rank - first_rank")).filter(
        "nth >= 0 AND nth < count"
    )
    return placed.selectExpr(
        "piece.*",
        "first_sequence + nth div per_sequence AS sequence_id",
        "offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate the token ids of placed pieces into one row per training sequence.

    Each row has ``sequence_id``, ``n_tokens``, the ``doc_ids`` and ``offsets`` of its pieces, and
    ``ids`` padded to ``max_tokens``. A sequence whose length is a power of two is not padded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, int({max_tokens} - n_tokens))"
    padding = (
        f"unhex(repeat('{np.array(pad_id, ID_TYPE).tobytes().hex()}', {pad_length}))"
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"concat(aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)), {padding}) AS ids",
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each ``piece`` with its ``length`` and its ``rank`` among pieces of that length.

    Row numbers come from one global range-partitioned sort, which spreads a skewed length or id
    across many tasks. The number of shorter pieces, taken from the histogram, is then subtracted.
    """
    sort_keys = ["length", "doc_id", "start"]
    piece = struct("*")
    keyed = pieces.select(*sort_keys, tie_breaker(piece), piece.alias("piece"))
    cumulative_counts = sizes_to_bounds(
        [histogram.get(n, 0) for n in range(max(histogram, default=0))]
    )
    n_shorter = f"array({', '.join(map(str, cumulative_counts))})[int(length)]"
    numbered = add_row_numbers(keyed, [*sort_keys, "tie"])
    return numbered.selectExpr("piece", "length", f"position - 1 - {n_shorter} AS rank")

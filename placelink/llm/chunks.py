"""Materialize a corpus as token chunks and route messages between them and a large table's shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from placelink.llm.batches import to_ragged_bytes, iter_groups, slice_text_batches
from placelink.llm.word_classes import Tokens
from placelink.workspace import materialize_with

CHUNK_BYTES = 6 << 20

_SLICES_PER_CHUNK = 16

_CHUNK_SCHEMA = "nth long, size long, tokens binary"


def materialize_chunks(
    df: DataFrame, chunk_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the scratch table, the same table with ``chunk`` IDs, and its size in full chunks."""
    packed = df.mapInArrow(partial(_pack_chunks, limit=chunk_bytes), _CHUNK_SCHEMA)
    chunks, metrics = materialize_with(
        packed.withColumn("task", spark_partition_id()),
        size=expr("coalesce(sum(size), 1)"),
        tasks=expr("coalesce(max(task), 0) + 1"),
    )
    # An odd stride spreads even a single task's chunks round-robin across all receivers.
    chunks_with_ids = chunks.withColumn(
        "chunk", col("nth") * (metrics["tasks"] | 1) + col("task")
    )
    return chunks, chunks_with_ids, math.ceil(metrics["size"] / chunk_bytes)


def route_messages(
    messages: DataFrame,
    receiver_col: str,
    sender_col: str,
    n_partitions: int,
    handler: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``handler`` once per receiver with its messages sorted by sender.

    Receivers are few and expensive, so they are partitioned round-robin rather than by hash.
    """
    partitioned = messages.repartitionById(
        n_partitions, (col(receiver_col) % n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions(receiver_col, sender_col).mapInArrow(
        lambda batches: map(handler, iter_groups(batches, [receiver_col])), schema
    )


def _pack_chunks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    pending, size, counter = [], 0, count()

    def build_chunk() -> pa.RecordBatch:
        tokens = Tokens.of(pa.concat_batches(pending)).pack()
        return pa.record_batch(
            {"nth": [next(counter)], "size": [size], "tokens": [tokens]}
        )

    for batch in slice_text_batches(batches, limit // _SLICES_PER_CHUNK + 1):
        pending.append(batch)
        size += len(batch) + len(to_ragged_bytes(batch["text"])[0])
        if size >= limit:
            yield build_chunk()
            pending, size = [], 0
    if pending:
        yield build_chunk()

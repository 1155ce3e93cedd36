"""Helpers for reading a corpus and filtering documents without shuffling unaffected texts."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from placelink.llm import bloom
from placelink.llm.batches import to_list_array
from placelink.operators.skew import first_per_group
from placelink.workspace import materialize, clone_session

BATCH_BYTES = 2 << 20

# Spark's defaults are tuned for narrow rows. With full document texts, each task can hold several
# buffers of 64 MB or more, many of them off-heap.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
    "parquet.block.size": 4 * BATCH_BYTES,
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.read.allocation.size": BATCH_BYTES // 8,
}

# Beyond this multiple of its capacity, a Bloom filter rejects too few rows to be worth building.
_MAX_FILTER_OVERLOAD = 6


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def with_small_batches(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a cloned session whose tasks process a few MB per batch."""
    return _rebind_to_session(df, clone_session(df.sparkSession, _SMALL_BATCH_CONF))


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a cloned session that deletes shuffle files after each action.

    By default, shuffle files stay on disk until the driver runs garbage collection.
    """
    conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return _rebind_to_session(df, clone_session(df.sparkSession, conf))


def in_small_batches(operator: Callable) -> Callable:
    """Run an operator under ``with_small_batches``, rebinding its result to the caller's session."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs):
        result = operator(with_small_batches(docs), *args, **kwargs)
        return (
            _rebind_to_session(result, docs.sparkSession)
            if isinstance(result, DataFrame)
            else result
        )

    return wrapper


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def tie_breaker(content: Column) -> Column:
    """Return a ``tie`` column, a final sort key that lets range partitioning split hot keys.

    Rows are ordered by the hash of ``content``, then by input partition ID. Rows with equal content
    are interchangeable, so the sorted output does not depend on the input partitioning.
    """
    return struct(xxhash64(content), spark_partition_id()).alias("tie")


def bloom_prefilter(keys: DataFrame, *key_cols: Column) -> Column:
    """Return a Bloom filter predicate that tests whether ``key_cols`` match a row of ``keys``.

    There are no false negatives and few false positives. Apply it before a join or aggregation to
    avoid shuffling rows that cannot match. ``keys`` is scanned twice. If there are too many keys
    for a bounded-size filter, the predicate is always true.
    """
    n_keys = keys.count()
    if n_keys > _MAX_FILTER_OVERLOAD * bloom.capacity():
        return lit(True)
    bloom_filter = bloom.BloomFilter.of(keys, xxhash64(*keys.columns), n_keys)
    # A scalar subquery keeps the bit array out of the many plan strings Spark builds and retains.
    words = to_list_array(
        np.frombuffer(bloom_filter.words, np.int64), [0, len(bloom_filter.words)]
    )
    subquery = keys.sparkSession.createDataFrame(pa.table({"words": words})).scalar()
    return bloom_filter.may_hold(xxhash64(*key_cols), subquery)


def hash_filter(
    hashes: DataFrame, n_keys: int | None = None
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a NumPy version of ``bloom_prefilter`` for tasks to test hashes before emitting rows.

    ``n_keys`` optionally estimates the distinct count; it only affects the false positive rate.
    """
    n_keys = n_keys or hashes.count()
    if n_keys > _MAX_FILTER_OVERLOAD * bloom.capacity():
        return lambda values: np.ones(len(values), bool)
    bloom_filter = bloom.BloomFilter.of(hashes, hashes[0], n_keys)
    broadcast_filter = hashes.sparkSession.sparkContext.broadcast(bloom_filter)
    return lambda values: broadcast_filter.value.may_hold_each(values)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id`` (null-safe), keeping all columns."""
    ids = materialize(excluded_docs.select("doc_id"))
    may_match = bloom_prefilter(ids, col("doc_id").cast("long"))
    false_positives = docs.filter(may_match).join(
        ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti"
    )
    return docs.filter(~may_match).union(false_positives)


def deduplicate_by_id(texts: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the lexicographically greatest text per ID."""
    texts = texts.filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    may_be_duplicate = bloom_prefilter(duplicate_ids, col("doc_id"))
    deduplicated = first_per_group(
        texts.filter(may_be_duplicate), ["doc_id"], [desc("text")]
    )
    return texts.filter(~may_be_duplicate).union(deduplicated)


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session`` by unioning it onto an empty DataFrame.

    A union runs in the session of its left input, and the optimizer prunes the empty input.
    """
    return session.createDataFrame([], df.schema).limit(0).union(df)

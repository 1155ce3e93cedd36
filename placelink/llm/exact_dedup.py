"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

The first scan counts hashes, so only texts with a duplicate hash are shuffled. Those are grouped by
hash *and* bytes, so a hash collision never merges different texts. Map-side aggregation reduces
each task's copies of a text to one row, which avoids skew even if one group holds a third of all
rows. Each text is shuffled at most once, even when there are too many duplicates to prefilter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    isnotnull,
    md5,
    sha2,
    struct,
    unhex,
)

from placelink.llm.corpus import bloom_prefilter, select_texts, text_or_empty
from placelink.operators.skew import first_per_group, lookup_join
from placelink.workspace import materialize, release_materialized

ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows with identical text, the smallest ID is kept, or the largest with ``keep_largest``.
    Null and empty texts form one group. A null ID is kept only if its group has no non-null ID.
    Identical rows all count toward the group size and get the same result. Empty input yields no
    rows.

    Groups are joined back to the rows on the content hash and SHA-256, not on the text itself. If
    two groups collide on both, the job fails instead of merging them.
    """
    contents = select_texts(docs).select("doc_id", _text_as_binary().alias("content"))
    hashed = contents.withColumn("hash", content_hash(col("content")))
    digest = sha2("content", 256).alias("text_sha256")
    doc_hashes = materialize(hashed.select("doc_id", "hash", digest))
    groups = (
        hashed.filter(_may_be_duplicate(doc_hashes, col("hash")))
        .groupBy("hash", "content")
        .agg(
            (F.max if keep_largest else F.min)("doc_id").alias("keep_id"),
            count("*").alias("size"),
        )
    )
    groups_by_digest = groups.groupBy("hash", digest).agg(
        F.max("keep_id").alias("keep_id"),
        expr("IF(count(*) = 1, max(size), raise_error('SHA-256 collision')) AS size"),
    )
    keep_id = expr("IF(size IS NULL, doc_id, keep_id)")
    return lookup_join(
        doc_hashes, groups_by_digest, ["hash", "text_sha256"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        expr("coalesce(size, 1) AS group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return one row per distinct text, with all columns, as chosen by ``exact_duplicates``.

    Ties between rows with the same ID and text are broken arbitrarily.
    """
    text_hash = content_hash(_text_as_binary())
    may_be_duplicate = _may_be_duplicate(
        docs.select(text_hash.alias("hash")), text_hash
    )
    # The text is already shuffled in the grouping key, so the struct only stores a not-null flag.
    candidates = docs.filter(may_be_duplicate).select(
        text_hash.alias("hash"),
        _text_as_binary().alias("content"),
        "doc_id",
        struct("*").withField("text", isnotnull("text")).alias("row"),
    )
    order = (desc_nulls_last if keep_largest else asc_nulls_last)("doc_id")
    deduplicated = first_per_group(candidates, ["hash", "content"], [order])
    restored_row = col("row").withField(
        "text", expr("IF(row.text, string(content), NULL)")
    )
    return docs.filter(~may_be_duplicate).union(
        deduplicated.withColumn("row", restored_row).select("row.*")
    )


def _text_as_binary() -> Column:
    return text_or_empty().cast("binary")


def _may_be_duplicate(hashes: DataFrame, text_hash: Column) -> Column:
    """Test whether ``text_hash`` is duplicated in the ``hash`` column, allowing false positives."""
    duplicate_hashes = materialize(
        hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    condition = bloom_prefilter(duplicate_hashes, text_hash)
    release_materialized(duplicate_hashes)
    return condition

"""Near deduplication with MinHash LSH, odd-sketch filtering and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    when,
)

from placelink.llm import group_links
from placelink.llm.batches import bounds_to_row_indices, slice_text_batches
from placelink.llm.corpus import (
    in_small_batches,
    bloom_prefilter,
    select_texts,
    exclude_documents,
)
from placelink.llm.group_links import PairComparator, find_spanning_edges
from placelink.llm.minhash import SIGNATURE_SCHEMA, MinHashConfig
from placelink.operators.components import connected_components
from placelink.operators.skew import first_per_group, lookup_join
from placelink.workspace import materialize, scratch_scope

# Texts compared in the same batch share bitmap columns, so text batches are kept small.
_SKETCH_BATCH_BYTES = 1 << 22
_TEXT_BATCH_BYTES = 1 << 16


@in_small_batches
def near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if their word shingle sets meet the Jaccard threshold. The component
    id is the smallest id in the connected component, and that document is kept.

    Documents with identical sets are deduplicated first. Within each LSH bucket, odd sketches
    filter out pairs clearly below the threshold; the remaining connected components are candidate
    groups. Only texts in candidate groups are shuffled, and every link is verified on the full
    sets. Bucket and group sizes are not capped. See ``find_spanning_edges`` for large ones, and
    ``_count_exclusive_shingles`` for those dominated by a shared template.

    Null texts and texts without words have no shingles and are never linked. Rows with a null id
    are never linked either; they are kept with a null component. Rows with duplicate ids are
    reported separately and may connect the components of their texts. Empty input returns no rows.
    """
    texts = select_texts(docs)

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **config.signatures(batch["text"])}
            )

    with scratch_scope() as persist_result:
        signatures = materialize(
            texts.mapInArrow(compute_signatures, f"doc_id long, {SIGNATURE_SCHEMA}")
        )
        is_linkable = expr("doc_id IS NOT NULL AND n_shingles > 0")
        unique_sets = first_per_group(
            signatures.filter(is_linkable), ["set_key"], ["doc_id"]
        )
        unique_sets = materialize(unique_sets.withColumnRenamed("doc_id", "node"))
        node_buckets = _find_shared_buckets(unique_sets)
        duplicate_ids = (
            signatures.groupBy(col("doc_id").alias("node")).count().filter("count > 1")
        )
        large_bucket_nodes = node_buckets.filter("size(crowds) > 0").join(
            duplicate_ids, "node", "left_anti"
        )
        exclusive_counts = _count_exclusive_shingles(
            texts, materialize(large_bucket_nodes.select("node")), config
        )
        components = _find_verified_components(
            texts,
            _build_candidate_groups(node_buckets, exclusive_counts, config),
            config,
        )
        set_components = unique_sets.join(components, "node", "left").selectExpr(
            "set_key", "coalesce(smallest, node) AS smallest"
        )
        component_id = when(is_linkable, col("smallest")).otherwise(col("doc_id"))
        return persist_result(
            lookup_join(signatures, set_components, "set_key", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all their columns.

    Rows that share an id are all retained if any of them is kept, so no component is lost.
    """
    kept_flags = (
        near_duplicates(docs, config)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
    )
    return exclude_documents(docs, kept_flags.filter("NOT kept"))


def _find_shared_buckets(unique_sets: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``centrality`` and the LSH buckets it shares with other nodes.

    ``crowds`` lists the large buckets and ``others`` the rest. Centrality is the sum of the bucket
    sizes: a text that others were copied from falls in the largest buckets, so it scores highest.
    """
    postings = unique_sets.select("node", explode("bands").alias("group"))
    shared_buckets = postings.groupBy("group").count().filter("count > 1")
    is_large = col("count") > group_links.BLOCK_ROWS
    node_buckets = (
        lookup_join(postings, shared_buckets, "group")
        .groupBy("node")
        .agg(
            collect_list(when(is_large, col("group"))).alias("crowds"),
            collect_list(when(~is_large, col("group"))).alias("others"),
            F.sum("count").alias("centrality"),
        )
    )
    return materialize(
        node_buckets.join(unique_sets.select("node", "n_shingles", "sketch"), "node")
    )


def _count_exclusive_shingles(
    texts: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Count each node's shingles that occur in none of the other ``nodes``, as ``n_own``.

    Exclusive shingles add to every union but to no intersection. If r is a set's ratio of exclusive
    to non-exclusive shingles, the Jaccard similarity of two sets is at most 1 / (1 + r + r').
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, bounds = config.shingle_sets(batch["text"])
            node_ids = batch["node"].take(bounds_to_row_indices(bounds))
            yield pa.record_batch({"shingle": shingles.view("int64"), "node": node_ids})

    node_texts = lookup_join(
        _prefilter_texts_by_node(texts, nodes), nodes, "node", "left_semi"
    )
    by_shingle = node_texts.mapInArrow(
        explode_shingles, "shingle long, node long"
    ).groupBy("shingle")
    exclusive = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("n")
    ).filter("n = 1")
    exclusive_counts = exclusive.groupBy("node").agg(count("*").alias("n_own"))
    return exclusive_counts.limit(0) if nodes.isEmpty() else exclusive_counts


def _build_candidate_groups(
    node_buckets: DataFrame, exclusive_counts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Assign a candidate ``group`` to each ``node`` with a match that passes the sketch test."""

    def is_below_threshold(exclusive_weight: int) -> Column:
        n_shared = col("n_shingles") - col("n_own")
        return 100 * n_shared < config.min_percent * (
            n_shared + exclusive_weight * col("n_own")
        )

    groups = when(is_below_threshold(1), col("others")).otherwise(
        concat("crowds", "others")
    )
    nodes = materialize(
        node_buckets.join(exclusive_counts, "node", "left")
        .fillna(0, ["n_own"])
        .select(
            "node",
            "centrality",
            is_below_threshold(2).alias("is_aloof"),
            groups.alias("groups"),
            col("sketch").alias("payload"),
        )
    )
    members = nodes.withColumn("group", explode("groups")).drop("groups")
    edges = find_spanning_edges(
        members, PairComparator(config.sketch_test, _SKETCH_BATCH_BYTES)
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "component", "group"
    )
    return materialize(components.join(nodes.drop("groups", "payload"), "node"))


def _find_verified_components(
    texts: DataFrame, candidate_groups: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return each ``node`` with a verified link and the ``smallest`` node id in its component."""
    candidate_texts = _prefilter_texts_by_node(
        texts, candidate_groups
    ).withColumnRenamed("text", "payload")
    members = materialize(lookup_join(candidate_texts, candidate_groups, "node"))
    edges = find_spanning_edges(
        members, PairComparator(config.exact_test, _TEXT_BATCH_BYTES)
    )
    components = connected_components(edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(components, min_nodes, "component").select("node", "smallest")


def _prefilter_texts_by_node(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``text`` for the given nodes, plus any Bloom filter false positives."""
    might_match = bloom_prefilter(nodes.select("node"), col("doc_id"))
    return texts.filter(might_match).withColumnRenamed("doc_id", "node")

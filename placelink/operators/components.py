"""Connected components using randomized contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from placelink.operators.skew import lookup_join
from placelink.workspace import materialize, materialize_with, release_materialized

# At or below this many remaining edges, finishing in a single task is faster than more shuffles.
MAX_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (``a``, ``b``) with its component's representative.

    Returns ``node`` and ``component``; nodes with only self-loops are omitted. In each pass, every
    node merges into its minimum neighbour under a new pseudo-random ordering. This shrinks the
    graph by a constant factor regardless of its shape, so long paths need only O(log n) passes,
    and high-degree nodes are reduced by partial aggregation like any other node.
    """
    edges = materialize(edges.select("a", "b").filter("a != b"))
    merge_maps = []
    while True:
        merge_maps.append(materialize(_min_neighbours(edges, seed=len(merge_maps))))
        contracted, metrics = materialize_with(
            _contract_edges(edges, merge_maps[-1]), edges=count("*")
        )
        release_materialized(edges)
        edges = contracted
        if metrics["edges"] <= MAX_EDGES_PER_TASK:
            break

    schema = edges.selectExpr("a AS node", "a AS component").schema
    labels = edges.coalesce(1).mapInArrow(_union_find, schema)
    for merge_map in reversed(merge_maps):
        parent_labels = labels.withColumnRenamed("node", "into")
        labelled = lookup_join(merge_map, parent_labels, "into", "left")
        label_expr = "coalesce(component, into) AS component"
        resolved = materialize(labelled.selectExpr("node", label_expr))
        release_materialized(edges, merge_map, labels)
        labels = resolved
    return labels


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_hash_expr = f"least((xxhash64({seed}, node), node AS id), (xxhash64({seed}, other), other AS id))"
    return symmetric_edges.groupBy("node").agg(expr(f"min({min_hash_expr}).id AS into"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, merge_map.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    remaining = edges.filter("new_a != new_b")
    return remaining.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent, node_type = {}, None

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        node_type = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    if parent:
        nodes = list(parent)
        roots = [find_root(node) for node in list(parent)]
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "component": pa.array(roots, node_type),
            }
        )

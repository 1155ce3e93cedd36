"""Link similar members within groups of any size, without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
)

from placelink.llm.batches import (
    group_bounds,
    split_by_size,
    remaining_in_row,
    rebatch_by_group,
)
from placelink.operators.skew import lookup_join, choose_partition_count
from placelink.workspace import materialize, materialize_with

# Takes two arrays of row indices and returns a boolean mask of the similar pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Approximate row and byte limits for a block of members; whichever is reached first applies.
BLOCK_ROWS = 512
BLOCK_BYTES = 2 << 20

_TILES_PER_TASK = 500


@dataclass(frozen=True)
class PairComparator:
    """``prepare`` builds a pair predicate for a batch of payloads of about ``at_once`` total bytes."""

    prepare: Callable[[pa.Array], PairPredicate]
    at_once: int


def find_spanning_edges(members: DataFrame, comparator: PairComparator) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all similar in-group pairs.

    ``members`` is a materialized table with the columns ``group``, ``node``, ``payload``,
    ``centrality`` and ``is_aloof``. Any two members flagged ``is_aloof`` are known to be dissimilar.

    A group that fits in one block is a single tile. In a larger group, every member is first
    compared with the centre, the member with the highest centrality. Members similar to the centre
    are connected through it and are not compared with each other, and neither are ``is_aloof``
    members, so both all-duplicate and all-dissimilar groups take linear time. Every other pair of
    blocks is compared in its own tile. A tile skips pairs it has already connected and emits at
    most one edge per row.
    """
    weight = greatest(octet_length("payload"), lit(BLOCK_BYTES // BLOCK_ROWS))
    members = members.withColumn("weight", weight)
    group_weights = members.groupBy("group").agg(F.sum("weight").alias("weight"))
    large_groups, metrics = materialize_with(
        group_weights.filter(col("weight") > BLOCK_BYTES).select("group"),
        groups=count("*"),
    )
    single_tiles = members.selectExpr("group", "0L AS tile", "node", "payload")
    if not metrics["groups"]:
        return _search_tiles(single_tiles, comparator, 0)

    compared = _compare_with_centres(
        lookup_join(members, large_groups, "group", "left_semi"), comparator
    )
    tiles, n_tiles = _remaining_tiles(compared)
    tiles = lookup_join(single_tiles, large_groups, "group", "left_anti").unionByName(
        tiles
    )
    centre_edges = compared.filter("is_close").selectExpr("node AS a", "centre AS b")
    return _search_tiles(tiles, comparator, n_tiles).union(centre_edges)


def _compare_with_centres(members: DataFrame, comparator: PairComparator) -> DataFrame:
    centre = F.max(struct("centrality", "node", "payload"))
    centres = members.groupBy("group").agg(
        centre["node"].alias("centre"), centre["payload"].alias("centre_payload")
    )
    paired = lookup_join(members.drop("centrality"), centres, "group")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in split_by_size(batch["weight"].to_numpy(), BLOCK_BYTES):
                block = batch[block_slice]
                centre_payloads = block["centre_payload"].dictionary_encode()
                is_similar = comparator.prepare(
                    pa.concat_arrays([block["payload"], centre_payloads.dictionary])
                )
                is_close = is_similar(
                    np.arange(len(block)),
                    len(block) + centre_payloads.indices.to_numpy(),
                )
                output = block.drop_columns("centre_payload")
                yield output.append_column("is_close", pa.array(is_close))

    output_template = paired.drop("centre_payload").withColumn(
        "is_close", lit(None).cast("boolean")
    )
    return materialize(paired.mapInArrow(compare, output_template.schema))


def _remaining_tiles(compared: DataFrame) -> tuple[DataFrame, float]:
    """Replicate members to each tile of their block; return them with the estimated tile count.

    Each block holds members of one ``kind``, a two-bit mask of ``is_close`` and ``is_aloof``. Kinds
    that share a bit need no comparison. Close members take the node ID of their centre.
    """
    with_kind = compared.withColumn("kind", expr("int(is_close) + 2 * int(is_aloof)"))
    block_count_exprs = (
        f"ceil(sum(IF(kind = {kind}, weight, 0)) / {BLOCK_BYTES})" for kind in range(4)
    )
    block_counts = with_kind.groupBy("group").agg(
        array(*map(expr, block_count_exprs)).alias("n")
    )
    n_tiles = expr("n[0] * (n[0] / 2 + n[1] + n[2] + n[3]) + n[1] * n[2]")
    tiled_groups, metrics = materialize_with(
        block_counts.filter(n_tiles > 0), tiles=coalesce(F.sum(n_tiles), lit(0))
    )
    kind_pairs = lookup_join(with_kind, tiled_groups, "group").withColumn(
        "faced", expr("explode(sequence(0, 3))")
    )
    block_pairs = kind_pairs.filter("kind & faced = 0 AND n[faced] > 0").selectExpr(
        "group",
        "IF(is_close, centre, node) AS node",
        "payload",
        "4 * pmod(xxhash64(node), n[kind]) + kind AS block",
        "explode(sequence(bigint(faced), 4 * n[faced] - 1, 4L)) AS other",
    )
    tile_expr = "shiftleft(least(block, other), 32) + greatest(block, other) AS tile"
    tiles = block_pairs.filter("block != other").selectExpr(
        "group", tile_expr, "node", "payload"
    )
    return tiles, metrics["tiles"]


def _search_tiles(
    tiles: DataFrame, comparator: PairComparator, n_full_tiles: float
) -> DataFrame:
    keys = ["group", "tile"]

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, keys):
            bounds = group_bounds(batch, keys)
            sizes = pc.binary_length(batch["payload"]).to_numpy()
            for tile_slice in split_by_size(
                np.add.reduceat(sizes, bounds[:-1]), comparator.at_once
            ):
                tile_bounds = bounds[tile_slice.start : tile_slice.stop + 1]
                rows = batch[tile_bounds[0] : tile_bounds[-1]]
                is_similar = comparator.prepare(rows["payload"])
                a, b = _connect_within_tiles(
                    rows["node"].to_numpy(), tile_bounds - tile_bounds[0], is_similar
                )
                yield pa.record_batch({"a": a, "b": b})

    n_partitions = choose_partition_count(
        tiles.sparkSession, n_full_tiles / _TILES_PER_TASK
    )
    sorted_tiles = tiles.repartition(n_partitions, *keys).sortWithinPartitions(
        *keys, "node"
    )
    return sorted_tiles.mapInArrow(find_edges, "a long, b long")


def _connect_within_tiles(
    nodes: np.ndarray, bounds: np.ndarray, is_similar: PairPredicate
) -> tuple[np.ndarray, ...]:
    """Run union-find and return each non-root node with its root, the smallest in its component.

    Vectorized across tiles: step ``n`` compares every row with the ``n``-th row after it.
    """
    unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
    root, remaining = np.arange(len(unique_nodes)), remaining_in_row(bounds)
    rows, step = np.flatnonzero(remaining > 1), 1

    def filter_unconnected(indices: np.ndarray) -> np.ndarray:
        return indices[root[node_idx[indices]] != root[node_idx[indices + step]]]

    while len(rows):
        if len(pending := filter_unconnected(rows)):
            pending = pending[is_similar(pending, pending + step)]
        while len(pending):
            left = root[node_idx[pending]]
            right = root[node_idx[pending + step]]
            root[np.maximum(left, right)] = np.minimum(left, right)
            while (root[root] != root).any():
                root = root[root]
            pending = filter_unconnected(pending)
        step += 1
        rows = rows[remaining[rows] > step]
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return unique_nodes[non_roots], unique_nodes[root[non_roots]]

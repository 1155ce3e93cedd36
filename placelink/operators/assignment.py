"""Distributed greedy one-to-one assignment, equivalent to processing the candidates sequentially.

Candidates are ranked by score descending, then left member, then right member. A candidate is
selected if and only if no higher-ranked selected candidate shares a member with it.

Distributed passes select the pairs that are certain to be assigned, which leaves few edges.
Connected components are independent, so each remaining one that fits in a task is solved there.
Larger ones are reduced until they split, by assigning whole blocks of ties and as many top-ranked
edges as fit in a task, so even one long chain of ties needs few passes.

Very large edge sets are processed in bands of descending score. The few high-scoring edges consume
most members, so the bulk of the low-scoring ones is filtered out during the scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, desc, expr, floor, lit, struct

from placelink.operators.assignment_tasks import ASSIGNMENT_COLUMNS, assign_components
from placelink.operators.components import connected_components
from placelink.operators.homonyms import GroupedMatches
from placelink.operators.numbering import add_row_numbers, add_running_totals
from placelink.operators.skew import (
    first_per_group,
    add_exists_flag,
    lookup_join,
    bloom_prefilter,
)
from placelink.workspace import (
    materialize,
    materialize_with,
    release_materialized,
    scratch_scope,
    stored,
)

# Maximum size (edges plus members) of a component that is solved in a single task.
MAX_COMPONENT_ROWS = 500_000

# Passes that select one pair per seed are cheap. After the initial passes, they continue while many
# edges remain and each pass leaves less than this fraction of them.
INITIAL_PASSES = 2
_SHRINK_RATIO_THRESHOLD = 0.85

# Edge count of the first score band, band growth factor, and number of buckets per unit of score.
FIRST_BAND_EDGES = 2_000_000
_BAND_GROWTH = 8
_SCORE_STEPS = 256

_SIDES = ("left", "right")
_OPPOSITE_SIDE = {"left": "right", "right": "left"}


def greedy_assignment(matches: GroupedMatches) -> DataFrame:
    """Return the selected candidates as ``left_member``, ``right_member`` and ``score``."""
    bands = _split_into_score_bands(matches.edges)
    if len(bands) == 1:
        return _assign_matches(matches)
    with scratch_scope() as keep:
        unassigned = [matches.left, matches.right]
        assignments = [_assign_matches(GroupedMatches(*unassigned, bands[0]))]
        for edges in bands[1:]:
            assigned, sides = assignments[-1], zip(_SIDES, unassigned)
            unassigned = stored(
                *(df.join(assigned, f"{s}_member", "left_anti") for s, df in sides)
            )
            for side, members in zip(_SIDES, unassigned):
                edges = bloom_prefilter(edges, members.select(f"{side}_group"))
            remaining, n_edges = _filter_active_matches(*unassigned, edges)
            if n_edges:
                assignments.append(_assign_matches(remaining))
        return keep(reduce(DataFrame.union, assignments))


def _split_into_score_bands(edges: DataFrame) -> list[DataFrame]:
    """Split edges into growing bands, highest scores first. Equal scores always share a band."""
    score_bucket = floor(col("score") * _SCORE_STEPS)
    cutoffs, total, limit = [], 0, FIRST_BAND_EDGES
    for bucket, size in sorted(
        edges.groupBy(score_bucket).count().collect(), reverse=True
    ):
        if total and total + size > limit:
            cutoffs.append(bucket)
            limit *= _BAND_GROWTH
        total += size
    bounds = pairwise([math.inf, *cutoffs, -math.inf])
    return [
        edges.filter((score_bucket <= high) & (score_bucket > low))
        for high, low in bounds
    ]


def _assign_matches(matches: GroupedMatches) -> DataFrame:
    with scratch_scope() as keep:
        state = _AssignmentState(matches)
        for _ in range(INITIAL_PASSES):
            state.take(_select_seed_pairs)
        while True:
            while state.is_shrinking():
                state.take(_select_seed_pairs)
            state.settle_small_components()
            if not state.n_edges:
                return keep(reduce(DataFrame.union, state.chosen))
            # Connected components are expensive, so recompute them only once the edge count halves.
            target_edges = state.n_edges / 2
            while state.n_edges > target_edges:
                state.take(_assign_tied_blocks)
                state.take(_assign_top_edges)


class _AssignmentState:
    """Tracks the pairs selected so far and the matches among the unassigned members."""

    def __init__(self, matches: GroupedMatches):
        self.chosen: list[DataFrame] = []
        self.n_edges = self._n_before = math.inf
        self._given = self._matches = matches

    def is_shrinking(self) -> bool:
        """Return whether many edges remain, but significantly fewer than before the last pass."""
        return (
            MAX_COMPONENT_ROWS / 2
            < self.n_edges
            < _SHRINK_RATIO_THRESHOLD * self._n_before
        )

    def take(self, select_pairs: Callable[[GroupedMatches], DataFrame]) -> None:
        if self.n_edges:
            with scratch_scope() as keep:
                self.chosen.append(keep(select_pairs(self._matches)))
            members = self._matches.members
            assigned = self.chosen[-1]
            self._go_on_with(
                *(members(s).join(assigned, f"{s}_member", "left_anti") for s in _SIDES)
            )

    def settle_small_components(self) -> None:
        if self.n_edges:
            labelled = _label_components(self._matches)
            rows, metrics = materialize_with(labelled, large=expr("count_if(NOT fits)"))
            self.chosen.append(assign_components(rows.filter("fits")))
            self.n_edges = 0
            if metrics["large"]:
                oversized = rows.filter("NOT fits")
                members = (
                    oversized.select(f"{s}_group", f"{s}_member").dropna()
                    for s in _SIDES
                )
                self._go_on_with(*members)

    def _go_on_with(self, left: DataFrame, right: DataFrame) -> None:
        previous, self._n_before = self._matches, self.n_edges
        self._matches, self.n_edges = _filter_active_matches(
            *stored(left, right), previous.edges
        )
        if previous is not self._given:
            release_materialized(previous.left, previous.right, previous.edges)


def _filter_active_matches(
    left: DataFrame, right: DataFrame, edges: DataFrame
) -> tuple[GroupedMatches, int]:
    """Return the matches between groups that still have members, and their edge count."""
    edges = edges.select("left_group", "right_group", "score")
    for side, members in zip(_SIDES, (left, right)):
        groups = members.groupBy(f"{side}_group").agg(
            count("*").alias(f"{side}_size"),
            F.min(f"{side}_member").alias(f"{side}_first"),
        )
        edges = lookup_join(edges, groups, f"{side}_group")
    edges, metrics = materialize_with(edges, size=count("*"))
    return GroupedMatches(left, right, edges), metrics["size"]


def _best_edges(matches: GroupedMatches) -> dict[str, DataFrame]:
    """Return the top-ranked edge of each group, keyed by side."""
    order_by = [desc("score"), "left_first", "right_first"]
    return {
        side: first_per_group(matches.edges, [f"{side}_group"], order_by)
        for side in _SIDES
    }


def _seeds(best_edges: dict[str, DataFrame]) -> DataFrame:
    """Return the mutually best edges. The first members of their two groups are always paired."""
    return best_edges["left"].join(
        best_edges["right"], ["left_group", "right_group"], "left_semi"
    )


def _select_seed_pairs(matches: GroupedMatches) -> DataFrame:
    return (
        _seeds(_best_edges(matches))
        .select("left_first", "right_first", "score")
        .toDF(*ASSIGNMENT_COLUMNS)
    )


def _assign_top_edges(matches: GroupedMatches) -> DataFrame:
    """Assign as many top-ranked edges as fit in a single task together with their members.

    An edge has the rank of its best candidate. Any selected pair that outranks the first excluded
    edge is therefore final, because all its competing candidates were in that task.
    """

    def rank_key(suffix: str) -> Column:
        members = (col(f"{side}_{suffix}").alias(side) for side in _SIDES)
        return struct((-col("score")).alias("score"), *members)

    ranked = add_row_numbers(matches.edges, [rank_key("first")])
    top_edges = materialize(ranked.filter(col("position") <= MAX_COMPONENT_ROWS))
    rows_per_edge = expr("1 + left_size + right_size")
    with_totals = add_running_totals(
        top_edges, "position", {"before": rows_per_edge}, MAX_COMPONENT_ROWS
    )
    edges, metrics = materialize_with(
        with_totals.withColumn(
            "fits", col("before") + rows_per_edge <= MAX_COMPONENT_ROWS
        ),
        left_out=expr("count_if(NOT fits)"),
    )
    rows = included_edges = edges.filter("fits").select(
        "left_group", "right_group", "score"
    )
    for side in _SIDES:
        members = lookup_join(
            matches.members(side), included_edges, f"{side}_group", "left_semi"
        )
        rows = rows.unionByName(members, allowMissingColumns=True)
    assigned = assign_components(rows.withColumn("component", lit("leading")))
    if not metrics["left_out"]:
        return assigned
    first_excluded_rank = edges.filter("NOT fits").select(F.min(rank_key("first")))
    return assigned.filter(rank_key("member") < first_excluded_rank.scalar())


def _label_components(matches: GroupedMatches) -> DataFrame:
    """Union edges and members, adding their ``component`` and whether it ``fits`` in one task."""
    edges = matches.edges.select("left_group", "right_group", "score")
    labels = connected_components(
        edges.selectExpr("'<' || left_group AS a", "'>' || right_group AS b")
    )
    rows = edges
    for side in _SIDES:
        rows = rows.unionByName(matches.members(side), allowMissingColumns=True)
    node = expr("coalesce('<' || left_group, '>' || right_group)")
    labelled = lookup_join(rows.withColumn("node", node), labels, "node").drop("node")
    sizes = labelled.groupBy("component").agg(
        (count("*") <= MAX_COMPONENT_ROWS).alias("fits")
    )
    return lookup_join(labelled, sizes, "component")


def _assign_tied_blocks(matches: GroupedMatches) -> DataFrame:
    """Assign the whole block of tied candidates at each seed instead of a single pair.

    A seed defines a *block*: all groups that tie for either of its endpoints. As long as they have
    no equally good edges elsewhere, the n-th left member of a block is paired with its n-th right
    member. Any number of homonyms is thus resolved in one pass instead of one pair per pass.
    """
    best_edges = {
        side: materialize(edges) for side, edges in _best_edges(matches).items()
    }
    seeds = materialize(_seeds(best_edges).withColumn("block", col("left_group")))

    def find_tied_groups(edges: DataFrame, side: str) -> DataFrame:
        """Return the groups on ``side`` whose edges tie with a seed at the opposite endpoint."""
        join_keys = [f"{_OPPOSITE_SIDE[side]}_group", "score"]
        tied = lookup_join(edges, seeds.select("block", *join_keys), join_keys)
        return materialize(
            tied.select("block", "score", f"{side}_group", f"{side}_first")
        )

    blocks = {side: find_tied_groups(matches.edges, side) for side in _SIDES}
    left, right = (
        _rank_block_members(
            matches, side, blocks, find_tied_groups(best_edges[side], side)
        )
        for side in _SIDES
    )
    return left.join(right, ["block", "score", "turn"]).select(*ASSIGNMENT_COLUMNS)


def _rank_block_members(
    matches: GroupedMatches,
    side: str,
    blocks: dict[str, DataFrame],
    candidate_groups: DataFrame,
) -> DataFrame:
    """Rank one side's members per block as ``turn``, stopping before the first with alternatives.

    A group has no alternatives if its best edges connect to the block's entire opposite side and
    nothing else. This can hold only for ``candidate_groups``, whose top-ranked edge connects to the
    block's seed.
    """
    group_col = f"{side}_group"
    member_col = f"{side}_member"
    other_side = blocks[_OPPOSITE_SIDE[side]]
    best_edges = lookup_join(
        matches.edges,
        candidate_groups.select("block", "score", group_col),
        [group_col, "score"],
    )
    edge_stats = (
        add_exists_flag(
            best_edges, other_side, ["block", f"{_OPPOSITE_SIDE[side]}_group"], "inside"
        )
        .groupBy("block", "score", group_col)
        .agg(count("*").alias("count"), bool_and("inside").alias("inside"))
    )
    eligible_groups = materialize(
        lookup_join(
            edge_stats.filter("inside"),
            other_side.groupBy("block").count(),
            ["block", "count"],
        )
    )
    ineligible_groups = blocks[side].join(
        eligible_groups, ["block", group_col], "left_anti"
    )
    cutoffs = ineligible_groups.groupBy("block").agg(
        F.min(f"{side}_first").alias("stop")
    )
    members = lookup_join(
        lookup_join(matches.members(side), eligible_groups, group_col),
        cutoffs,
        "block",
        "left",
    )
    ranked = add_row_numbers(
        members.filter(f"stop IS NULL OR {member_col} < stop"), ["block", member_col]
    )
    block_starts = ranked.groupBy("block").agg(F.min("position").alias("start"))
    return lookup_join(ranked, block_starts, "block").selectExpr(
        "block", "score", member_col, "position - start AS turn"
    )

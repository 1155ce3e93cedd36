"""Resolve pointer chains to their terminal nodes using pointer jumping (Wyllie 1979)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from placelink.operators.skew import lookup_join
from placelink.workspace import materialize_with, release_materialized

_JUMPS_PER_PASS = 3


def resolve_chain_ends(pointers: DataFrame) -> DataFrame:
    """Resolve each pointer (``node``, ``target``; one per node) to the end of its chain.

    Returns ``node``, the terminal ``target`` (which has no outgoing pointer), the number of
    ``hops`` to it, and ``ends``, which is false for nodes in or leading into a cycle. Each pass
    quadruples the distance covered. A chain has a node at every shorter distance from its end, so
    if a pass resolves no new nodes, only cycles remain.
    """
    state = pointers.selectExpr("node", "target", "1L AS hops", "false AS ends")
    state, metrics = materialize_with(state, open=count("*"))
    prev_unresolved_count = None
    while metrics["open"] not in (0, prev_unresolved_count):
        prev_unresolved_count = metrics["open"]
        successors = state.toDF("target", "next_target", "next_hops", "next_ends")
        active = state.filter("NOT ends")
        for _ in range(_JUMPS_PER_PASS):
            active = lookup_join(active, successors, "target", "left").selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ends, true) AS ends",
            )
        next_state, metrics = materialize_with(
            state.filter("ends").union(active), open=expr("count_if(NOT ends)")
        )
        release_materialized(state)
        state = next_state
    return state

"""Greedy assignment for connected components that are small enough to process in a single task."""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first
from pyspark.sql.pandas.types import to_arrow_schema

ASSIGNMENT_COLUMNS = ["left_member", "right_member", "score"]

_ROWS_PER_BATCH = 10_000


class _ComponentRow(NamedTuple):
    """An edge row (score and both groups set) or a member row (no score, only its side's group)."""

    component: str
    score: float | None
    left_group: str | None
    right_group: str | None
    left_member: Any
    right_member: Any


def assign_components(df: DataFrame) -> DataFrame:
    """Return the greedily assigned pairs, given edge and member rows labelled by ``component``."""
    sort_cols = ["component", desc_nulls_first("score"), "left_member", "right_member"]
    sorted_df = (
        df.select(*_ComponentRow._fields)
        .repartition("component")
        .sortWithinPartitions(*sort_cols)
    )
    schema = df.select(*ASSIGNMENT_COLUMNS).schema
    return sorted_df.mapInArrow(
        partial(_assign_batches, schema=to_arrow_schema(schema)), schema
    )


def _assign_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        _ComponentRow(*row)
        for batch in batches
        for row in zip(*batch.to_pydict().values())
    )
    components = (
        component_rows for _, component_rows in groupby(rows, attrgetter("component"))
    )
    assignments = (
        pair for component in components for pair in _assign_component(component)
    )
    while pairs := list(islice(assignments, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*pairs)), schema=schema)


def _assign_component(rows: Iterable[_ComponentRow]) -> Iterator[tuple]:
    """Assign one component. Expects its sorted members first, then edges by descending score."""
    unmatched_left = defaultdict(deque)
    unmatched_right = defaultdict(deque)
    for score, tied_rows in groupby(rows, attrgetter("score")):
        adjacency = defaultdict(list)
        for row in tied_rows:
            if score is not None:
                adjacency[row.left_group].append(row.right_group)
            elif row.left_group is not None:
                unmatched_left[row.left_group].append(row.left_member)
            else:
                unmatched_right[row.right_group].append(row.right_member)
        for pair in _assign_ties(adjacency, unmatched_left, unmatched_right):
            yield *pair, score


def _assign_ties(
    adjacency: dict, unmatched_left: dict, unmatched_right: dict
) -> Iterator[tuple]:
    """Within one score, match each left member in order to its smallest unmatched candidate."""
    left_heap = _build_group_heap(adjacency, unmatched_left)
    right_heaps = {
        group: _build_group_heap(adjacency[group], unmatched_right)
        for _, group in left_heap
    }
    while (left_group := _peek_min_group(left_heap, unmatched_left)) is not None:
        right_group = _peek_min_group(right_heaps[left_group], unmatched_right)
        if right_group is None:
            heapq.heappop(left_heap)
        else:
            yield unmatched_left[left_group].popleft(), unmatched_right[
                right_group
            ].popleft()


def _build_group_heap(groups: Iterable[str], unmatched: dict) -> list[tuple]:
    """Build a min-heap of the groups with unmatched members, keyed by the first such member."""
    return sorted((unmatched[group][0], group) for group in groups if unmatched[group])


def _peek_min_group(heap: list[tuple], unmatched: dict) -> str | None:
    """Return the group with the smallest unmatched member, lazily updating stale heap entries."""
    while heap:
        member, group = heap[0]
        if not unmatched[group]:
            heapq.heappop(heap)
        elif unmatched[group][0] != member:
            heapq.heapreplace(heap, (unmatched[group][0], group))
        else:
            return group
    return None

"""Collinear chaining of seed matches (Abouelhoda and Ohlebusch 2005) and chain alignment.

An *anchor* (x, y) is a seed that occurs at word x of a document and at word y of its source.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

Anchor = tuple[int, int]

# X-drop threshold: stop extending once the score falls this many edit costs below the best score.
_X_DROP_EDITS = 3


class Alignment(NamedTuple):
    """A word span from ``start`` to ``end`` that matches a source span with at most ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree for querying the maximum value inserted before a position."""

    def __init__(self, size: int, min_value: tuple):
        self._least = min_value
        self._nodes = [min_value] * (size + 1)

    def offer(self, position: int, value: tuple) -> None:
        node = position + 1
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def best_below(self, position: int) -> tuple:
        best = self._least
        while position:
            best = max(best, self._nodes[position])
            position &= position - 1
        return best


def find_collinear_chains(
    anchors: Sequence[Anchor], match_score: float, gap_cost: float
) -> Iterator[list[Anchor]]:
    """Split anchors with strictly increasing x into chains that also increase in y, best first.

    Each anchor adds ``match_score``, and each word between two anchors costs ``gap_cost`` on either
    side. That cost separates into one term per anchor, so the best predecessor is a prefix maximum.
    """
    sorted_ys = sorted({y for _, y in anchors})
    tree = PrefixMaxTree(len(sorted_ys), (float("-inf"), -1))
    scores, predecessors = [], []
    for index, (x, y) in enumerate(anchors):
        rank = bisect_left(sorted_ys, y)
        penalty = gap_cost * (x + y)
        best, predecessor = tree.best_below(rank)
        scores.append(match_score + max(best - penalty, 0))
        predecessors.append(predecessor if best > penalty else -1)
        tree.offer(rank, (scores[-1] + penalty, index))

    unused = [True] * len(anchors)
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and unused[index]:
            chain.append(anchors[index])
            unused[index], index = False, predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Iterable[Anchor],
    words_per_edit: int,
) -> list[Alignment]:
    """Return local alignments through the anchors, with at most one edit per ``words_per_edit``.

    Each uncovered anchor is extended in both directions. Adjacent alignments are merged if the gap
    is no longer than either of them and the edits stay within the limit.
    """
    alignments: list[Alignment] = []
    for x, y in chain:
        if alignments and x < alignments[-1].end:
            continue
        left, source_left, left_edits = extend_alignment(
            words, source, x - 1, y - 1, -1, words_per_edit
        )
        right, source_right, right_edits = extend_alignment(
            words, source, x, y, 1, words_per_edit
        )
        edits = left_edits + right_edits
        current = Alignment(
            x - left, x + right, y - source_left, y + source_right, edits
        )
        while alignments and current.start <= alignments[-1].start:
            alignments.pop()
        merged = (
            _merge_alignments(alignments[-1], current, words_per_edit)
            if alignments
            else None
        )
        if merged:
            alignments[-1] = merged
        else:
            alignments.append(current)
    return alignments


def extend_alignment(
    words: Sequence[int],
    source: Sequence[int],
    x: int,
    y: int,
    direction: int,
    edit_cost: int,
) -> tuple[int, int, int]:
    """Return the length on each side and the edit count of the best extension from (x, y).

    Each word scores 1 and each edit costs ``edit_cost``. For each edit count, only the
    furthest-reaching point on each diagonal is kept (Zhang, Schwartz, Wagner and Miller 2000).
    """
    max_len, max_source_len = (
        (len(words) - x, len(source) - y) if direction > 0 else (x + 1, y + 1)
    )
    best_score = 0
    best = (0, 0, 0)
    frontier = {0: 0}
    edits = 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, length in frontier.items():
            limit = min(max_len, max_source_len - diagonal)
            start = y + direction * diagonal
            while (
                length < limit
                and words[x + direction * length] == source[start + direction * length]
            ):
                length += 1
            score = length + min(diagonal, 0) - edit_cost * edits
            if score > best_score:
                best_score = score
                best = (length, length + diagonal, edits)
            if score > best_score - _X_DROP_EDITS * edit_cost:
                for shift, step in ((0, 1), (-1, 1), (1, 0)):
                    if length + step <= min(max_len, max_source_len - diagonal - shift):
                        next_frontier[diagonal + shift] = max(
                            length + step, next_frontier.get(diagonal + shift, 0)
                        )
        frontier, edits = next_frontier, edits + 1
    return best


def _merge_alignments(
    first: Alignment, second: Alignment, words_per_edit: int
) -> Alignment | None:
    """Merge two alignments if possible, counting a gap as fully replaced and an overlap as skipped."""
    gaps = second.start - first.end, second.source_start - first.source_end
    gap_edits = max(gaps) if min(gaps) >= 0 else abs(gaps[0]) + abs(gaps[1])
    edits = first.edits + gap_edits + second.edits
    in_order = (
        first.source_start < second.source_start
        and first.source_end < second.source_end
    )
    is_short_gap = gap_edits <= min(first.end - first.start, second.end - second.start)
    if in_order and is_short_gap and edits * words_per_edit <= second.end - first.start:
        return Alignment(
            first.start, second.end, first.source_start, second.source_end, edits
        )
    return None

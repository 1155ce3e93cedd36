"""Brute-force reference implementations used to verify the optimized ones."""

from collections import defaultdict


def jaro_winkler(a: str, b: str) -> float:
    window = max(0, max(len(a), len(b)) // 2 - 1)
    matched_b_indices, matched_a_chars = set(), []
    for i, char in enumerate(a):
        for j in range(max(0, i - window), min(len(b), i + window + 1)):
            if b[j] == char and j not in matched_b_indices:
                matched_b_indices.add(j)
                matched_a_chars.append(char)
                break
    m = len(matched_b_indices)
    if not m:
        return 0.0
    t = (
        sum(char != b[j] for char, j in zip(matched_a_chars, sorted(matched_b_indices)))
        // 2
    )
    score = (m / len(a) + m / len(b) + (m - t) / m) / 3
    prefix_len = max(n for n in range(min(4, len(a), len(b)) + 1) if a[:n] == b[:n])
    return round(score + 0.1 * prefix_len * (1 - score) if score > 0.7 else score, 9)


def edit_distance(a: str, b: str, transpositions: str = "none") -> int:
    """Return the edit distance between ``a`` and ``b``.

    ``transpositions`` is ``none`` (Levenshtein), ``adjacent`` (optimal string alignment, where no
    substring is edited twice) or ``any`` (unrestricted Damerau-Levenshtein).
    """
    d = [[i + j for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(
                d[i - 1][j] + 1,
                d[i][j - 1] + 1,
                d[i - 1][j - 1] + (a[i - 1] != b[j - 1]),
            )
            row = a.rfind(b[j - 1], 0, i - 1)
            column = b.rfind(a[i - 1], 0, j - 1)
            gap = (i - row - 2) + (j - column - 2)
            if min(row, column) >= 0 and (
                transpositions == "any" or transpositions == "adjacent" and not gap
            ):
                d[i][j] = min(d[i][j], d[row][column] + gap + 1)
    return d[-1][-1]


def levenshtein_similarity(a: str, b: str) -> float:
    return round(1 - edit_distance(a, b) / max(len(a), len(b)), 9)


def connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def greedy_assignment(candidates) -> set[tuple]:
    """Greedily pick one-to-one matches from (left id, right id, score) tuples, best score first."""
    matches = set()
    matched_left = set()
    matched_right = set()
    for left, right, score in sorted(candidates, key=lambda c: (-c[2], c[0], c[1])):
        if left not in matched_left and right not in matched_right:
            matches.add((left, right, score))
            matched_left.add(left)
            matched_right.add(right)
    return matches


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups

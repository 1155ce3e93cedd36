"""Brute-force reference implementations and invariant checks for the corpus operators."""

import re
import struct
import zlib
from collections import Counter
from itertools import accumulate, combinations

from tests.brute_force import connected_components, group_by_key

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SECRET_RULES = {
    "assign": (
        "(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def words(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall((text or "").encode().lower().decode())


def ngrams(sequence: list, width: int) -> list[tuple]:
    return [tuple(sequence[n : n + width]) for n in range(len(sequence) - width + 1)]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def component_ids(texts: list[str]) -> list[int]:
    shingles = [set(ngrams(words(text), 5)) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    component_id_by_node = {
        node: min(component)
        for component in connected_components(edges)
        for node in component
    }
    return [component_id_by_node.get(n, n) for n in range(len(shingles))]


def find_base_secrets(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in _SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match.groups()[-1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def is_within_edit_distance(a: list, b: list, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit``, using banded dynamic programming."""
    row = {j: j for j in range(min(len(b), limit) + 1)}
    for i, word in enumerate(a, 1):
        prev_row, row = row, {}
        for j in range(max(0, i - limit), min(len(b), i + limit) + 1):
            substitution_cost = prev_row.get(j - 1, limit + 1) + (
                j == 0 or word != b[j - 1]
            )
            row[j] = min(
                substitution_cost, prev_row.get(j, limit) + 1, row.get(j - 1, limit) + 1
            )
    return row.get(len(b), limit + 1) <= limit


def assert_sound_and_complete(texts: dict[int, str], passages: list[dict]) -> None:
    """Assert that passages are within their reported edit distance and cover all 50-word repeats."""
    for passage in passages:
        passage_words = words(
            texts[passage["doc_id"]][passage["start"] : passage["end"]]
        )
        source_words = words(
            texts[passage["source_id"]][passage["source_start"] : passage["source_end"]]
        )
        assert (passage["source_id"], passage["source_end"]) < (
            passage["doc_id"],
            passage["start"],
        )
        assert len(passage_words) == passage["n_words"] >= max(50, 5 * passage["edits"])
        assert is_within_edit_distance(passage_words, source_words, passage["edits"])

    spans = group_by_key((p["doc_id"], range(p["start"], p["end"])) for p in passages)
    seen = set()
    for doc_id, text in sorted(texts.items()):
        covered = [
            any(m.start() in span for span in spans[doc_id])
            for m in _WORD_PATTERN.finditer(text)
        ]
        hashes = list(map(hash, ngrams(words(text), 50)))
        for n, ngram_hash in enumerate(hashes):
            if n >= 50:
                seen.add(hashes[n - 50])
            assert ngram_hash not in seen or all(covered[n : n + 50])
        seen.update(hashes)


def assert_valid_packing(
    documents: list[tuple], chunks: list[dict], max_tokens: int = 2048
) -> float:
    """Validate the packed chunks of (id, token ids) documents and return the sequence fill ratio."""
    expected = Counter(
        (doc_id, start, len(chunk_ids), crc32(chunk_ids), len(ids))
        for doc_id, ids in documents
        for start in range(0, len(ids), max_tokens)
        for chunk_ids in [ids[start : start + max_tokens]]
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    assert (
        Counter(tuple(chunk[name] for name in columns) for chunk in chunks) == expected
    )

    sequences = group_by_key(
        (c["sequence_id"], (c["offset"], c["length"])) for c in chunks
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= max_tokens
    return sum(chunk["length"] for chunk in chunks) / max(
        max_tokens * len(sequences), 1
    )

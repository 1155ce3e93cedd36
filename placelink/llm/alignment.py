"""Find the passages shared by two excerpts, regardless of how their edits are distributed.

Extending a chain's anchors is fast, but stops where edits are dense. Seeds left uncovered are
checked with exact edit distances.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, compress, count, islice, pairwise, repeat, starmap
from operator import ne

from placelink.llm.chaining import Alignment, Anchor, align_chain
from placelink.llm.seeds import PassageSearchConfig

# Number of candidate passage ends buffered at a time. Each batch is checked furthest first.
_MAX_CACHED_ENDS = 128


def find_passages_between(
    words: Sequence[int],
    source: Sequence[int],
    chain: Iterable[Anchor],
    config: PassageSearchConfig,
) -> list[Alignment]:
    """Return alignments that together reach the first and last seed of every shared passage."""

    def reverse_offsets(alignments: list[Alignment]) -> list[Alignment]:
        n, m = len(words), len(source)
        return [
            Alignment(n - b, n - a, m - d, m - c, edits)
            for a, b, c, d, edits in alignments
        ]

    extended = align_chain(words, source, chain, config.words_per_edit)
    extended = [aln for aln in extended if aln.end - aln.start >= config.min_words]
    # Two overlapping alignments are often one passage, so search again from the start of the first.
    overlapping = [
        first for first, second in pairwise(extended) if second.start < first.end
    ]
    passages = _add_missing_passages(
        words, source, [aln for aln in extended if aln not in overlapping], config
    )
    if passages:
        passages = reverse_offsets(
            _add_missing_passages(
                words[::-1], source[::-1], reverse_offsets(passages), config
            )
        )
    return passages + overlapping


def find_passages_within(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    offset: int,
    config: PassageSearchConfig,
) -> list[Alignment]:
    """Find passages shared by two excerpts of one text, where ``words`` starts ``offset`` words later.

    The text is split between the two sides of the chain so that no passage overlaps its source.
    """
    start = chain[0][0] + offset
    source_end = chain[-1][1] + config.seed_words
    split_at = min(start, (start + source_end) // 2)
    skipped = max(split_at - offset, 0)
    anchors = [(x - skipped, y) for x, y in chain if y < split_at]
    passages = find_passages_between(
        words[skipped:], source[:split_at], anchors, config
    )
    return [
        aln._replace(start=aln.start + skipped, end=aln.end + skipped)
        for aln in passages
    ]


def _add_missing_passages(
    words: Sequence[int],
    source: Sequence[int],
    passages: list[Alignment],
    config: PassageSearchConfig,
) -> list[Alignment]:
    """Add the longest passage starting at each seed that no passage covers yet."""
    width = config.seed_words
    covered = bytearray(len(words))
    for start, end, *_ in passages:
        covered[start:end] = b"\1" * (end - start)
    uncovered_mask = bytes(width)
    # Skip seeds too close to the end of the excerpt to start a passage.
    gaps = re.finditer(
        uncovered_mask + b"+", covered[: max(len(words) - config.min_distance, 0)]
    )
    gap_seeds = [
        seed
        for gap in gaps
        for seed in enumerate(
            _iter_ngrams(words[slice(*gap.span())], width), gap.start()
        )
    ]
    if not gap_seeds or not (
        matched := {ngram for _, ngram in gap_seeds}.intersection(
            _iter_ngrams(source, width)
        )
    ):
        return passages
    doc_ngrams = list(_iter_ngrams(words, width))
    source_ngrams = list(_iter_ngrams(source, width))
    shared = set(doc_ngrams).intersection(source_ngrams)
    doc_seeds, source_seeds = (
        list(compress(count(), map(shared.__contains__, ngrams)))
        for ngrams in (doc_ngrams, source_ngrams)
    )
    last_seed = doc_seeds[-1]
    candidate_seeds = [
        x
        for x, ngram in gap_seeds
        if ngram in matched and last_seed - x >= config.min_distance
    ]
    if not candidate_seeds:
        return passages
    can_start = _build_start_filter(words, source, doc_seeds, config.min_words, config)
    if not any(map(can_start, candidate_seeds)):
        return passages
    source_positions = defaultdict(list)
    visited = set()
    for y in source_seeds:
        source_positions[source_ngrams[y]].append(y)
    matches = {x: source_positions[doc_ngrams[x]] for x in doc_seeds}
    min_source_words = config.min_words - config.min_words // config.words_per_edit
    source_can_start = _build_start_filter(
        source, words, source_seeds, min_source_words, config
    )
    for x in candidate_seeds:
        if covered[x : x + width] != uncovered_mask:
            continue
        visited.add(x)
        if not can_start(x):
            continue
        for y in matches[x]:
            if (
                y
                and x - 1 in visited
                and words[x - 1] == source[y - 1]
                or not source_can_start(y)
            ):
                continue
            if new := _longest_from(
                words[: last_seed + width], source, x, y, matches, config
            ):
                passages = [
                    old for old in passages if old.start < x or old.end > new.end
                ] + [new]
                covered[x : new.end] = b"\1" * (new.end - x)
                break
    return passages


def _build_start_filter(
    words: Sequence[int],
    other: Sequence[int],
    seeds: list[int],
    min_length: int,
    config: PassageSearchConfig,
) -> Callable[[int], bool]:
    """Return a predicate for whether one of the shared ``seeds`` can start a passage.

    Each word missing from ``other`` costs at least one edit.
    """
    word_scores = dict.fromkeys(other, 1)
    width = config.seed_words
    prefix_scores = [
        0,
        *accumulate(map(word_scores.get, words, repeat(1 - config.words_per_edit))),
    ]
    best_end_scores = list(
        accumulate([prefix_scores[x + width] for x in reversed(seeds)], max)
    )[::-1]

    def can_start(x: int) -> bool:
        first_end = bisect_left(seeds, x + min_length - width)
        return first_end < len(seeds) and best_end_scores[first_end] >= prefix_scores[x]

    return can_start


def _longest_from(
    words: Sequence[int],
    source: Sequence[int],
    x: int,
    y: int,
    matches: dict[int, list[int]],
    config: PassageSearchConfig,
) -> Alignment | None:
    """Return the longest passage from (x, y) to one of ``matches`` (source positions by seed)."""
    width = config.seed_words
    words_per_edit = config.words_per_edit
    words = words[x : x + (len(source) - y) * words_per_edit // (words_per_edit - 1)]
    source = source[y:]
    # The common prefix does not affect the edit distance.
    prefix_len = next(
        compress(count(), map(ne, words, source)), min(len(words), len(source))
    )
    longest = (
        Alignment(x, x + prefix_len, y, y + prefix_len, 0)
        if prefix_len >= config.min_words
        else None
    )
    candidates = _candidate_lengths(words, source, prefix_len, config)
    lengths = {length for length in candidates if x + length - width in matches}
    if not lengths:
        return longest

    def find_best_alignment(
        length: int, pos_deltas: int, neg_deltas: int
    ) -> Alignment | None:
        best = None
        max_edits = length // config.words_per_edit
        positions = matches[x + length - width]
        expected = y + length - width
        band = slice(
            bisect_left(positions, expected - max_edits),
            bisect_right(positions, expected + max_edits),
        )
        for position in positions[band]:
            remaining = position + width - y - prefix_len
            mask = (1 << max(remaining, 0)) - 1
            edits = length - prefix_len - min(remaining, 0)
            edits += (pos_deltas & mask).bit_count() - (neg_deltas & mask).bit_count()
            if edits <= max_edits:
                best = Alignment(x, x + length, y, position + width, edits)
                max_edits = edits - 1
        return best

    max_length = max(lengths)
    steps = _distance_steps(
        words[prefix_len:max_length],
        source[prefix_len : max_length + max_length // words_per_edit],
    )
    ends = (
        (length, *step)
        for length, step in enumerate(steps, prefix_len + 1)
        if length in lengths
    )
    while batch := list(islice(ends, _MAX_CACHED_ENDS)):
        longest = next(
            filter(None, starmap(find_best_alignment, reversed(batch))), longest
        )
    return longest


def _candidate_lengths(
    words: Sequence[int],
    source: Sequence[int],
    prefix_len: int,
    config: PassageSearchConfig,
) -> Iterator[int]:
    """Yield feasible passage lengths beyond the common prefix. Each unmatched word costs an edit."""
    surplus: dict[int, int] = defaultdict(int)
    unmatched, source_end = 0, prefix_len
    for length, word in enumerate(words[prefix_len:], prefix_len + 1):
        max_edits = length // config.words_per_edit
        surplus[word] += 1
        unmatched += surplus[word] > 0
        for source_word in source[source_end : length + max_edits]:
            unmatched -= surplus[source_word] > 0
            surplus[source_word] -= 1
        source_end = length + max_edits
        if unmatched <= max_edits and length >= config.min_words:
            yield length


def _distance_steps(
    words: Sequence[int], source: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """For each word, yield bitmasks of the source positions that raise and lower the edit distance.

    Each pair encodes one column of the dynamic programming table, computed with the bit-parallel
    algorithm of Myers (1999).
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(source):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(source)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in words:
        match_or_neg = match_masks[word] | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield vert_pos, vert_neg


def _iter_ngrams(words: Sequence[int], width: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(width)))

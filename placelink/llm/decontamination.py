"""Find benchmark passages in documents with a prefix-filtered set join (Xiao et al. 2008)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    collect_set,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    unhex,
)

from placelink.llm.batches import (
    to_list_array,
    sizes_to_bounds,
    split_by_size,
    concat_ranges,
    remaining_in_row,
    bounds_to_row_indices,
    slice_text_batches,
)
from placelink.llm.bloom import BIT_FIELDS, WORD_FIELD, BloomFilter
from placelink.llm.corpus import (
    in_small_batches,
    select_texts,
    text_or_empty,
    exclude_documents,
)
from placelink.llm.words import NON_ALPHANUMERIC, Words, ngram_hashes
from placelink.operators.skew import fanout_join, lookup_join
from placelink.workspace import materialize, materialize_with, scratch_scope

# The Bloom filters are queried once per corpus word, so they are oversized by this factor.
_FILTER_HEADROOM = 16

_CONTEXT_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark passage in a document.

    Each sliding window of ``window_words`` words in an item is a probe; a shorter item is a single
    probe. A probe matches a document span of the same length if the span contains at least
    ``min_percent`` of the probe's distinct shingles. With ``verbatim``, the span must also equal
    the probe word for word.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100
    verbatim: bool = True


@in_small_batches
def find_contamination(
    docs: DataFrame, items: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each row of ``docs``.

    ``items`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. ``hit_words`` lists the zero-based positions of the
    words covered by any match, and ``item_ids`` the distinct matching items; both sort ascending.

    The first scan counts how often each probe shingle occurs in the corpus. A probe that requires k
    of its n shingles cannot match without one of its n - k + 1 rarest, so the second scan emits
    only the positions of those shingles, with their context words. These are joined to the probes,
    pruned by length and position filters, and verified. Full texts are never shuffled, and the
    benchmark can be of any size.

    Null and empty texts have no words. An item with a null ID contributes to ``hit_words`` but not
    to ``item_ids``. Rows with null or duplicate document IDs are reported individually. Empty
    ``items`` yields no matches, and empty ``docs`` yields no rows.
    """
    texts = select_texts(docs)
    with scratch_scope() as materialize_result:
        windows, metrics = materialize_with(
            _build_probes(items, config), widths=collect_set("width")
        )
        probes = materialize(windows.drop("item_id").distinct())
        prefixes = _explode_prefix_shingles(
            probes, _count_shingle_frequencies(texts, probes, metrics["widths"]), config
        )
        scanned = materialize(
            _places(texts, prefixes, metrics["widths"], config.window_words - 1)
        )
        candidates = fanout_join(
            scanned.filter("shingle IS NOT NULL"), prefixes, ["shingle"]
        )
        matches = materialize(_verify_candidates(candidates, config))

        hit_words = matches.selectExpr(
            "row", "explode(sequence(start, end - 1)) AS value"
        )
        probe_items = windows.selectExpr("probe", "item_id AS value").distinct()
        item_ids = fanout_join(
            matches.select("row", "probe").distinct(), probe_items, ["probe"]
        )
        result = scanned.filter("shingle IS NULL").select("row", "doc_id", "n_words")
        for name, values in (("hit_words", hit_words), ("item_ids", item_ids)):
            aggregated = values.groupBy("row").agg(
                sort_array(collect_set("value")).alias(name)
            )
            result = result.join(aggregated, "row", "left")
            result = result.withColumn(name, coalesce(name, array()))
        return materialize_result(result.drop("row"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item, keeping all columns.

    Rows that share an ID, including null, are all dropped if any of them is contaminated.
    """
    contamination = find_contamination(docs, items, config)
    return exclude_documents(docs, contamination.filter("size(hit_words) > 0"))


def _build_probes(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per item window, with its words, shingles and a hash as the ``probe`` key."""

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(
            batches, _CONTEXT_WORDS_PER_BATCH // config.window_words + 1
        ):
            words = Words.of(batch["text"], NON_ALPHANUMERIC)
            item_idx = bounds_to_row_indices(words.bounds)
            sizes = np.minimum(words.counts, config.window_words)[item_idx]
            widths = np.minimum(sizes, config.shingle_words)
            for width in np.unique(widths).tolist():
                starts = np.flatnonzero(
                    (widths == width) & (remaining_in_row(words.bounds) >= sizes)
                )
                ngrams = ngram_hashes(words.hashes(), width)
                spans = _extract_spans(words, ngrams, width, starts, sizes[starts])
                columns = [
                    batch["item_id"].take(item_idx[starts]),
                    widths[starts],
                    *spans,
                ]
                yield pa.record_batch(
                    columns, ["item_id", "width", "words", "shingles"]
                )

    id_type = items.select("item_id").dtypes[0][1]
    schema = f"item_id {id_type}, width long, words array<string>, shingles array<long>"
    windows = items.select("item_id", text_or_empty().alias("text")).mapInArrow(
        extract_windows, schema
    )
    return windows.withColumn("probe", unhex(sha2(array_join("words", " "), 256)))


def _count_shingle_frequencies(
    texts: DataFrame, probes: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count the corpus frequency of each probe ``shingle``, omitting those that never occur."""
    probe_shingles = probes.selectExpr("explode(shingles) AS shingle").distinct()
    shingle_filter = _broadcast_bloom_filter(materialize(probe_shingles))

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"], NON_ALPHANUMERIC)
            for _, ngrams, positions in _filter_shingles(
                words, widths, shingle_filter.value
            ):
                shingles, counts = np.unique(
                    ngrams[positions].view(np.int64), return_counts=True
                )
                yield pa.record_batch({"shingle": shingles, "frequency": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _explode_prefix_shingles(
    probes: DataFrame, frequencies: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Explode each probe into one row per prefix ``shingle`` that occurs in the corpus."""
    probe_shingles = probes.selectExpr(
        "probe", "explode(array_distinct(shingles)) AS shingle"
    )
    by_rarity = Window.partitionBy("probe").orderBy(
        asc_nulls_first("frequency"), "shingle"
    )
    ranked = lookup_join(probe_shingles, frequencies, "shingle", "left")
    ranked = ranked.withColumn("rarity", row_number().over(by_rarity)).filter(
        "frequency > 0"
    )
    set_size = size(array_distinct("shingles"))
    with_threshold = probes.withColumn(
        "needed", ceil(set_size * config.min_percent / 100)
    )
    prefixes = ranked.join(with_threshold, "probe").filter(
        F.col("rarity") <= set_size - F.col("needed") + 1
    )
    return materialize(prefixes.drop("frequency", "rarity"))


def _places(
    texts: DataFrame, prefixes: DataFrame, widths: Sequence[int], radius: int
) -> DataFrame:
    """Emit one row per document, plus one per position (``place``) that may hold a prefix shingle.

    Position rows include up to ``radius`` context words on each side. ``near_from`` is the position
    of the first context word.
    """
    prefix_filter = _broadcast_bloom_filter(prefixes)
    long_cols = ["row", "doc_id", "n_words", "shingle", "place", "near_from"]
    list_fields = {
        "near_words": pa.list_(pa.string()),
        "near_shingles": pa.list_(pa.int64()),
    }
    schema = pa.schema(dict.fromkeys(long_cols, pa.int64()) | list_fields)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"], NON_ALPHANUMERIC)
            doc_cols = [batch["row"], batch["doc_id"], pa.array(words.counts)]
            null_cols = [
                pa.nulls(len(batch), dtype) for dtype in schema.types[len(doc_cols) :]
            ]
            yield pa.record_batch(doc_cols + null_cols, schema)
            for width, ngrams, candidate_positions in _filter_shingles(
                words, widths, prefix_filter.value
            ):
                context_sizes = np.full(len(candidate_positions), 2 * radius + 1)
                for batch_slice in split_by_size(
                    context_sizes, _CONTEXT_WORDS_PER_BATCH
                ):
                    positions = candidate_positions[batch_slice]
                    doc_idx = words.text_at(positions)
                    doc_starts = words.bounds[doc_idx]
                    starts = np.maximum(positions - radius, doc_starts)
                    sizes = (
                        np.minimum(positions + radius + 1, words.bounds[doc_idx + 1])
                        - starts
                    )
                    hit_cols = [
                        ngrams[positions].view(np.int64),
                        positions - doc_starts,
                        starts - doc_starts,
                    ]
                    context_cols = _extract_spans(words, ngrams, width, starts, sizes)
                    yield pa.record_batch(
                        [
                            *(col.take(doc_idx) for col in doc_cols),
                            *hit_cols,
                            *context_cols,
                        ],
                        schema,
                    )

    ddl_fields = [f"{name} long" for name in long_cols]
    ddl_fields += ["near_words array<string>", "near_shingles array<long>"]
    with_row_id = texts.withColumn("row", monotonically_increasing_id())
    return with_row_id.mapInArrow(scan, ", ".join(ddl_fields))


def _verify_candidates(candidates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return verified matches as ``row``, ``probe``, ``start`` and ``end``, with possible duplicates."""
    length_filtered = candidates.filter("n_words - width + 1 >= needed")
    # The span must cover the shingle and lie within the document. For a verbatim match, the shingle
    # must also have the same offset in the span as in the probe.
    min_start = expr("greatest(0, place + width - size(words))")
    max_start = expr("least(place, greatest(0, n_words - size(words)))")
    if config.verbatim:
        start = expr("place - array_position(shingles, shingle) + 1")
    else:
        start = explode(sequence(min_start, max_start))
    aligned = length_filtered.withColumn("start", start).filter(
        F.col("start").between(min_start, max_start)
    )

    slice_start = "int(greatest(start - near_from, 0)) + 1"
    shared_shingles = f"array_intersect(shingles, slice(near_shingles, {slice_start}, size(shingles)))"
    matches = aligned.filter(f"size({shared_shingles}) >= needed")
    if config.verbatim:
        matches = matches.filter(
            f"slice(near_words, {slice_start}, size(words)) = words"
        )
    end = "least(start + size(words), n_words) AS end"
    return matches.selectExpr("row", "probe", "start", end)


def _broadcast_bloom_filter(shingles: DataFrame) -> Broadcast[np.ndarray]:
    """Build a Bloom filter on the ``shingle`` column and broadcast its bit array (at most 8 MB)."""
    bloom_filter = BloomFilter.of(
        shingles, F.col("shingle"), shingles.count() * _FILTER_HEADROOM
    )
    return shingles.sparkSession.sparkContext.broadcast(
        np.frombuffer(bloom_filter.words, np.uint64)
    )


def _filter_shingles(
    words: Words, widths: Sequence[int], filter_words: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with all its shingle hashes and the positions that pass the Bloom filter."""
    hashes = words.hashes()
    remaining = remaining_in_row(words.bounds)
    for width in widths:
        ngrams = ngram_hashes(hashes, width)
        blocks = filter_words[(ngrams >> WORD_FIELD).view(np.int64) % len(filter_words)]
        positions = np.flatnonzero(remaining >= width)
        for shift in BIT_FIELDS:
            positions = positions[
                (blocks[positions] >> (ngrams[positions] >> shift & 63) & 1).astype(
                    bool
                )
            ]
        yield width, ngrams, positions


def _extract_spans(
    words: Words, ngrams: np.ndarray, width: int, starts: np.ndarray, sizes: np.ndarray
) -> list[pa.Array]:
    """Return the words and shingles of the given spans as two list columns."""
    span_words = words.vocabulary.take(words.codes[concat_ranges(starts, sizes)]).view(
        pa.string()
    )
    n_shingles = sizes - width + 1
    shingles = ngrams[concat_ranges(starts, n_shingles)].view(np.int64)
    return [
        to_list_array(span_words, sizes_to_bounds(sizes)),
        to_list_array(shingles, sizes_to_bounds(n_shingles)),
    ]

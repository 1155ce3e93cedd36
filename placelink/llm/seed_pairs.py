"""Use seed pairs to find a passage's source when its individual seeds point to other documents.

A passage shares two seeds with its source that are at least ``min_distance`` words apart (the
*near* and *far* endpoints), and no shorter fragment contains both. Sources are therefore looked up
again by seed pair wherever a seed is still *open*: repeated, but outside all passages found so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr, struct

from placelink.llm import bloom
from placelink.llm.batches import split_by_size, concat_ranges
from placelink.llm.corpus import hash_filter, bloom_prefilter
from placelink.llm.seeds import (
    PassageSearchConfig,
    group_by_document,
    one_per_seed,
    packed_schema,
    global_positions,
)
from placelink.operators.skew import fanout_join, lookup_join
from placelink.workspace import (
    materialize,
    materialize_with,
    release_materialized,
    scratch_scope,
)

_PAIRS_PER_BATCH = 1 << 16
_MAX_BUFFERED_PAIRS = 1 << 17

# A pair's hash is the near seed XOR the far seed rotated left by this many bits.
_ROTATION_BITS = 29
_PAIR_HASH_EXPR = f"seed ^ (shiftleft(far_seed, {_ROTATION_BITS}) | shiftrightunsigned(far_seed, {64 - _ROTATION_BITS}))"

_JOIN_KEY = ["pair"]

_POSITIONS_SCHEMA = "doc_id long, x int, far_x int"

# Maps a partition's documents to one row per candidate pair that may match a query pair.
_PairGenerator = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class SharedPairs(NamedTuple):
    """Result of looking up all open pairs, reusable because later lookups only query a subset.

    Attributes:
        preceded: Query pairs that have an earlier occurrence, with the first one as ``source``.
        ends: Seeds from all documents that may be an endpoint of a query pair.
    """

    preceded: DataFrame
    ends: DataFrame


def find_shared_pairs(
    seeds: DataFrame, marked_seeds: DataFrame, config: PassageSearchConfig
) -> SharedPairs:
    """Find the first occurrence of each pair that has an ``untouched`` seed in ``marked_seeds``."""

    def join_first_occurrences(
        queries: DataFrame, shard_endpoints: DataFrame, generate_pairs: _PairGenerator
    ) -> DataFrame:
        schema = f"{_POSITIONS_SCHEMA}, pair long, times long"
        candidates = shard_endpoints.mapInArrow(
            lambda batches: _local_first_occurrences(generate_pairs(batches)), schema
        )
        first_occurrences = materialize(_global_first_occurrences(candidates))
        queries = queries.filter(
            bloom_prefilter(first_occurrences.select(_JOIN_KEY), col("pair"))
        )
        return lookup_join(queries, first_occurrences, _JOIN_KEY).filter(
            "source < struct(doc_id, x, far_x)"
        )

    query_pairs, distinct_counts = _build_query_pairs(marked_seeds, config)
    endpoints = materialize(
        _filter_endpoint_seeds(seeds, query_pairs, distinct_counts, config)
    )
    matches = _match_in_shards(
        query_pairs, distinct_counts, endpoints, config, join_first_occurrences
    )
    release_materialized(query_pairs)
    return SharedPairs(matches, endpoints)


def build_pair_chains(
    seeds: DataFrame,
    marked_seeds: DataFrame,
    config: PassageSearchConfig,
    all_sources: bool,
    shared_pairs: SharedPairs | None = None,
) -> DataFrame:
    """Build chains linking each pair with an ``untouched`` seed to the pair's first occurrence.

    The first occurrence may contain both seeds but not the text between them. With ``all_sources``,
    pairs of two open seeds are linked to every earlier occurrence, which is quadratic in the number
    of documents that share only the pair.

    Pass ``shared_pairs`` to reuse a ``find_shared_pairs`` result. With ``all_sources``, it may come
    from an earlier pass in which more seeds were open.
    """

    def join_all_occurrences(
        queries: DataFrame, shard_endpoints: DataFrame, generate_pairs: _PairGenerator
    ) -> DataFrame:
        candidates = shard_endpoints.mapInArrow(
            generate_pairs, f"{_POSITIONS_SCHEMA}, pair long"
        )
        candidates = materialize(
            candidates.select(
                *_JOIN_KEY, struct("doc_id", "x", "far_x").alias("source")
            )
        )
        return _matches_to_spans(fanout_join(queries, candidates, _JOIN_KEY), config)

    shared_pairs = shared_pairs or find_shared_pairs(seeds, marked_seeds, config)
    if all_sources:
        may_occur_earlier = hash_filter(
            shared_pairs.preceded.select(_JOIN_KEY).distinct()
        )
        query_pairs, distinct_counts = _build_query_pairs(
            marked_seeds, config, may_occur_earlier
        )
        endpoints = materialize(
            _filter_endpoint_seeds(
                shared_pairs.ends, query_pairs, distinct_counts, config
            )
        )
        spans = _aggregate_endpoints(
            _match_in_shards(
                query_pairs, distinct_counts, endpoints, config, join_all_occurrences
            )
        )
        release_materialized(query_pairs, endpoints)
    else:
        spans = _matches_to_spans(shared_pairs.preceded, config)
    xs, ys = (
        f"array(int(near {op} {2**32}), int(far {op} {2**32}))" for op in ("div", "%")
    )
    return spans.selectExpr("doc_id", "source_id", f"{xs} AS xs", f"{ys} AS ys")


def _build_query_pairs(
    marked_seeds: DataFrame,
    config: PassageSearchConfig,
    requery_filter: Callable | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Return the pairs with an open seed, plus approximate distinct counts of pairs and endpoints.

    With ``requery_filter``, a pair is kept only if it passes the filter and both seeds are open.
    """

    def generate_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_explode_numbered_seeds, batches):
            x, seed, repeats, room, is_open, _ = map(np.asarray, batch.columns[1:])
            eligible = is_open if requery_filter else repeats
            rotated = _rotate_left(seed)
            for near, far in _pairs(batch, eligible, eligible, config, 0):
                # A source in the same document must fit between the first occurrences and the pair.
                n_words = x[far] - x[near] + config.seed_words
                fits = np.minimum(room[near] + _slack(config), room[far]) >= n_words
                selected = (
                    requery_filter(seed[near] ^ rotated[far])
                    if requery_filter
                    else is_open[near] | is_open[far]
                )
                near, far = (indices[fits & selected] for indices in (near, far))
                yield _rows(batch, near, far, seed=seed[near], far_seed=seed[far])

    query_seeds = marked_seeds.select(
        "doc_id", "x", "seed", "repeats", "room", "untouched"
    )
    return materialize_with(
        query_seeds.mapInArrow(
            generate_queries, f"{_POSITIONS_SCHEMA}, seed long, far_seed long"
        ),
        pair=approx_count_distinct(expr(_PAIR_HASH_EXPR)),
        seed=approx_count_distinct("seed"),
        far_seed=approx_count_distinct("far_seed"),
    )


def _filter_endpoint_seeds(
    seeds: DataFrame,
    query_pairs: DataFrame,
    distinct_counts: dict[str, int],
    config: PassageSearchConfig,
) -> DataFrame:
    """Keep the seeds that may form a query pair with another seed in the same document."""
    endpoint_filters = [
        hash_filter(query_pairs.select(name), distinct_counts[name])
        for name in ("seed", "far_seed")
    ]
    min_distance, max_distance = _distance_range(config, _slack(config))

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_explode_numbered_seeds, batches):
            positions, (opens, closes) = global_positions(batch), (
                f(batch["seed"].to_numpy()) for f in endpoint_filters
            )
            near_positions = positions[opens]
            far_positions = positions[closes]
            opens[opens] = np.less(
                *np.searchsorted(
                    far_positions, near_positions + [[min_distance], [max_distance + 1]]
                )
            )
            closes[closes] = np.less(
                *np.searchsorted(
                    near_positions, far_positions - [[max_distance], [min_distance - 1]]
                )
            )
            for name, flags in (("opens", opens), ("closes", closes)):
                batch = batch.append_column(name, pa.array(flags))
            yield group_by_document(batch.filter(opens | closes))

    projected = seeds.select(
        [name for name in ("doc_id", "x", "seed", "nth") if name in seeds.columns]
    )
    return projected.mapInArrow(
        filter_batches, packed_schema("x", "seed", "nth", "opens", "closes")
    )


def _match_in_shards(
    query_pairs: DataFrame,
    distinct_counts: dict[str, int],
    endpoints: DataFrame,
    config: PassageSearchConfig,
    match: Callable[[DataFrame, DataFrame, _PairGenerator], DataFrame],
) -> DataFrame:
    """Run ``match`` on each shard's queries, endpoints and pair generator, and union the results.

    Documents contain dozens of pairs per seed, and only a Bloom filter keeps them out of the
    shuffle. Shards are therefore sized to the capacity of a single filter.
    """
    n_shards = distinct_counts["pair"] // bloom.capacity() + 1
    shard_counts = {
        name: min(n, distinct_counts["pair"] // n_shards + 1)
        for name, n in distinct_counts.items()
    }
    endpoints_fit_filter = (
        max(distinct_counts["seed"], distinct_counts["far_seed"]) <= bloom.capacity()
    )

    def match_shard(shard: int) -> DataFrame:
        queries = query_pairs.filter(f"pmod(seed, {n_shards}) = {shard}").withColumn(
            "pair", expr(_PAIR_HASH_EXPR)
        )
        pair_filter = hash_filter(queries.select(_JOIN_KEY), shard_counts["pair"])

        def generate_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(one_per_seed, batches):
                seed, opens, closes = (
                    np.asarray(batch[n]) for n in ("seed", "opens", "closes")
                )
                opens = opens & (seed % n_shards == shard)
                rotated = _rotate_left(seed)
                for near, far in _pairs(batch, opens, closes, config, _slack(config)):
                    pair_hashes = seed[near] ^ rotated[far]
                    mask = pair_filter(pair_hashes)
                    yield _rows(batch, near[mask], far[mask], pair=pair_hashes[mask])

        with scratch_scope() as keep:
            shard_endpoints = (
                endpoints
                if endpoints_fit_filter
                else materialize(
                    _filter_endpoint_seeds(endpoints, queries, shard_counts, config)
                )
            )
            return keep(
                match(queries.drop("seed", "far_seed"), shard_endpoints, generate_pairs)
            )

    return reduce(lambda acc, df: acc.union(df), map(match_shard, range(n_shards)))


def _explode_numbered_seeds(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Explode to one row per seed, adding the sequence number ``nth`` if it is missing.

    Differences in ``nth`` count the shared seeds between two rows, even after filtering.
    """
    seeds = one_per_seed(documents)
    if "nth" in seeds.column_names:
        return seeds
    return seeds.append_column("nth", pa.array(np.arange(len(seeds), dtype=np.int32)))


def _rotate_left(seeds: np.ndarray) -> np.ndarray:
    bits = seeds.view(np.uint64)
    return (bits << _ROTATION_BITS | bits >> 64 - _ROTATION_BITS).view(np.int64)


def _distance_range(config: PassageSearchConfig, slack: int) -> tuple[int, int]:
    return config.min_distance - slack, config.min_distance + config.min_words + slack


def _slack(config: PassageSearchConfig) -> int:
    return 2 * config.min_words // config.words_per_edit


def _pairs(
    seeds: pa.RecordBatch,
    opens: np.ndarray,
    closes: np.ndarray,
    config: PassageSearchConfig,
    slack: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of seed pairs that could bound a passage of up to twice ``min_words``.

    The ``opens`` and ``closes`` masks select the near and far endpoints. An edit invalidates at
    most ``seed_words`` seeds, so enough shared seeds must lie between the two. A passage's source
    may be up to ``slack`` words longer or shorter.
    """
    (min_distance, max_distance), nth = (
        _distance_range(config, slack),
        seeds["nth"].to_numpy(),
    )
    near_indices = np.flatnonzero(opens)
    far_indices = np.flatnonzero(closes)
    positions = global_positions(seeds)
    starts, ends = np.searchsorted(
        positions[far_indices],
        positions[near_indices] + [[min_distance], [max_distance + 1]],
    )
    sizes = ends - starts
    for rows in split_by_size(sizes, _PAIRS_PER_BATCH):
        near = np.repeat(near_indices[rows], sizes[rows])
        far = far_indices[concat_ranges(starts[rows], sizes[rows])]
        distance = np.maximum(
            positions[far] - positions[near] - slack, config.min_distance
        )
        n_missing = distance - (nth[far] - nth[near])
        n_words = distance + config.seed_words
        is_dense = n_missing * config.words_per_edit <= n_words * config.seed_words
        yield near[is_dense], far[is_dense]


def _rows(
    seeds: pa.RecordBatch, near: np.ndarray, far: np.ndarray, **extra_columns
) -> pa.RecordBatch:
    positions = {"x": seeds["x"].take(near), "far_x": seeds["x"].take(far)}
    return pa.record_batch(
        {"doc_id": seeds["doc_id"].take(near)} | positions | extra_columns
    )


def _local_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each buffer of rows to every pair's first occurrence and count (``times``).

    Assumes that each document's pairs arrive in position order.
    """
    for first_batch in batches:
        buffer, n_rows = [first_batch], len(first_batch)
        while (
            n_rows < _MAX_BUFFERED_PAIRS
            and (batch := next(filter(len, batches), None)) is not None
        ):
            buffer.append(batch)
            n_rows += len(batch)
        rows = pa.concat_batches(buffer).sort_by("doc_id")
        pairs, counts = rows["pair"].value_counts().flatten()
        yield rows.take(pc.index_in(pairs, rows["pair"])).append_column("times", counts)


def _global_first_occurrences(candidates: DataFrame) -> DataFrame:
    """Reduce ``_local_first_occurrences`` output to each pair's first ``source`` without a sort.

    Every query pair is also a candidate, so a pair that occurs only once has no source.
    """
    per_document = (
        candidates.repartition(*_JOIN_KEY)
        .groupBy(*_JOIN_KEY, "doc_id")
        .agg(
            expr("min(shiftleft(bigint(x), 32) + far_x) AS ends"),
            F.sum("times").alias("times"),
        )
    )
    agg_exprs = [
        "min(doc_id) AS doc_id",
        "min_by(ends, doc_id) AS ends",
        "sum(times) AS times",
    ]
    first_occurrences = (
        per_document.groupBy(_JOIN_KEY).agg(*map(expr, agg_exprs)).filter("times > 1")
    )
    source_expr = f"struct(doc_id, int(ends div {2**32}) AS x, int(ends % {2**32}) AS far_x) AS source"
    return first_occurrences.selectExpr(*_JOIN_KEY, source_expr)


def _matches_to_spans(matches: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Merge matches that start close together in both documents into one chain's two endpoints.

    A match is kept only if its source is earlier and of similar length. Each endpoint packs its x
    and y into one long so that Spark can aggregate the matches without sorting them.
    """
    source_ends_before = (
        f"source.doc_id = doc_id AND source.far_x + {config.seed_words} <= x"
    )
    matches = matches.filter(f"source.doc_id < doc_id OR {source_ends_before}")
    matches = matches.filter(
        expr("abs(far_x - x - source.far_x + source.x)") <= _slack(config)
    )
    band_width = max(config.min_words // config.words_per_edit, 1)
    endpoints = matches.selectExpr(
        "doc_id",
        "source.doc_id AS source_id",
        f"x div {config.min_words} AS stretch",
        f"floor((x - source.x) / {band_width}) AS band",
        "shiftleft(bigint(x), 32) + source.x AS near",
        "shiftleft(bigint(far_x), 32) + source.far_x AS far",
    )
    return _aggregate_endpoints(endpoints)


def _aggregate_endpoints(endpoints: DataFrame) -> DataFrame:
    grouped = endpoints.groupBy("doc_id", "source_id", "stretch", "band")
    return grouped.agg(F.min("near").alias("near"), F.max("far").alias("far"))

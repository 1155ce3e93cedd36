"""An exact similarity join that avoids the Cartesian product of the input rows.

1. Both inputs are deduplicated by key, so a name is scored once regardless of its frequency.
2. Each key is replicated to one bucket per signature (see ``signatures``).
3. Buckets are counted, and large ones are salted into tiles of bounded size (see ``skew``).
4. Tasks filter and score the candidate pairs in their tiles (see ``tile_search``).
5. The input rows are joined back to the matching key pairs, with salting for hot keys.

At a low threshold, large inputs have far more matches than rows, and step 5 would shuffle them all.
In that case each input is shuffled once into *stripes* of bounded size. A task reads one stripe
from each side (a *block*), runs the remaining steps locally and emits the joined rows. This avoids
both replicating rows and shuffling matches.

Every pair that meets the threshold is returned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from placelink.functions.measures import JARO_WINKLER, Measure
from placelink.operators import skew
from placelink.operators.signatures import MAX_DEPTH, SignatureScheme
from placelink.operators.tile_search import search_blocks, search_tiles
from placelink.workspace import run_concurrently, materialize, materialize_with, stored

# Keys per side of a tile. At a low threshold, keys with a common prefix get smaller tiles, as far
# more of their pairs must be scored. At a high threshold that would only increase key replication.
TILE_SIDE = 32_768
_LAST_TIER_DIVISOR = 12

# An input is broadcast only if its estimated size, including overhead for IDs, is within this limit.
MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES_SQL = "(octet_length(key) + 64)"

# Estimated size of each side of a block: about 120,000 names.
BLOCK_BYTES = 9 << 20

# Maximum partitions per side, which bounds the task count. Additional stripes share partitions.
_MAX_STRIPE_PARTITIONS = 400

# The ``within`` values are hashed into this many bands; only stripes in the same band are joined.
_N_BANDS = 64

# Matches at or above this score are far cheaper to find, and in a large input most keys have one.
_CLOSE_MATCH_SCORE = 0.9

_KEY_PAIRS_PER_TASK = 5e9
_KEYS_PER_TASK = 1_000_000

# A second symbol per signature trades a larger shuffle for fewer candidate pairs, which pays off
# above this number of key pairs per key.
_DEEPER_FROM = 500_000


@dataclass(frozen=True)
class Search:
    """Match criteria and tuning options for a similarity join.

    Attributes:
        threshold: Minimum score for a match. Left rows can set a higher threshold in an
            ``at_least`` column, which must be the same for all rows with the same key.
        measure: Similarity measure used to score keys.
        within: Additional equi-join columns, present in both inputs.
        ordered: Keep only pairs with ``left_key <= right_key``, which halves a self-join.
        best_of: ``left`` or ``right``, if only the best matches for that side's keys are needed.
            All best matches are found, including ties, but most other pairs are pruned per tile.
        depth: Symbols per signature. For an exact search it only affects performance, and the
            default depends on the input size. A lossy search defaults to the maximum depth, so
            that whether a pair is found does not depend on the rest of the input.
        max_skips: Trade recall for speed; see ``SignatureScheme``. Scores remain exact, and
            identical keys are always found.
    """

    threshold: float
    measure: Measure = JARO_WINKLER
    within: tuple[str, ...] = ()
    ordered: bool = False
    best_of: str | None = None
    depth: int | None = None
    max_skips: int | None = None


class InputSizes(NamedTuple):
    """Input statistics collected while deduplicating the keys."""

    n_rows: int
    left_keys: int
    right_keys: int
    left_bytes: int
    right_bytes: int
    most_rows_per_key: int
    most_keys_per_initial: int

    @property
    def keys(self) -> int:
        return self.left_keys + self.right_keys

    @property
    def pairs(self) -> int:
        return self.left_keys * self.right_keys


@dataclass(frozen=True)
class SimilarKeyPairs:
    """Distinct pairs of similar keys, with columns ``left_key``, ``right_key`` and ``score``."""

    pairs: DataFrame
    within: tuple[str, ...]
    sizes: InputSizes

    def with_rows(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join the key pairs back to all matching left and right rows, adding their columns."""
        spark, pairs = self.pairs.sparkSession, self.pairs
        jobs = [
            partial(self._prepared, left, "left"),
            partial(self._prepared, right, "right"),
        ]
        sides = run_concurrently(spark, jobs)
        broadcastable = [
            n <= MAX_BROADCAST_BYTES
            for n in (self.sizes.left_bytes, self.sizes.right_bytes)
        ]
        for side in sides:
            pairs = side.copy_to_shards(pairs)

        max_fanout = sides[0].most_rows_per_key * sides[1].most_rows_per_key
        if max_fanout > 1 and all(broadcastable):
            n_partitions = skew.choose_partition_count(
                spark, max_fanout / skew.OUTPUT_ROWS_PER_TASK
            )
            pairs = pairs.repartition(n_partitions, *sides[0].keys, *sides[1].keys)
        # Always hint the join: Spark cannot estimate the size of the pairs and might broadcast them.
        for side, should_broadcast in zip(sides, broadcastable):
            pairs = skew.lookup_join(
                pairs,
                side.rows.hint("broadcast" if should_broadcast else "merge"),
                side.keys,
            )
        return pairs.drop("left_shard", "right_shard")

    def _prepared(self, df: DataFrame, side: str) -> skew.ShardedRows:
        join_keys = [*self.within, f"{side}_key"]
        df = df.filter("key != ''").withColumnRenamed("key", join_keys[-1])
        return _shard_if_skewed(df, join_keys, side, self.sizes)


def similarity_join(left: DataFrame, right: DataFrame, spec: Search) -> DataFrame:
    """Return every pair of left and right rows whose ``key`` columns are similar.

    The result has ``left_key``, ``right_key``, ``score`` and the other columns of both inputs,
    whose names must not collide. Null and empty keys never match. Each input is evaluated once.
    """
    left, right = stored(left, right)
    keys, sizes = _distinct_keys_with_sizes(left, right, spec)
    scheme = SignatureScheme(spec.measure, spec.threshold, 1, spec.max_skips)
    is_large = max(sizes.left_bytes, sizes.right_bytes) > MAX_BROADCAST_BYTES
    supports_block_join = (
        spec.measure.kernel
        and spec.max_skips is None
        and not _row_threshold_columns(left)
    )
    if is_large and supports_block_join and scheme.is_loose:
        if spec.best_of and spec.threshold < _CLOSE_MATCH_SCORE:
            return _two_pass_best_match_join(left, right, sizes, scheme, spec)
        return _block_join(left, right, sizes, scheme, spec)
    return _find_similar_key_pairs(keys, sizes, spec).with_rows(left, right)


def similar_keys(left: DataFrame, right: DataFrame, spec: Search) -> SimilarKeyPairs:
    """Return the similar pairs among the distinct values of the two ``key`` columns."""
    return _find_similar_key_pairs(*_distinct_keys_with_sizes(left, right, spec), spec)


def _distinct_keys_with_sizes(
    left: DataFrame, right: DataFrame, spec: Search
) -> tuple[DataFrame, InputSizes]:
    keys, metrics = materialize_with(
        _distinct_keys(left, right, spec),
        n_rows=expr("coalesce(sum(n_left + n_right), 0)"),
        left_keys=expr("count_if(n_left > 0)"),
        right_keys=expr("count_if(n_right > 0)"),
        left_bytes=expr(f"coalesce(sum(n_left * {_ROW_BYTES_SQL}), 0)"),
        right_bytes=expr(f"coalesce(sum(n_right * {_ROW_BYTES_SQL}), 0)"),
        most_rows_per_key=expr("coalesce(max(greatest(n_left, n_right)), 0)"),
        most_keys_per_initial=expr(
            "coalesce(get(approx_top_k(ascii(key), 1, 256), 0).count, 0)"
        ),
    )
    return keys, InputSizes(**metrics)


def _find_similar_key_pairs(
    keys: DataFrame, sizes: InputSizes, spec: Search
) -> SimilarKeyPairs:
    within = list(spec.within)
    fastest_depth = 1 + (sizes.pairs > _DEEPER_FROM * sizes.keys)
    depth = spec.depth or (fastest_depth if spec.max_skips is None else MAX_DEPTH)
    scheme = SignatureScheme(spec.measure, spec.threshold, depth, spec.max_skips)
    pairs = _score_tile_pairs(
        _partition_into_tiles(keys, sizes, scheme, within), scheme, spec
    )
    return SimilarKeyPairs(pairs, spec.within, sizes)


def _shard_if_skewed(
    df: DataFrame, join_keys: list[str], side: str, sizes: InputSizes
) -> skew.ShardedRows:
    if sizes.most_rows_per_key > 2 * skew.FANOUT_TILE_SIDE:
        return skew.shard_hot_keys(df, join_keys, f"{side}_shard")
    return skew.ShardedRows(df, join_keys)


def _two_pass_best_match_join(
    left: DataFrame,
    right: DataFrame,
    sizes: InputSizes,
    scheme: SignatureScheme,
    spec: Search,
) -> DataFrame:
    """Find close matches first, then search only the unmatched keys at the requested threshold.

    If a key has any close matches, its best match is among them, so it can skip the second pass.
    """
    close_scheme = replace(scheme, threshold=_CLOSE_MATCH_SCORE)
    close_matches = materialize(_block_join(left, right, sizes, close_scheme, spec))
    side = spec.best_of
    inputs = {"left": left, "right": right}
    matched_keys = close_matches.select(
        *spec.within, col(f"{side}_key").alias("key")
    ).distinct()
    inputs[side], metrics = materialize_with(
        skew.lookup_join(
            inputs[side].filter("key != ''"),
            matched_keys,
            matched_keys.columns,
            "left_anti",
        ),
        **{f"{side}_bytes": expr(f"coalesce(sum({_ROW_BYTES_SQL}), 0)")},
    )
    return close_matches.union(
        _block_join(*inputs.values(), sizes._replace(**metrics), scheme, spec)
    )


def _block_join(
    left: DataFrame,
    right: DataFrame,
    sizes: InputSizes,
    scheme: SignatureScheme,
    spec: Search,
) -> DataFrame:
    """Run a block nested-loop join. Rows with the same key share a stripe unless the key is hot."""
    join_keys = [*spec.within, "key"]
    stripes = []
    output_cols = []
    column_maps = [
        {name: name for name in spec.within} | {"left_key": "key"},
        {"right_key": "key"},
    ]
    tile = xxhash64(lit(0), *spec.within).alias("tile")
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    bytes_for_two_blocks_per_core = math.sqrt(
        sizes.left_bytes * sizes.right_bytes / (2 * parallelism)
    )
    stripe_bytes = min(max(bytes_for_two_blocks_per_core, BLOCK_BYTES / 4), BLOCK_BYTES)
    for side, df, column_map in zip(("left", "right"), (left, right), column_maps):
        payload_aliases = {
            name: f"_{side}_{name}" for name in df.columns if name not in join_keys
        }
        column_map |= payload_aliases
        sharded = _shard_if_skewed(
            df.dropna(subset=join_keys).filter("key != ''"), join_keys, side, sizes
        )
        payload_cols = (
            col(name).alias(source) for name, source in payload_aliases.items()
        )
        row_struct = struct(
            tile, lit(side == "left").alias("is_left"), *join_keys, *payload_cols
        )
        stripes.append(
            _build_stripes(sharded, row_struct, stripe_bytes).toDF(f"{side}_band", side)
        )
        output_cols += [
            col(side)[0][source].alias(name) for name, source in column_map.items()
        ]
    # A cross join lets tasks reread the shuffled stripes; an equi-join would write a copy per task.
    blocks = stripes[0].crossJoin(stripes[1].hint("shuffle_replicate_nl"))
    blocks = blocks.filter("left_band = right_band")
    options = {"ordered": spec.ordered, "best_of": spec.best_of}
    search_fn = partial(search_blocks, scheme=scheme, carry=column_maps, **options)
    return blocks.mapInArrow(
        search_fn, blocks.select(*output_cols).schema.add("score", DoubleType())
    )


def _build_stripes(
    sharded: skew.ShardedRows, row_struct: Column, stripe_bytes: float
) -> DataFrame:
    """Return one row per stripe, containing its band and an array of ``row_struct`` values."""
    band = pmod(row_struct["tile"], lit(_N_BANDS)).cast("int")
    salt = xxhash64(*sharded.keys)
    df = sharded.rows.select(band, salt, "key", row_struct).toDF(
        "band", "salt", "key", "row"
    )
    band_bytes = dict(df.groupBy("band").agg(expr(f"sum({_ROW_BYTES_SQL})")).collect())
    stripe_counts = [
        math.ceil(band_bytes.get(band_id, 0) / stripe_bytes)
        for band_id in range(_N_BANDS)
    ]
    offset_expr, count_expr = (
        f"array{tuple(values)}[band]"
        for values in ([0, *accumulate(stripe_counts)], stripe_counts)
    )
    df = df.selectExpr(
        "band", "row", f"int({offset_expr} + pmod(salt, {count_expr})) AS stripe"
    )
    partitioned_df = df.repartitionById(
        min(sum(stripe_counts) or 1, _MAX_STRIPE_PARTITIONS), "stripe"
    )
    return (
        partitioned_df.groupBy("stripe", "band").agg(collect_list("row")).drop("stripe")
    )


def _distinct_keys(left: DataFrame, right: DataFrame, spec: Search) -> DataFrame:
    agg_exprs = ["count_if(is_left) AS n_left", "count_if(NOT is_left) AS n_right"]
    threshold_cols = _row_threshold_columns(left)
    if threshold_cols:
        agg_exprs.append(
            f"greatest(max(at_least), {float(spec.threshold)}D) AS at_least"
        )
    combined_df = left.selectExpr(
        *spec.within, "key", *threshold_cols, "true AS is_left"
    ).unionByName(
        right.selectExpr(*spec.within, "key", "false AS is_left"),
        allowMissingColumns=True,
    )
    return (
        combined_df.filter("key != ''")
        .groupBy(*spec.within, "key")
        .agg(*map(expr, agg_exprs))
    )


def _row_threshold_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name == "at_least"]


def _partition_into_tiles(
    keys: DataFrame, sizes: InputSizes, scheme: SignatureScheme, within: list[str]
) -> DataFrame:
    """Replicate the keys to their tiles, keeping each tile contiguous within one partition."""
    spark = keys.sparkSession
    bucket_cols = [*within, "signature"]
    last_tier_divisor = (
        _LAST_TIER_DIVISOR if replace(scheme, max_skips=None).is_loose else 1
    )
    may_exceed_tile_size = (
        max(sizes.left_keys, sizes.right_keys) > TILE_SIDE
        or sizes.most_keys_per_initial > 2 * TILE_SIDE / last_tier_divisor
    )
    n_key_tasks = sizes.keys / _KEYS_PER_TASK
    if may_exceed_tile_size:
        keys = keys.repartition(skew.choose_partition_count(spark, n_key_tasks), "key")
    df = (
        keys.withColumn("signatures", scheme.signatures("key"))
        .selectExpr(
            "*", "explode(array_distinct(array(n_left > 0, n_right = 0))) AS is_left"
        )
        .select(
            *within,
            *_row_threshold_columns(keys),
            "key",
            "is_left",
            explode("signatures").alias("signature"),
        )
    )
    if may_exceed_tile_size:
        divisor = when(
            scheme.is_last_tier(col("signature")), last_tier_divisor
        ).otherwise(1)
        grids, _ = skew.build_hot_key_grids(df, bucket_cols, TILE_SIDE / divisor)
        df = skew.assign_tiles(df, bucket_cols, grids, col("is_left"))
    else:
        df = df.withColumn("tile", xxhash64(*bucket_cols))
    n_partitions = skew.choose_partition_count(
        spark, max(sizes.pairs / _KEY_PAIRS_PER_TASK, n_key_tasks)
    )
    return df.repartition(n_partitions, "tile").sortWithinPartitions("tile")


def _score_tile_pairs(
    tiles: DataFrame, scheme: SignatureScheme, spec: Search
) -> DataFrame:
    within = list(spec.within)
    threshold_cols = _row_threshold_columns(tiles)
    options = {"ordered": spec.ordered, "best_of": spec.best_of}
    search_fn = partial(
        search_tiles, scheme=scheme, carry=within + threshold_cols, **options
    )
    schema = tiles.selectExpr(
        *within, *threshold_cols, "key AS left_key", "key AS right_key"
    ).schema
    if scheme.measure.kernel:
        return tiles.mapInArrow(search_fn, schema.add("score", DoubleType())).drop(
            *threshold_cols
        )
    score = scheme.measure.score(col("left_key"), col("right_key"))
    scored_df = tiles.mapInArrow(search_fn, schema).withColumn("score", score)
    threshold = col("at_least") if threshold_cols else scheme.threshold
    return scored_df.filter(col("score") >= threshold).drop(*threshold_cols)

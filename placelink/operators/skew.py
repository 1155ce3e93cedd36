"""Skew-resistant joins and rankings for data where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from placelink.workspace import run_concurrently, materialize, materialize_with

FANOUT_TILE_SIDE = 256

# With at most this many rows per key, join output stays proportional to the shuffle size, which
# is what adaptive query execution (AQE) balances on.
SHARD_ROWS = 64

# Tables broadcast here have at most three integers per row, so this limit is a few tens of MB.
MAX_BROADCAST_ROWS = 1_000_000

OUTPUT_ROWS_PER_TASK = 5_000_000

# Rows from each endpoint table that a ``join_endpoints`` task holds in memory.
_ENDPOINT_ROWS_PER_TASK = 400_000

# ``bloom_prefilter`` chains up to this many filters to reach the target false positive rate.
_MAX_BLOOM_FILTERS = 4
_FALSE_POSITIVE_RATE = 0.001

_SHORT_TASKS_PER_FULL = 25
_TARGET_TASK_WAVES = 6
_MAX_TASKS = 200_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no later step
    reuses that shuffle. Neither holds next to an aggregation on the join key, which is the common
    case. Adding the key's hash to the join keys forces a dedicated shuffle for the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    hashed_df, hashed_lookup_df = (
        side.withColumn("_key_hash", key_hash) for side in (df, lookup_df)
    )
    return hashed_df.join(hashed_lookup_df, [*keys, "_key_hash"], how).drop("_key_hash")


def prefilter_by_key_hashes(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Prefilter ``df`` before a shuffle with a broadcast semi-join on the hashes of ``keys``.

    Hash collisions may let extra rows through. ``n_keys`` is an upper bound on the number of keys;
    if it exceeds the broadcast limit, ``df`` is returned unfiltered.
    """
    if n_keys > MAX_BROADCAST_ROWS:
        return df
    key_hash = xxhash64(*keys.columns)
    hashes_df = broadcast(keys.select(key_hash.alias("_wanted")))
    return df.join(hashes_df, key_hash == col("_wanted"), "left_semi")


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return exactly the rows matching the integer ``ids``, without shuffling ``df`` if possible.

    The ids are broadcast as a bitmap with 64 consecutive ids per row. Falls back to a shuffle join
    if the bitmap is too large to broadcast.
    """
    (id_col,) = ids.columns
    word = shiftright(id_col, 6)
    bit = expr(f"shiftleft(1L, int({id_col} & 63))")
    bitmap = ids.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    bitmap, metrics = materialize_with(bitmap, size=count("*"))
    if metrics["size"] > MAX_BROADCAST_ROWS:
        return lookup_join(df, ids.distinct(), id_col, "left_semi")
    is_set = (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``df`` like ``prefilter_by_key_hashes``, using Bloom filters for any number of keys.

    A large key set saturates a fixed-size bitmap, so several independent filters are then chained.
    """
    key_hash = xxhash64(*keys.columns).alias("_hash")
    n_slots = 64 * MAX_BROADCAST_ROWS
    hashes_df, metrics = materialize_with(keys.select(key_hash), size=count("*"))
    df = df.select("*", key_hash)
    fill_ratio = 1 - math.exp(-metrics["size"] / n_slots)
    for n_filters in range(1, _MAX_BLOOM_FILTERS + 1):
        slot = pmod(xxhash64(lit(n_filters), "_hash"), lit(n_slots)).alias("_slot")
        df = filter_by_ids(df.select("*", slot), hashes_df.select(slot)).drop("_slot")
        if fill_ratio**n_filters <= _FALSE_POSITIVE_RATE:
            break
    return df.drop("_hash")


def add_bloom_flag(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows matching ``keys`` and a few false positives.

    Uses a blocked Bloom filter of bounded size, in which each key sets five bits in one word.
    ``df`` is not shuffled.
    """
    key_hash = xxhash64(*keys.columns).alias("_hash")
    word = pmod(shiftright("_hash", 30), lit(MAX_BROADCAST_ROWS)).alias("_word")
    bits = expr(
        " | ".join(f"shiftleft(1L, int(_hash >> {n} & 63))" for n in range(0, 30, 6))
    )
    bitmap = materialize(
        keys.select(key_hash).groupBy(word).agg(bit_or(bits).alias("_bits"))
    )
    joined_df = (
        df.select("*", key_hash)
        .select("*", word)
        .join(broadcast(bitmap), "_word", "left")
    )
    return joined_df.select(
        *df.columns, bits.bitwiseAND(col("_bits")).eqNullSafe(bits).alias(flag_col)
    )


def join_endpoints(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Join a very large ``pairs`` table to both endpoint tables, each on their shared columns.

    The pairs are shuffled once into a grid of partitions, before any columns are added. Each left
    row is replicated across one grid row and each right row across one grid column (Afrati and
    Ullman 2010).
    """
    spark = pairs.sparkSession
    jobs = [
        partial(materialize_with, endpoint, size=count("*"))
        for endpoint in (left, right)
    ]
    endpoints, metrics = zip(*run_concurrently(spark, jobs))
    min_grid_side = math.sqrt(choose_partition_count(spark, 1))
    height, width = (
        math.ceil(max(m["size"] / _ENDPOINT_ROWS_PER_TASK, min_grid_side))
        for m in metrics
    )
    join_keys = [
        [name for name in endpoint.columns if name in pairs.columns]
        for endpoint in endpoints
    ]
    row, column = (
        pmod(F.hash(*on), lit(n)) for on, n in zip(join_keys, (height, width))
    )
    replica_cells = [
        sequence(row * width, row * width + width - 1),
        sequence(column, lit(height * width - 1), lit(width)),
    ]

    def partition_by_cell(df: DataFrame, cell: Column) -> DataFrame:
        return df.withColumn("_cell", cell).repartitionById(height * width, "_cell")

    joined_df = partition_by_cell(pairs, row * width + column)
    for endpoint, on, cells in zip(endpoints, join_keys, replica_cells):
        joined_df = joined_df.join(
            partition_by_cell(endpoint, explode(cells)).hint("shuffle_hash"),
            ["_cell", *on],
        )
    return joined_df.drop("_cell")


def add_exists_flag(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``lookup_df``."""
    keys_df = lookup_df.select(on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, keys_df, on, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit map-side before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives an entire hot group.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(df, group_by, order_by, 1).drop("position")


def fanout_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner equi-join on keys that may be heavily duplicated on both sides.

    The output size of such a key is the product of its row counts, which AQE cannot infer from the
    shuffle size. Keys are therefore counted first, and hot keys are salted into tiles spread over
    as many tasks as the output needs. ``left`` is counted only if ``right`` has a hot key, so pass
    the more expensive input as ``left``. The salt is derived from row content, so inputs with
    duplicate rows should keep their row ids.
    """
    left, right = (df.dropna(subset=list(on)) for df in (left, right))
    if right.groupBy(*on).count().filter(col("count") > SHARD_ROWS).isEmpty():
        return lookup_join(left, right, on)
    tagged_df = left.select(*on, lit(True).alias("is_left")).union(
        right.select(*on, lit(False))
    )
    grids, n_hot_pairs = build_hot_key_grids(tagged_df, on, lit(FANOUT_TILE_SIDE))
    n_partitions = choose_partition_count(
        left.sparkSession, n_hot_pairs / OUTPUT_ROWS_PER_TASK
    )
    keys = [*on, "tile"]
    left = assign_tiles(left, on, grids, lit(True)).repartition(n_partitions, *keys)
    right = assign_tiles(right, on, grids, lit(False)).repartition(n_partitions, *keys)
    return left.join(right.hint("merge"), keys).drop("tile")


@dataclass(frozen=True)
class ShardedRows:
    """Rows salted so that each (key, shard) combination has few rows, even for hot keys.

    A DataFrame passed through ``copy_to_shards`` and joined on ``keys`` has only a small fan-out.
    """

    rows: DataFrame
    keys: list[str]
    shard_counts: DataFrame | None = None
    most_rows_per_key: int = 1

    def copy_to_shards(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` to every shard of its key."""
        if self.shard_counts is None:
            return df
        *on, shard = self.keys
        shards_sql = f"explode(sequence(0L, coalesce(_shards, 1) - 1)) AS {shard}"
        return lookup_join(df, self.shard_counts, on, "left").selectExpr(
            *df.columns, shards_sql
        )


def shard_hot_keys(df: DataFrame, on: Sequence[str], shard: str) -> ShardedRows:
    """Count rows per key and, if any key is hot, add a salt column named ``shard``."""
    hot_keys_df = df.groupBy(*on).count().filter(col("count") > SHARD_ROWS)
    hot_keys_df, metrics = materialize_with(hot_keys_df, most=F.max("count"))
    if not metrics["most"]:
        return ShardedRows(df, list(on))
    shard_counts = hot_keys_df.select(
        *on, ceil(col("count") / SHARD_ROWS).alias("_shards")
    )
    shard_id = pmod(xxhash64(*df.columns), coalesce("_shards", lit(1))).alias(shard)
    salted_df = lookup_join(df, shard_counts, on, "left").select(*df.columns, shard_id)
    return ShardedRows(salted_df, [*on, shard], shard_counts, metrics["most"])


def join_shared_values(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return one row per pair and value shared by both of its endpoints.

    ``left`` and ``right`` must each have an endpoint column followed by the same value columns,
    with no duplicate rows. Each pair is expanded by the endpoint with fewer values and semi-joined
    to the other, which avoids multiplying a hot endpoint's values by its pairs.
    """
    endpoint_cols = [left.columns[0], right.columns[0]]
    value_cols = left.columns[1:]
    pairs = pairs.select(*endpoint_cols)
    for endpoint, values_df in zip(endpoint_cols, (left, right)):
        pairs = lookup_join(
            pairs,
            values_df.groupBy(endpoint).agg(count("*").alias(f"n_{endpoint}")),
            endpoint,
        )
    left_is_smaller = col(f"n_{endpoint_cols[0]}") <= col(f"n_{endpoint_cols[1]}")

    def intersect_values(
        condition: Column, smaller_df: DataFrame, larger_df: DataFrame
    ) -> DataFrame:
        expanded_df = lookup_join(
            pairs.filter(condition), smaller_df, smaller_df.columns[0]
        )
        return lookup_join(
            expanded_df, larger_df, larger_df.columns, "left_semi"
        ).select(*endpoint_cols, *value_cols)

    return intersect_values(left_is_smaller, left, right).union(
        intersect_values(~left_is_smaller, right, left)
    )


def build_hot_key_grids(
    df: DataFrame, on: Sequence[str], tile_side: Column
) -> tuple[DataFrame, float]:
    """Compute the tile grid dimensions for each key with over ``tile_side`` left or right rows.

    Also returns the total number of row pairs that those keys produce.
    """
    counts_df = df.groupBy(*on).agg(
        expr("count_if(is_left) AS n_left"), expr("count_if(NOT is_left) AS n_right")
    )
    grids, metrics = materialize_with(
        counts_df.filter(greatest("n_left", "n_right") > tile_side).select(
            xxhash64(*on).alias("_grid"),
            ceil(col("n_left") / tile_side).alias("_grid_rows"),
            ceil(col("n_right") / tile_side).alias("_grid_columns"),
            expr("double(n_left) * n_right AS pairs"),
        ),
        keys=count("*"),
        pairs=expr("coalesce(sum(pairs), 0)"),
    )
    grids = grids.drop("pairs")
    return (
        broadcast(grids) if metrics["keys"] <= MAX_BROADCAST_ROWS else grids
    ), metrics["pairs"]


def assign_tiles(
    df: DataFrame,
    on: Sequence[str],
    grids: DataFrame,
    is_left: Column,
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a ``tile`` column so that a left and a right row with the same key share exactly one tile.

    A left row is replicated across one row of its key's grid, a right row across one column. The
    assignment hashes ``salt_cols`` (all columns by default), so it is deterministic across task
    retries. Tile ids are consecutive within a grid.
    """
    with_grid_df = df.withColumn("_grid", xxhash64(*on)).join(grids, "_grid", "left")
    n_rows, n_columns = (coalesce(n, lit(1)) for n in ("_grid_rows", "_grid_columns"))
    n_buckets = when(is_left, n_rows).otherwise(n_columns)
    n_replicas = when(is_left, n_columns).otherwise(n_rows)
    replicated_df = with_grid_df.filter(n_replicas > 0).withColumn(
        "_copy", explode(sequence(lit(1), n_replicas))
    )
    bucket = pmod(xxhash64(*(salt_cols or df.columns)), n_buckets) + 1
    replica = col("_copy")
    cell = when(is_left, bucket * n_columns + replica).otherwise(
        replica * n_columns + bucket
    )
    return replicated_df.select(
        *df.columns, (shiftright("_grid", 1) + cell).alias("tile")
    )


def choose_partition_count(spark: SparkSession, full_tasks: float = 0) -> int:
    """Choose a partition count for a stage whose cost is not reflected in its input size.

    ``full_tasks`` is the estimated work in full-size tasks. Tiles vary in cost, so tasks are kept
    short until there are enough for several waves, which balances the load.
    """
    cores = spark.sparkContext.defaultParallelism
    default_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or cores
    )
    short_tasks = min(full_tasks * _SHORT_TASKS_PER_FULL, _TARGET_TASK_WAVES * cores)
    return max(
        default_partitions, math.ceil(min(max(full_tasks, short_tasks), _MAX_TASKS))
    )

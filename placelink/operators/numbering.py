"""Consecutive row numbers in a given order, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from placelink.workspace import materialize, materialize_with

BUCKET_WIDTH = 1 << 16

# monotonically_increasing_id stores the row index in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def max_abs_position(position_col: str) -> Column:
    """Aggregate the maximum absolute position, for use as ``extent`` in ``add_running_totals``."""
    return expr(f"coalesce(max(abs(double({position_col}))), 0)")


def add_running_totals(
    df: DataFrame, position_col: str, weights: Mapping[str, Column], extent: float
) -> DataFrame:
    """Add a column for each entry in ``weights`` with its sum over all preceding rows.

    ``position_col`` holds unique integers and may have gaps. Rows are summed within buckets of
    adjacent positions, and the bucket totals are summed recursively, so no window partition
    exceeds two bucket widths of rows. The result is independent of the input partitioning.
    ``df`` is read twice if it spans multiple buckets.
    """
    bucket = expr(f"{position_col} div {BUCKET_WIDTH}")
    window = (
        Window.partitionBy(bucket)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = df.withColumns(
        {name: F.sum(w).over(window) - w for name, w in weights.items()}
    )
    if extent < BUCKET_WIDTH:
        return local_sums
    bucket_totals = df.groupBy(bucket.alias("_bucket")).agg(
        *(
            F.sum(weight).alias(f"_total{i}")
            for i, weight in enumerate(weights.values())
        )
    )
    offset_weights = {
        f"_before_{name}": col(f"_total{i}") for i, name in enumerate(weights)
    }
    offsets = add_running_totals(
        materialize(bucket_totals), "_bucket", offset_weights, extent / BUCKET_WIDTH
    )
    offsets = offsets.select(col("_bucket").alias("_offset_of"), *offset_weights)
    return (
        local_sums.join(offsets, bucket == col("_offset_of"))
        .withColumns({name: col(name) + col(f"_before_{name}") for name in weights})
        .drop("_offset_of", *offset_weights)
    )


def add_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based row number as ``position``. The ``order_by`` ordering must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df, metrics = materialize_with(
        sorted_df.withColumn("_slot", monotonically_increasing_id()).selectExpr(
            "* EXCEPT (_slot)",
            f"shiftright(_slot, {_ROW_BITS}) AS _range",
            f"_slot & {2**_ROW_BITS - 1} AS _row",
        ),
        extent=max_abs_position("_range"),
    )
    partition_sizes = indexed_df.groupBy("_range").count()
    offsets = add_running_totals(
        partition_sizes, "_range", {"_before": col("count")}, metrics["extent"]
    )
    joined_df = indexed_df.join(offsets.select("_range", "_before"), "_range")
    return joined_df.select(*df.columns, expr("_before + _row + 1 AS position"))

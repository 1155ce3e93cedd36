"""Approximate queries with documented error, for catalogues where exact queries are too slow."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    length,
    lit,
    percentile_approx,
    xxhash64,
)

from placelink.functions.jaro_winkler import MAX_PREFIX, jaro_winkler
from placelink.functions.scores import floor_percent
from placelink.operators.similarity_join import Search, similar_keys, similarity_join
from placelink.operators.skew import (
    first_per_group,
    lookup_join,
    choose_partition_count,
    top_n_per_group,
)
from placelink.plans.entries import placeholder_rows, union_all
from placelink.plans.matching import (
    KINDS,
    META,
    NAMES,
    MatchKind,
    read_all_match_keys,
    read_match_keys,
)
from placelink.schemas import NAME_COLUMNS
from placelink.sources.tables import ParquetFolder, Tables
from placelink.workspace import (
    run_concurrently,
    materialize,
    materialize_with,
    scratch_scope,
    stored,
)

# The returned place scores within TOLERANCE of the true best, or within CLOSE_TOLERANCE if the
# best is a close match.
TOLERANCE = 0.1
CLOSE_TOLERANCE = 0.02
CLOSE_MATCH_SCORE = 0.9

# Minimum score for each search pass. Each pass is far more expensive per name than the last.
_SEARCH_THRESHOLDS = (0.8, TOLERANCE)

# Blocking keys for candidate generation: prefixes, and character n-grams of length 1, 3 and 5.
_PREFIXES_SQL = f"transform(sequence(1, least({MAX_PREFIX}, length({{key}}))), n -> left({{key}}, n))"
_NGRAMS_SQL = """array_distinct(flatten(transform(sequence(1, length({key})),
    at -> transform(array(1, 3, 5), n -> substr({key}, at, n)))))"""

SAMPLE_SIZE = 3000
_MAX_HEAVY_KEYS = 500
_CANDIDATES_PER_BLOCKING_KEY = 4
_SKETCH_BITS = 14


def find_approx_matches(
    tables: Tables, kind: MatchKind, threshold: float, max_skips: int = 1
) -> DataFrame:
    """Find most matches of the given kind, with exact scores, using only a few signatures per key.

    A pair is missed only if its names differ in both their leading *and* their rarest characters,
    regardless of the other rows in the tables.
    """
    left, right = (read_match_keys(tables, table) for table in kind.inputs)
    matches = similarity_join(left, right, Search(threshold, max_skips=max_skips))
    return matches.selectExpr(*kind.row_ids, "score AS jarow")


def nearest_places(tables: Tables) -> DataFrame:
    """For each named record row, return a place row that scores within the tolerance of the best.

    Each name first gets a few cheap candidates from prefix blocking and, if those score poorly,
    from n-gram blocking. Exact similarity joins then search only for the best place that beats the
    current candidate by more than the tolerance, which is fast when that minimum score is high.
    The tolerance therefore holds for every row, and each result is independent of other records.
    """

    def select_best_matches(*pair_dfs: DataFrame) -> DataFrame:
        order_by = [desc("score"), "right_key"]
        return materialize(first_per_group(union_all(pair_dfs), ["left_key"], order_by))

    current_score = coalesce("score", lit(0.0))
    min_score = least(
        current_score + TOLERANCE,
        greatest(current_score + CLOSE_TOLERANCE, lit(CLOSE_MATCH_SCORE)),
    )
    with scratch_scope() as keep:
        key_dfs = (
            read_match_keys(tables, table).filter("key != ''") for table in META.inputs
        )
        record_rows, place_rows = stored(*key_dfs)
        records = record_rows.withColumnRenamed("key", "left_key")
        places = place_rows.groupBy(col("key").alias("right_key")).agg(
            F.min("gaz_meta_id").alias("gaz_meta_id")
        )
        best_df = select_best_matches(
            _find_candidates(
                records.select("left_key").distinct(), places, _PREFIXES_SQL
            )
        )
        best_df = select_best_matches(
            best_df,
            _find_candidates(
                best_df.filter(min_score < CLOSE_MATCH_SCORE), places, _NGRAMS_SQL
            ),
        )

        # A name with no candidates shares no character with any place, so it scores 0 against all.
        needs_search = col("score") < 1
        for threshold in _SEARCH_THRESHOLDS:
            # Round down to a multiple of 1/40, because keys with equal thresholds are tested together.
            queries_df = best_df.filter(needs_search).select(
                "left_key", floor(min_score * 40) / 40
            )
            if not queries_df.isEmpty():
                spec = Search(threshold, best_of="left")
                better_matches = similar_keys(
                    queries_df.toDF("key", "at_least"), place_rows, spec
                )
                best_df = select_best_matches(best_df, better_matches.pairs)
            needs_search &= min_score < threshold
        nearest_df = lookup_join(
            records, lookup_join(best_df, places, "right_key", "left"), "left_key"
        )
        return keep(
            nearest_df.selectExpr("dnb_meta_id", "gaz_meta_id", "score AS jarow")
        )


def estimated_volume(
    tables: Tables,
    kind: MatchKind,
    threshold_pcts: Sequence[int],
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Estimate the number of matches per ``threshold_pct``, at a cost linear in the table sizes.

    Matches between equal keys, and matches of the few heavy-hitter place keys, are counted exactly.
    For the rest, record keys are sampled with probability proportional to their row count and each
    match is weighted by the inverse of that probability (Horvitz and Thompson 1952).
    """
    left_id, right_id = kind.row_ids
    key_counts, metrics = materialize_with(
        union_all(read_match_keys(tables, table) for table in kind.inputs)
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(count(left_id).alias("n_left"), count(right_id).alias("n_right")),
        left=expr("coalesce(sum(n_left), 0)"),
        right=expr("coalesce(sum(n_right), 0)"),
        heaviest=expr("coalesce(max(n_right), 0)"),
    )
    heavy_threshold = metrics["right"] / _MAX_HEAVY_KEYS
    is_heavy = (col("n_right") > heavy_threshold).alias("heavy")
    places = key_counts.filter("n_right > 0").select("key", is_heavy, "n_right")

    def sample_record_keys(probability: Column, heavy: bool) -> DataFrame:
        """Sample record keys to compare with either the heavy or the non-heavy place keys."""
        sampled_df = key_counts.filter(
            (col("n_left") > 0) & (xxhash64("key") / 2.0**64 + 0.5 <= probability)
        )
        weight = (col("n_left") / probability).alias("weight")
        return sampled_df.select("key", lit(heavy).alias("heavy"), weight)

    row_fraction = col("n_left") / max(metrics["left"], 1)
    records = sample_record_keys(
        least(row_fraction * sample_size, lit(1.0)), heavy=False
    )
    if metrics["heaviest"] > heavy_threshold:
        records = records.union(sample_record_keys(lit(1.0), heavy=True))

    spec = Search(min(threshold_pcts) / 100, within=("heavy",))
    fuzzy_matches = similarity_join(records, places, spec).filter(
        "left_key != right_key"
    )
    exact_matches = key_counts.filter(
        "key != '' AND least(n_left, n_right) > 0"
    ).selectExpr("1.0D AS score", "n_left AS weight", "n_right")
    # Decimal sums do not depend on summation order, so the estimate is reproducible.
    volume = expr("cast(weight * n_right AS DECIMAL(28, 6)) AS volume")
    thresholds = explode(lit(list(threshold_pcts))).alias("threshold_pct")
    volumes_df = union_all([fuzzy_matches, exact_matches]).select(
        "score", volume, thresholds
    )
    qualifying_df = volumes_df.filter(floor_percent("score") >= col("threshold_pct"))

    n_comparisons = f"{metrics['left'] * metrics['right']}L"
    return (
        union_all(
            [
                qualifying_df,
                placeholder_rows(tables.spark, "threshold_pct", threshold_pcts),
            ]
        )
        .groupBy("threshold_pct")
        .agg(expr("bigint(round(coalesce(sum(volume), 0))) AS estimate"))
        .selectExpr(
            f"'{kind.name}' AS kind",
            "threshold_pct",
            f"{n_comparisons} AS n_comparisons",
            f"least(estimate, {n_comparisons}) AS est_matches",
        )
    )


def key_profile(tables: Tables) -> DataFrame:
    """Profile the count, cardinality and length of each name table's keys in one pass with sketches."""
    placeholders_df = placeholder_rows(tables.spark, "table_name", NAME_COLUMNS)
    keys = (
        read_all_match_keys(tables)
        .filter("name_key != ''")
        .selectExpr("*", "length(name_key) AS length")
    )
    profile_df = (
        union_all([keys, placeholders_df])
        .groupBy("table_name")
        .agg(
            count("name_key").alias("n_keys"),
            expr("count_if(octet_length(name_key) > length) AS n_non_ascii"),
            F.max("length").alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg("name_key", _SKETCH_BITS)).alias(
                "est_distinct"
            ),
            percentile_approx("length", [0.5, 0.99]).alias("lengths"),
        )
    )
    return profile_df.selectExpr(
        "* EXCEPT (lengths)", "lengths[0] AS p50_length", "lengths[1] AS p99_length"
    )


def _find_candidates(
    records: DataFrame, places: DataFrame, blocking_sql: str
) -> DataFrame:
    """Score each ``left_key`` against the shortest place keys that share a blocking key with it.

    Short keys tend to score high because they have few unmatched characters.
    """

    def explode_blocking_keys(df: DataFrame, key_col: str) -> DataFrame:
        return df.selectExpr(
            key_col, f"explode({blocking_sql.format(key=key_col)}) AS piece"
        )

    by_length = [length("right_key"), "right_key"]
    place_blocks_df = explode_blocking_keys(places, "right_key")
    candidates_df = top_n_per_group(
        place_blocks_df, ["piece"], by_length, _CANDIDATES_PER_BLOCKING_KEY
    )
    return (
        lookup_join(
            explode_blocking_keys(records, "left_key"), candidates_df, "piece", "left"
        )
        .select("left_key", "right_key")
        .repartition(choose_partition_count(records.sparkSession), "left_key")
        .withColumn("score", jaro_winkler("left_key", "right_key"))
    )


def approx_match_variant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearly all pairs of a variant and an alternative name that score at least 0.9."""
    return find_approx_matches(ParquetFolder(spark, data_dir), NAMES, 0.9)


def approx_nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate nearest place for every named record row, with no minimum score."""
    return nearest_places(ParquetFolder(spark, data_dir))


def estimate_match_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many matches of each kind a run would store at thresholds 0.8, 0.9 and 0.98."""
    tables = ParquetFolder(spark, data_dir)
    jobs = [partial(estimated_volume, tables, kind, (80, 90, 98)) for kind in KINDS]
    return union_all(run_concurrently(spark, jobs))


def approx_name_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and length distribution of each name column's match keys."""
    return key_profile(ParquetFolder(spark, data_dir))

"""Score and sample the name pairs that cataloguers and other tools propose."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from placelink.functions.edit_distances import all_distances
from placelink.functions.scores import DEFAULT_THRESHOLD, name_similarity, floor_percent
from placelink.functions.transliteration import name_key
from placelink.operators.skew import top_n_per_group
from placelink.sources.tables import ParquetFolder
from placelink.workspace import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
BAND_WIDTH = 5


def deduplicate_proposals(proposals: DataFrame, *columns: str) -> DataFrame:
    """Return distinct proposals with both names and ``columns``. Resent rows are exact duplicates."""
    return proposals.select("pair_id", "record_name", "place_name", *columns).distinct()


def score_proposals(proposals: DataFrame, *columns: str) -> DataFrame:
    """Return distinct proposals with ``columns`` and a ``jarow`` score, null if either name is null."""
    score = name_similarity("record_name", "place_name").alias("jarow")
    return deduplicate_proposals(proposals, *columns).select("pair_id", *columns, score)


def normalize_proposals(proposals: DataFrame, *columns: str) -> DataFrame:
    """Return distinct proposals with ``columns`` and normalized ``record_key`` and ``place_key``."""
    keys = (
        name_key(f"{side}_name").alias(f"{side}_key") for side in ("record", "place")
    )
    return deduplicate_proposals(proposals, *columns).select("pair_id", *columns, *keys)


def compute_edit_distances(proposals: DataFrame) -> DataFrame:
    """Return distinct proposals with their keys' edit distances. Only selected ones are computed."""
    return normalize_proposals(proposals).withColumns(
        all_distances("record_key", "place_key")
    )


def score_quantiles(
    proposals: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate score quantiles for confirmed, rejected and open proposals."""
    status_sql = "CASE WHEN verdict THEN 'confirmed' WHEN NOT verdict THEN 'rejected' ELSE 'open' END"
    score_stats = (
        score_proposals(proposals, "verdict")
        .filter("jarow IS NOT NULL")
        .groupBy(expr(status_sql).alias("review"))
        .agg(
            count("*").alias("n_pairs"),
            percentile_approx("jarow", [pct / 100 for pct in percentiles]).alias(
                "jarow"
            ),
        )
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("pct"), "jarow"))
    return score_stats.select("review", "n_pairs", quantiles).select(
        "review", "pct", "n_pairs", "jarow"
    )


def sample_by_band(
    proposals: DataFrame, per_band: int = 100, seed: int = 1
) -> DataFrame:
    """Sample up to ``per_band`` unreviewed matches per score band, using a hash of ``pair_id``."""
    band = (floor(floor_percent("jarow") / BAND_WIDTH) * BAND_WIDTH).cast("int")
    unreviewed = score_proposals(proposals.filter("verdict IS NULL"))
    eligible = materialize(
        unreviewed.filter(col("jarow") >= DEFAULT_THRESHOLD).withColumn("band", band)
    )
    sampled = top_n_per_group(
        eligible, ["band"], [xxhash64(lit(seed), "pair_id"), "pair_id"], per_band
    )
    band_counts = eligible.groupBy("band").agg(count("*").alias("n_in_band"))
    return sampled.join(band_counts, "band").select(
        "pair_id", "band", "jarow", "n_in_band"
    )


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaro-Winkler similarity of each proposed pair's transliterated names."""
    return score_proposals(ParquetFolder(spark, data_dir)["candidate_pairs"])


def pair_edit_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Levenshtein, optimal string alignment, Damerau-Levenshtein and Hamming distances."""
    distances = compute_edit_distances(
        ParquetFolder(spark, data_dir)["candidate_pairs"]
    )
    return distances.select("pair_id", "leven", "osa", "dleven", "hamm")


def pair_spellcheck_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's weighted ``edit`` distance: 100 per edit, less for likely typos."""
    distances = compute_edit_distances(
        ParquetFolder(spark, data_dir)["candidate_pairs"]
    )
    return distances.select("pair_id", "edit")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the score distributions of confirmed, rejected and open pairs."""
    return score_quantiles(ParquetFolder(spark, data_dir)["candidate_pairs"])


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of up to 100 unreviewed matches per score band for manual review."""
    return sample_by_band(ParquetFolder(spark, data_dir)["candidate_pairs"])

"""Unsupervised estimation of agreement weights for record linkage.

Fits the Fellegi-Sunter (1969) model by expectation-maximization. Pairs with the same agreement
pattern are interchangeable, so Spark aggregates them once and the fit uses only the pattern counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from placelink.functions.scores import name_similarity
from placelink.operators.skew import add_exists_flag, join_shared_values
from placelink.plans import entries
from placelink.sources.tables import ParquetFolder, Tables
from placelink.workspace import materialize

FEATURES = ("name", "identifier", "geonames")
NAME_THRESHOLD = 0.9
ITERATIONS = 50


def count_agreement_patterns(tables: Tables) -> DataFrame:
    """Count candidate record-place pairs for each agreement pattern over ``FEATURES``."""
    pair_keys = ["dnb_id", "gaz_id"]
    is_similar = name_similarity("record_name", "place_name") >= NAME_THRESHOLD
    pairs = materialize(
        tables["candidate_pairs"]
        .withColumn("similar", is_similar)
        .groupBy(*pair_keys)
        .agg(expr("count_if(similar) > 0 AS name"))
    )
    geonames_matches = join_shared_values(
        pairs, entries.record_geonames(tables), entries.place_geonames(tables)
    )
    pairs = add_exists_flag(
        add_exists_flag(pairs, entries.citations(tables), pair_keys, "identifier"),
        geonames_matches,
        pair_keys,
        "geonames",
    )
    return pairs.groupBy(*FEATURES).count()


def fit(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Estimate agreement probabilities for links (m) and non-links (u), and the link prior."""

    def likelihood(probabilities: np.ndarray) -> np.ndarray:
        return np.where(patterns, probabilities, 1 - probabilities).prod(axis=1)

    def smoothed_rate(weights: np.ndarray) -> np.ndarray:
        return (1 + weights @ patterns) / (2 + weights.sum())

    m = np.full(len(FEATURES), 0.9)
    u = np.full(len(FEATURES), 0.1)
    link_share = 0.1
    for _ in range(ITERATIONS):
        p_link = link_share * likelihood(m)
        p_non_link = (1 - link_share) * likelihood(u)
        expected_links = counts * p_link / (p_link + p_non_link)
        m = smoothed_rate(expected_links)
        u = smoothed_rate(counts - expected_links)
        link_share = (1 + expected_links.sum()) / (2 + counts.sum())
    return m, u, link_share


def fit_agreement_weights(tables: Tables) -> DataFrame:
    """Return one row per feature with its number of agreeing pairs and fitted parameters."""
    rows = sorted(count_agreement_patterns(tables).collect())
    pattern_counts = np.array(rows, np.int64).reshape(-1, len(FEATURES) + 1)
    patterns = pattern_counts[:, :-1]
    counts = pattern_counts[:, -1]
    m, u, link_share = fit(patterns, counts)
    shares = np.full_like(m, link_share)
    return tables.spark.createDataFrame(
        pa.table(
            {
                "feature": FEATURES,
                "n_yes": counts @ patterns,
                "m": m,
                "u": u,
                "link_share": shares,
            }
        )
    )


def learn_agreement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly agreement on name, cited id and GeoNames id each predicts a link."""
    return fit_agreement_weights(ParquetFolder(spark, data_dir))

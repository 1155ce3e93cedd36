"""Calibrate similarity scores to match probabilities by isotonic regression on review verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from placelink.functions.scores import floor_percent
from placelink.plans.proposals import score_proposals
from placelink.sources.tables import ParquetFolder

# Max-min formula for isotonic regression (Barlow et al. 1972): the fit at x is the maximum over
# start <= x of the minimum over end >= x of the fraction of true verdicts in [start, end].
_ISOTONIC_FIT = """array_max(transform(starts, start -> array_min(transform(
    ends, end -> (end.n_true - start.n_true) / (end.n_pairs - start.n_pairs)))))"""


def fit_calibration(proposals: DataFrame) -> DataFrame:
    """Return verdict counts and a non-decreasing ``probability`` per integer ``score_pct``.

    The first aggregation yields at most 101 rows, so the unpartitioned windows are cheap.
    """
    labelled = proposals.filter("verdict IS NOT NULL")
    scored = score_proposals(labelled, "verdict").filter("jarow IS NOT NULL")
    histogram = scored.groupBy(floor_percent("jarow").alias("score_pct")).agg(
        count("*").alias("n_pairs"), count_if("verdict").alias("n_true")
    )
    over_asc = "OVER (ORDER BY score_pct)"
    over_desc = "OVER (ORDER BY score_pct DESC)"
    running_totals = histogram.selectExpr(
        "*", f"sum(n_pairs) {over_asc} AS pairs", f"sum(n_true) {over_asc} AS trues"
    )
    intervals = running_totals.selectExpr(
        "*",
        f"collect_list((pairs - n_pairs AS n_pairs, trues - n_true AS n_true)) {over_asc} AS starts",
        f"collect_list((pairs AS n_pairs, trues AS n_true)) {over_desc} AS ends",
    )
    return intervals.selectExpr(*histogram.columns, f"{_ISOTONIC_FIT} AS probability")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match probability per integer similarity percentage from reviewed proposals."""
    return fit_calibration(ParquetFolder(spark, data_dir)["candidate_pairs"])

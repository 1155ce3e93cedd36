"""Text quality classifier using regularised quadratic discriminant analysis (Friedman 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, pmod, xxhash64

from placelink.llm.batches import to_list_array, split_by_text_size, slice_text_batches
from placelink.llm.corpus import in_small_batches, select_texts, text_or_empty
from placelink.llm.text_statistics import STATISTICS, compute_text_statistics
from placelink.operators.skew import lookup_join
from placelink.workspace import materialize, scratch_scope

# Prevents a feature with zero variance in the labelled data from dominating the prediction.
_VARIANCE_FLOOR = 1e-4

_FOLDS = 4


class Regularisation(NamedTuple):
    """Weights that shrink each class covariance towards the pooled covariance (``pooling``), and
    then towards the diagonal of the overall covariance (``shrinkage``)."""

    pooling: float
    shrinkage: float


# Stronger regularisation comes first, so it is preferred on ties.
REGULARISATION_GRID = tuple(
    Regularisation(p, s) for s in (0.2, 0.05, 0.01) for p in (0.75, 0.5, 0.25, 0)
)


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional density. Stores the inverse Cholesky factor so tasks need not factorise."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of a good text, plus the (bad, good) densities if both classes were seen."""

    prior_log_odds: float
    densities: tuple[Gaussian, Gaussian] | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.densities:
            bad, good = self.densities
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self) -> Column:
        """Return the probability that each row's ``text`` is good. Null text is scored as empty."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for rows in split_by_text_size(texts):
                scores[rows] = self.probabilities(compute_text_statistics(texts[rows]))
            return pa.array(scores)

        return quality(text_or_empty())


@in_small_batches
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    param_grid: Sequence[Regularisation] = REGULARISATION_GRID,
) -> QualityModel:
    """Fit a model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    The first entry of ``param_grid`` with the fewest cross-validation errors is selected. Only the
    features are shuffled, and only their moments and the error counts are collected to the driver.

    Null ids and other label values are ignored, an id with both labels is treated as bad, and
    duplicate documents count once per row. If either class is missing, as with empty input, every
    text is scored with the smoothed fraction of good labels, which is 0.5 without any labels.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) AS label"
    )
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    texts = select_texts(docs, pmod(xxhash64(text_or_empty()), _FOLDS).alias("fold"))
    features = texts.mapInArrow(
        _extract_features, "doc_id long, fold long, x array<double>"
    )
    with scratch_scope():
        labelled = materialize(
            lookup_join(features, valid_labels, "doc_id").drop("doc_id")
        )
        moments = _compute_moments(labelled)
        train_moments = moments.sum(axis=0) - moments
        errors = _count_cv_errors(
            labelled,
            [
                [_fit_from_moments(m, params) for params in param_grid]
                for m in train_moments
            ],
        )
    best_index = min(range(len(param_grid)), key=lambda i: errors.get(i, 0))
    return _fit_from_moments(moments.sum(axis=0), param_grid[best_index])


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with the feature vector ``x``: a constant 1, then the text statistics."""
    for batch in slice_text_batches(batches):
        features = np.insert(compute_text_statistics(batch["text"]), 0, 1, axis=1)
        vectors = to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )
        yield batch.drop_columns("text").append_column("x", vectors)


def _compute_moments(labelled: DataFrame) -> np.ndarray:
    """Sum the outer products of ``x`` for each fold and class."""
    n_dims = len(STATISTICS) + 1
    rows, columns = np.triu_indices(n_dims)
    products = ", ".join(f"sum(x[{i}] * x[{j}])" for i, j in zip(rows, columns))
    sums = expr(f"array({products})")
    moments = np.zeros((_FOLDS, 2, n_dims, n_dims))
    for fold, label, values in labelled.groupBy("fold", "label").agg(sums).collect():
        moments[fold, label, rows, columns] = moments[fold, label, columns, rows] = (
            values
        )
    return moments


def _count_cv_errors(
    labelled: DataFrame, models_by_fold: list[list[QualityModel]]
) -> dict[int, int]:
    """Count misclassifications on the held-out folds, keyed by parameter grid index."""

    def count_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, models in enumerate(models_by_fold):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                features = (
                    held_out["x"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, len(STATISTICS) + 1)[:, 1:]
                )
                predictions = np.array(
                    [model.probabilities(features) >= 0.5 for model in models]
                )
                errors = (predictions != held_out["label"].to_numpy()).sum(axis=1)
                yield pa.record_batch(
                    {"choice": np.arange(len(models)), "errors": errors}
                )

    error_counts = labelled.mapInArrow(count_errors, "choice long, errors long")
    return dict(error_counts.groupBy("choice").sum("errors").collect())


def _fit_from_moments(moments: np.ndarray, params: Regularisation) -> QualityModel:
    class_counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        return QualityModel(prior_log_odds, None)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    diagonal_cov = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))
    ridge = _VARIANCE_FLOOR * np.eye(len(STATISTICS))

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended_cov = (1 - params.pooling) * covariance + params.pooling * pooled_cov
        return (
            (1 - params.shrinkage) * blended_cov
            + params.shrinkage * diagonal_cov
            + ridge
        )

    bad, good = map(Gaussian.of, means, map(regularise, covariances))
    return QualityModel(prior_log_odds, (bad, good))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)

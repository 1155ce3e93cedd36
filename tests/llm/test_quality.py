import numpy as np
import pyarrow as pa
import pytest

from placelink.llm.quality import Regularisation, fit_quality_model
from placelink.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.helpers import executed_plan, rows
from tests.llm import made_up


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def test_text_statistics_are_independent_of_batching():
    texts = pa.array([text or "" for text in made_up.EDGE_CASE_TEXTS])
    unbatched = np.vstack(
        [compute_text_statistics(texts[n : n + 1]) for n in range(len(texts))]
    )
    assert np.allclose(compute_text_statistics(texts), unbatched, atol=1e-6)
    assert not unbatched[0].any()


def test_text_statistics_match_hand_computed_values():
    stats = dict(
        zip(STATISTICS, compute_text_statistics(pa.array(["A b c a b c 12345!"]))[0])
    )
    expected_ratios = {
        "digits": 5 / 18,
        "repeated_words": 3 / 7,
        "repeated_trigrams": 1 / 7,
        "symbols": 0,
    }
    assert {
        name: np.sin(stats[name]) ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)


def test_scores_match_reference_discriminant_analysis(spark):
    texts = [made_up.random_text(n, 20 + n) for n in range(90)]
    labels = np.array([n % 3 > 0 for n in range(90)], int)
    docs = made_up.documents(spark, texts)
    labels_df = make_labels_df(spark, enumerate(labels.tolist()))
    model = fit_quality_model(docs, labels_df, [Regularisation(0.3, 0.1)])

    features = compute_text_statistics(pa.array(texts))
    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled = (covariances[0] + 2 * covariances[1]) / 3

    def unnormalised_posterior(label: int) -> np.ndarray:
        covariance = 0.9 * (0.7 * covariances[label] + 0.3 * pooled)
        covariance += np.diag(0.1 * features.var(axis=0) + 1e-4)
        centred = features - features[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        density = np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        return (sum(labels == label) + 1) * density

    scored = docs.select("doc_id", model.score())
    expected = unnormalised_posterior(1) / (
        unnormalised_posterior(0) + unnormalised_posterior(1)
    )
    assert [score for _, score in sorted(rows(scored))] == pytest.approx(
        expected, abs=1e-6
    )
    assert "Exchange" not in executed_plan(scored)


def test_cross_validation_selects_per_class_covariances_when_only_covariances_differ(
    spark,
):
    sizes = [*range(90, 110), *range(8, 13), *range(900, 1100, 40)] * 3
    docs = made_up.documents(
        spark, [made_up.random_text(n, size) for n, size in enumerate(sizes)]
    )
    labels = [(n, int(50 < size < 200)) for n, size in enumerate(sizes)]
    param_grid = [Regularisation(1, 1), Regularisation(0, 0.05)]
    model = fit_quality_model(docs, make_labels_df(spark, labels), param_grid)
    assert (
        sorted(rows(docs.select("doc_id", (model.score() > 0.5).cast("int")))) == labels
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1), (9, 0)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = made_up.documents(spark, ["some words", None])
    model = fit_quality_model(docs, make_labels_df(spark, labels))
    assert rows(docs.select(model.score())) == [(score,)] * 2

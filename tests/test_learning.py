"""Evaluate the ML jobs on held-out data or against pure-Python reference implementations."""

import math
from collections import Counter
from pathlib import Path
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from placelink.learning import (
    agreement_weights,
    calibration,
    name_language,
    pair_classifier,
    spelling_rules,
)
from placelink.sources.tables import ParquetFolder
from tests import brute_force, made_up
from tests.helpers import run_reference_sql, rows

DATA_DIR_FIXTURES = ["sample_dir", "hostile_dir", "empty_dir"]


def table(data_dir, name, *columns):
    return rows(pq.read_table(f"{data_dir}/{name}.parquet"), *columns)


def area_under_curve(scores: dict, verdicts: dict) -> float:
    positives, negatives = (
        np.array([scores[p] or 0 for p in verdicts if verdicts[p] is v])
        for v in (True, False)
    )
    return np.sign(positives[:, None] - negatives).mean() / 2 + 0.5


def test_pair_classifier_on_held_out_places(spark, sample_dir, tmp_path):
    model_path = str(tmp_path / "model")
    result = pair_classifier.learn_pair_classifier(
        spark, sample_dir, model_path
    ).toArrow()
    probability = dict(rows(result, "pair_id", "probability"))
    verdicts = dict(table(sample_dir, "candidate_pairs", "pair_id", "verdict"))
    splits = brute_force.group_by_key(rows(result, "split", "pair_id"))
    held_out = {pair_id: verdicts[pair_id] for pair_id in splits["test"]}
    assert len(result) == len(verdicts) and len(held_out) >= 300

    similarity = dict(rows(run_reference_sql("score_pairs", sample_dir)))
    assert (
        area_under_curve(probability, held_out)
        >= area_under_curve(similarity, held_out) - 0.01
    )
    base_rate = mean(verdicts[pair_id] for pair_id in splits["train"])
    brier_score = mean(
        (probability[pair_id] - verdict) ** 2 for pair_id, verdict in held_out.items()
    )
    assert brier_score <= 0.75 * mean(
        (base_rate - verdict) ** 2 for verdict in held_out.values()
    )

    unlabeled_df = ParquetFolder(spark, sample_dir)["candidate_pairs"].drop("verdict")
    assert (
        dict(rows(pair_classifier.score_with_saved_model(unlabeled_df, model_path)))
        == probability
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, hostile_dir, tmp_path):
    pairs = table(hostile_dir, "candidate_pairs")
    flipped = [
        (*p[:6], not p[6]) if p[2] % 5 == 0 and p[6] is not None else p for p in pairs
    ]
    original, after_flip = (
        sorted(rows(pair_classifier.learn_pair_classifier(spark, data_dir)))
        for data_dir in (
            hostile_dir,
            made_up.write_tables(tmp_path, candidate_pairs=flipped),
        )
    )
    assert original == after_flip
    names = {pair[0]: pair[3:5] for pair in pairs}
    probs_by_names = brute_force.group_by_key(
        (names[pair_id], probability) for pair_id, _, probability in original
    )
    assert all(
        len(set(probs)) == 1 and 0 <= probs[0] <= 1 for probs in probs_by_names.values()
    )


@pytest.mark.parametrize("verdict", [None, True])
def test_pair_classifier_handles_unlabeled_or_single_class_data(
    spark, tmp_path, verdict
):
    pairs = [
        (n, "1-1", 1, name, "Rom", None, verdict)
        for n, name in enumerate(made_up.EDGE_CASE_NAMES)
    ]
    result_df = pair_classifier.learn_pair_classifier(
        spark, made_up.write_tables(tmp_path, candidate_pairs=pairs)
    )
    assert result_df.filter("probability BETWEEN 0 AND 1").count() == len(pairs)


def test_name_language_on_held_out_places(spark, sample_dir, tmp_path):
    names = {row[0]: row for row in table(sample_dir, "gaz_name")}
    predictions = rows(
        name_language.predict_name_language(spark, sample_dir, str(tmp_path / "model"))
    )
    assert sorted(row[0] for row in predictions) == sorted(
        n for n, row in names.items() if row[2]
    )
    ((majority_class, _),) = Counter(
        names[n][3] for n, split, _ in predictions if split == "train"
    ).most_common(1)
    held_out = [
        (names[n][3], predicted)
        for n, split, predicted in predictions
        if split == "test"
    ]
    assert len(held_out) >= 100
    accuracy = mean(language == predicted for language, predicted in held_out)
    assert (
        accuracy >= mean(language == majority_class for language, _ in held_out) + 0.2
    )

    unlabeled_df = (
        ParquetFolder(spark, sample_dir)["gaz_name"]
        .filter("title != ''")
        .select("id", "title")
    )
    rescored_df = name_language.predict_language(
        PipelineModel.load(str(tmp_path / "model")), unlabeled_df
    )
    assert sorted(rows(rescored_df, "id", "predicted_lang")) == sorted(
        (n, predicted) for n, _, predicted in predictions
    )


@pytest.mark.parametrize("language, guess", [("ita", "ita"), ("ITA", None)])
def test_name_language_fits_on_training_split_only(spark, tmp_path, language, guess):
    names = [
        (1, 1, "Roma", language),
        (2, 5, "Roma", "deu"),
        (3, 1, "?", "deu\n"),
        (4, 1, "", "deu"),
    ]
    predictions_df = name_language.predict_name_language(
        spark, made_up.write_tables(tmp_path, gaz_name=names)
    )
    assert sorted(rows(predictions_df)) == [
        (1, "train" if guess else "open", guess),
        (2, "test", guess),
        (3, "open", guess),
    ]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_calibration_pools_adjacent_violators(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    verdicts = dict(table(data_dir, "candidate_pairs", "pair_id", "verdict"))
    by_percent = brute_force.group_by_key(
        (round(score * 1e9) // 10**7, verdicts[pair_id])
        for pair_id, score in rows(run_reference_sql("score_pairs", data_dir))
        if score is not None and verdicts[pair_id] is not None
    )
    pools = []
    for percent in sorted(by_percent):
        pools.append(([percent], by_percent[percent]))
        while len(pools) > 1 and mean(pools[-2][1]) > mean(pools[-1][1]):
            pools[-2:] = [(pools[-2][0] + pools[-1][0], pools[-2][1] + pools[-1][1])]
    assert sorted(rows(calibration.calibrate_scores(spark, data_dir))) == [
        (
            percent,
            len(by_percent[percent]),
            sum(by_percent[percent]),
            pytest.approx(mean(pooled)),
        )
        for percents, pooled in pools
        for percent in percents
    ]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_agreement_weights_match_reference_em_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = dict(rows(run_reference_sql("score_pairs", data_dir)))
    scores_by_pair = brute_force.group_by_key(
        ((dnb_id, gaz_id), scores[pair_id] or 0)
        for pair_id, dnb_id, gaz_id in table(
            data_dir, "candidate_pairs", "pair_id", "dnb_id", "gaz_id"
        )
    )
    citations = set(table(data_dir, "gaz_ident_gnd", "gnd_id", "gaz_id"))
    record_geonames = brute_force.group_by_key(
        table(data_dir, "dnb_meta", "dnb_id", "owl_geonames")
    )
    place_geonames = brute_force.group_by_key(
        table(data_dir, "gaz_ident_geonames", "gaz_id", "geonames_id")
    )
    patterns = [
        (
            max(pair_scores) >= 0.9,
            (r, p) in citations,
            bool(set(record_geonames[r]) & set(place_geonames[p]) - {None}),
        )
        for (r, p), pair_scores in scores_by_pair.items()
    ]

    m, u, match_rate = [0.9] * 3, [0.1] * 3, 0.1
    for _ in range(50):
        p_match, p_non_match = (
            [
                prior
                * math.prod(
                    prob if agrees else 1 - prob for prob, agrees in zip(probs, pattern)
                )
                for pattern in patterns
            ]
            for prior, probs in ((match_rate, m), (1 - match_rate, u))
        )
        posteriors = [a / (a + b) for a, b in zip(p_match, p_non_match)]
        m, u = (
            [
                (1 + sum(x for x, pattern in zip(weights, patterns) if pattern[f]))
                / (2 + sum(weights))
                for f in range(3)
            ]
            for weights in (posteriors, [1 - x for x in posteriors])
        )
        match_rate = (1 + sum(posteriors)) / (2 + len(patterns))

    fitted = rows(agreement_weights.learn_agreement_weights(spark, data_dir))
    assert [row[0] for row in fitted] == ["name", "identifier", "geonames"]
    for f, row in enumerate(fitted):
        assert row[1:] == pytest.approx(
            (sum(pattern[f] for pattern in patterns), m[f], u[f], match_rate)
        )


def test_recovers_injected_spelling_rules(spark, tmp_path):
    substitutions = [("ph", "f"), ("nn", "n"), ("th", "t"), ("y", "i")]
    stems = ["Kal{}oberg", "Mur{}asdorf", "Wes{}ubach"]
    names = [
        (stem.format(a), stem.format(b).upper() + " (Tal)")
        for a, b in substitutions
        for stem in stems
    ]
    names += [
        ("تالار", "Talar"),
        ("رالات", "Ralat"),
        ("Quite", "Unrelated"),
        (None, ""),
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        dnb_meta=[(n, f"{n}-0", pair[n % 2]) for n, pair in enumerate(names)],
        gaz_meta=[(n, n, pair[1 - n % 2]) for n, pair in enumerate(names)],
        gaz_ident_gnd=[(n, n // 2, f"{n // 2}-0") for n in range(2 * len(names))],
    )
    rules = rows(
        spelling_rules.learn_spelling_rules(spark, data_dir),
        "kind",
        "letters",
        "stands_for",
        "n_places",
        "share",
    )
    assert set(rules) == {
        *(("spelling", a, b, 3, 1.0) for a, b in substitutions),
        *(("script", a, b, 2, 1.0) for a, b in zip("تالر", "talr")),
    }


def test_spelling_rules_cover_short_names_and_long_substitutions_but_not_hot_keys(
    spark, tmp_path
):
    names = [("Ulm", "Olm"), ("Ur", "Or"), ("Shchuka", "Xuka"), ("Borshch", "Borx")]
    hot_names = [
        *(f"{a}{b}{c}" for a in "blorx" for b in "alou" for c in "kmrx"),
        "تال",
        "تا",
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        dnb_meta=[
            *((n, f"{n}-0", pair[0]) for n, pair in enumerate(names)),
            (9, "hot", "Region"),
        ],
        dnb_name=[(n, 9, name) for n, name in enumerate(hot_names)],
        gaz_meta=[(n, n, pair[1]) for n, pair in enumerate(names)],
        gaz_ident_gnd=[
            (n, n // 2, f"{n // 2}-0" if n % 2 else "hot") for n in range(8)
        ],
    )
    rules_df = spelling_rules.spelling_rules(
        ParquetFolder(spark, data_dir), min_support=1
    )
    actual = rows(rules_df, "letters", "stands_for", "n_places")
    assert set(actual) == {("u", "o", 2), ("shch", "x", 2)}


def test_spelling_rules_generalize_to_held_out_links(spark, sample_dir, tmp_path):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    tables = {
        t: table(large_sample_dir, t)
        for t in ("dnb_meta", "dnb_name", "gaz_meta", "gaz_name")
    }
    citations = table(large_sample_dir, "gaz_ident_gnd")

    def learn_rules(fold: int, min_support: int) -> set:
        fold_citations = [row for row in citations if row[1] % 2 == fold]
        data_dir = made_up.write_tables(
            tmp_path / str(fold), gaz_ident_gnd=fold_citations, **tables
        )
        rules_df = spelling_rules.spelling_rules(
            ParquetFolder(spark, data_dir), min_support
        )
        return set(rows(rules_df, "kind", "letters", "stands_for"))

    train_rules = learn_rules(0, min_support=3)
    held_out_rules = learn_rules(1, min_support=1)
    for kind in ("spelling", "script"):
        well_supported = {rule for rule in train_rules if rule[0] == kind}
        assert len(well_supported) >= 5
        assert len(well_supported & held_out_rules) >= 0.8 * len(well_supported)
    assert {rule for rule in train_rules if rule[1] == "ل"} == {("script", "ل", "l")}


@pytest.mark.parametrize(
    "query",
    [pair_classifier.learn_pair_classifier, name_language.predict_name_language],
)
def test_retraining_replaces_saved_model(spark, hostile_dir, tmp_path, query):
    for _ in range(2):
        query(spark, hostile_dir, str(tmp_path / "model"))
    assert len(list(tmp_path.glob("model*/metadata"))) == 2

"""Train a classifier on review verdicts to predict whether two names refer to the same place."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.regression import GeneralizedLinearRegressionModel as Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, isnotnull

from placelink.functions.jaro_winkler import jaro_winkler
from placelink.functions.transliteration import strip_qualifier, normalize_key
from placelink.learning.holdout import split
from placelink.plans.proposals import normalize_proposals
from placelink.sources.exports import save_model
from placelink.sources.tables import ParquetFolder
from placelink.workspace import materialize, new_output_path

# Feature expressions for a name pair. "core" is the lowercased key without its qualifier, and
# "stem" is the length of the common prefix of the two cores.
FEATURES = [
    "jarow",
    "core_jarow",
    "greatest(core_jarow - 0.8, 0)",
    "1 - try_divide(edits, longer)",
    "least(edits, 6) / 6",
    "int(edits = 0)",
    "try_divide(shorter, longer)",
    "least(stem, 8) / 8",
    "try_divide(stem, shorter)",
    "int(shorter > 3 AND instr(record_core, place_core) + instr(place_core, record_core) > 0)",
    "int(shorter = 0)",
]

_COMPARISONS = [
    "levenshtein(record_core, place_core) AS edits",
    "least(coalesce(length(record_core), 0), coalesce(length(place_core), 0)) AS shorter",
    "greatest(length(record_core), length(place_core)) AS longer",
]
_COMMON_PREFIX_LENGTH = "size(filter(sequence(0, shorter), n -> startswith(record_core, left(place_core, n)))) - 1"


def build_pair_features(proposals: DataFrame, *columns: str) -> DataFrame:
    """Return one row per proposal with ``pair_id``, ``columns`` and the name pair ``features``."""
    cores = {
        f"{s}_core": normalize_key(strip_qualifier(f"{s}_key"))
        for s in ("record", "place")
    }
    scores = {
        "jarow": jaro_winkler("record_key", "place_key"),
        "core_jarow": jaro_winkler("record_core", "place_core"),
    }
    feature_sql = ", ".join(f"coalesce(double({feature}), 0)" for feature in FEATURES)
    return (
        normalize_proposals(proposals, *columns)
        .withColumns(cores)
        .withColumns(scores)
        .selectExpr("*", *_COMPARISONS)
        .withColumn("stem", expr(_COMMON_PREFIX_LENGTH))
        .selectExpr("pair_id", *columns, f"array({feature_sql}) AS features")
    )


def fit(train_df: DataFrame) -> Model:
    """Fit a logistic regression of ``verdict`` on ``features``."""
    # Add-one smoothing keeps the coefficients finite if one class is missing from the data.
    neutral_features = f"array_repeat(0.5D, {len(FEATURES)})"
    prior = train_df.sparkSession.sql(
        f"SELECT {neutral_features}, explode(array(true, false))"
    )
    vector = array_to_vector(col("features")).alias("vector")
    label = expr("double(verdict) AS label")
    estimator = GeneralizedLinearRegression(
        family="binomial", featuresCol="vector", regParam=1e-3, tol=0.01
    )
    return estimator.fit(
        train_df.select("features", "verdict").union(prior).select(vector, label)
    )


def predict(model: Model, features_df: DataFrame) -> DataFrame:
    """Replace the ``features`` column with the predicted ``probability`` of a true verdict."""
    terms = (
        f"{weight!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.tolist())
    )
    log_odds = expr(" + ".join(terms)) + model.intercept
    probability = F.round(1 / (1 + exp(-log_odds)), 6)
    return features_df.withColumn("probability", probability).drop("features")


def score_with_saved_model(proposals: DataFrame, model_path: str) -> DataFrame:
    """Score new proposals with a saved model, returning ``pair_id`` and ``probability``."""
    return predict(Model.load(model_path), build_pair_features(proposals))


def learn_pair_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the verdicts for 80% of places, save the model, and score every proposal."""
    proposals = ParquetFolder(spark, data_dir)["candidate_pairs"]
    features_df = build_pair_features(proposals, "gaz_id", "verdict")
    pairs = materialize(features_df.withColumn("split", split(isnotnull("verdict"))))
    model = fit(pairs.filter("split = 'train'"))
    save_model(spark, model, output or new_output_path(spark, "pair-classifier"))
    return predict(model, pairs.select("pair_id", "split", "features"))

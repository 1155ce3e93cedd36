"""Predict the language of place names with naive Bayes on the character n-grams of tagged names."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lower, regexp_replace

from placelink.learning.holdout import split
from placelink.sources.exports import save_model
from placelink.sources.tables import ParquetFolder
from placelink.workspace import new_output_path

LANGUAGE_CODE_PATTERN = r"\A[a-z]{3}\z"
NGRAM_SIZES = (1, 2, 3, 4)
N_FEATURES = 1 << 15

_BYTES_PER_TASK = 1 << 16


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Train a model to predict ``lang`` from ``title``; return ``None`` if there are no labels."""
    indexer = StringIndexer(
        inputCol="lang", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if not indexer.labels:
        return None
    hasher = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    classifier = NaiveBayes(smoothing=0.1).fit(
        hasher.transform(indexer.transform(_add_ngrams(train_df)))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_lang", labels=indexer.labels
    )
    return PipelineModel([hasher, classifier, label_decoder])


def predict_language(model: PipelineModel, names: DataFrame) -> DataFrame:
    """Add ``predicted_lang`` based on ``title``. Load a saved model with ``PipelineModel.load``."""
    return model.transform(_add_ngrams(names)).select(*names.columns, "predicted_lang")


def _add_ngrams(names: DataFrame) -> DataFrame:
    """Add character n-grams of ``title``.

    Words are padded with spaces so that suffixes, the strongest signal, form distinct n-grams.
    """
    words = regexp_replace(
        lower(format_string(" %s ", "title")), r"[^\p{L}\p{M}]+", " "
    )
    grams = ", ".join(
        f"regexp_extract_all(words, '(?s)(?=(.{{{size}}}))')" for size in NGRAM_SIZES
    )
    return names.withColumn("words", words).withColumn(
        "grams", expr(f"concat({grams})")
    )


def predict_name_language(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the tagged names of 80% of places, save the model, and predict for every name."""
    names = (
        ParquetFolder(spark, data_dir)
        .read("gaz_name", _BYTES_PER_TASK)
        .filter("title != ''")
    )
    names = names.withColumn("split", split(col("lang").rlike(LANGUAGE_CODE_PATTERN)))
    model = fit(names.filter("split = 'train'"))
    if model is None:
        return names.selectExpr("id", "split", "string(NULL) AS predicted_lang")
    save_model(spark, model, output or new_output_path(spark, "name-language"))
    return predict_language(model, names).select("id", "split", "predicted_lang")

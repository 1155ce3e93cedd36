"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last only filter rows and
preserve every input column, regardless of its name. Every stage treats null text as empty, never
truncates text, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.llm.corpus import read_table, with_small_batches
from placelink.llm.decontamination import drop_contaminated
from placelink.llm.exact_dedup import drop_exact_duplicates
from placelink.llm.near_dedup import drop_near_duplicates
from placelink.llm.queries import MIN_QUALITY, build_packing_layout, train_quality_model
from placelink.workspace import release_materialized, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a text-only quality classifier trained on the labelled data in ``sf_dir``."""
    return with_small_batches(docs).filter(
        train_quality_model(spark, sf_dir).score() >= MIN_QUALITY
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including identical rows, keeping the largest id (nulls last)."""
    return drop_exact_duplicates(docs, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus rows with no id or no words."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark, and all rows with the same id (null-safe)."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, regardless of id, and return each chunk with its position in a sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize_output:
            stage_output = materialize_output(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = stage_output
    return docs

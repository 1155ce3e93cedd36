"""Queries that run the operators with production settings on a directory of tables.

Each query takes a SparkSession and a directory containing ``documents``, ``pages``, ``benchmark``
and ``labels`` as ``<table>.parquet``. Large outputs, such as token IDs, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from placelink.llm.corpus import read_table
from placelink.llm.decontamination import find_contamination
from placelink.llm.exact_dedup import exact_duplicates
from placelink.llm.language_model import score_texts
from placelink.llm.near_dedup import near_duplicates
from placelink.llm.packing import cut_pieces, place_pieces
from placelink.llm.passages import repeated_passages
from placelink.llm.quality import QualityModel, fit_quality_model
from placelink.llm.secret_scan import BASE_RULES, find_secrets
from placelink.llm.token_files import read_token_files, write_token_files
from placelink.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from placelink.workspace import create_scratch_folder

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
MIN_QUALITY = 0.3
FILE_END_ID = 0
PACKING_END_ID = 1


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labeled documents, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether it meets ``MIN_QUALITY``."""
    score = train_quality_model(spark, data_dir).score().alias("score")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", _in_fold(0, of=5).alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, keeping the largest ID in each group."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep_largest=True)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 75% or higher 5-word shingle similarity."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-kind counts and a digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files and return a per-document index of their contents.

    Files are written to ``output`` if given, otherwise to a scratch folder.
    """
    output_dir = output or create_scratch_folder(spark).path
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, FILE_END_ID)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def passage_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exact and near-duplicate passages of at least 50 words.

    Each duplicate has a row referencing its source, and each source has one row with ``kept`` set.
    """
    duplicates = repeated_passages(read_table(spark, data_dir, "documents"))
    span_exprs = ["source_id AS doc_id", "source_start AS start", "source_end AS end"]
    sources = duplicates.selectExpr(
        *span_exprs, "source_words AS n_words", "true AS kept"
    ).distinct()
    duplicates = duplicates.drop("source_words").withColumn("kept", lit(False))
    return duplicates.unionByName(sources, allowMissingColumns=True)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained with one of seven folds held out."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, of=7)
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Split documents into pieces and return each one's token checksum and sequence position."""
    pieces = cut_pieces(docs, PACKING_END_ID)
    return place_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, returning one row per piece."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test whether ``doc_id`` hashes to ``fold`` of ``of`` stable folds. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

"""Validate and profile dumps before import, and convert them to JSON Lines for cheaper reads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from placelink.operators.numbering import max_abs_position, add_running_totals
from placelink.plans.entries import union_all
from placelink.plans.imports import lay_out_documents
from placelink.sources import dumps
from placelink.sources.documents import (
    MalformedDump,
    read_documents,
    read_json_lines,
    write_json_lines,
)
from placelink.sources.dumps import SOURCES, Source
from placelink.sources.exports import export
from placelink.sources.tables import ParquetFolder, Tables
from placelink.sources.vocabulary import EXAMPLE_VOCABULARY, Vocabulary
from placelink.workspace import (
    run_concurrently,
    materialize,
    materialize_with,
    new_output_path,
    scratch_scope,
)


def classify_dump_rows(
    source: Source, dump: DataFrame, vocabulary: Vocabulary = EXAMPLE_VOCABULARY
) -> DataFrame:
    """Add ``source``, ``outcome`` and, for accepted rows, ``entry_id`` to a dump's rows."""
    return source.parse(dump, vocabulary).selectExpr(
        f"'{source.name}' AS source",
        *dump.columns,
        "outcome",
        f"string({source.entry_id}) AS entry_id",
    )


def validate_and_quarantine(tables: Tables, quarantine_path: str) -> DataFrame:
    """Validate every element of both dumps, and quarantine rejected ones with their raw text."""
    is_rejected = dumps.is_rejected()
    classified = materialize(
        _classify_all_dumps(tables).select(
            "source",
            "seq",
            "outcome",
            "entry_id",
            when(is_rejected, col("raw")).alias("raw"),
        )
    )
    export(classified.filter(is_rejected).drop("entry_id"), quarantine_path, "parquet")
    return classified.drop("raw")


def count_outcomes(tables: Tables) -> DataFrame:
    """Count elements, distinct entry ids and already stored ids per source and outcome."""
    existing_entries = union_all(
        tables[source.meta_table].selectExpr(
            f"'{source.name}' AS source",
            f"'{dumps.ACCEPTED}' AS outcome",
            f"string({source.entry_id}) AS entry_id",
            "true AS stored",
        )
        for source in SOURCES
    )
    entry_counts = (
        union_all([_classify_all_dumps(tables), existing_entries])
        .groupBy("source", "outcome", "entry_id")
        .agg(count("seq").alias("n"), bool_or("stored").alias("stored"))
    )
    return (
        entry_counts.filter("n > 0")
        .groupBy("source", "outcome")
        .agg(
            F.sum("n").alias("n"),
            count("entry_id").alias("n_entries"),
            count_if("stored").alias("n_already_stored"),
        )
    )


def convert_to_json_lines(
    spark: SparkSession, source: Source, input_path: str, output_path: str
) -> None:
    """Rewrite JSON documents as one line per element, numbered from 1 in document order."""
    with scratch_scope():
        elements, metrics = materialize_with(
            read_documents(spark, input_path, source.levels),
            extent=max_abs_position("seq"),
            malformed=count_if(~dumps.is_well_formed()),
        )
        if metrics["malformed"]:
            raise MalformedDump(
                f"{input_path} has {metrics['malformed']} malformed parts"
            )
        numbered = add_running_totals(
            elements, "seq", {"before": lit(1)}, metrics["extent"]
        )
        write_json_lines(
            numbered.selectExpr("before + 1 AS position", "raw"), output_path
        )


def validate_dumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether an import would accept each element of both dumps, and if not, why."""
    return validate_and_quarantine(
        ParquetFolder(spark, data_dir), output or new_output_path(spark, "quarantine")
    )


def import_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what an import would accept and skip per dump, and how many ids already exist."""
    return count_outcomes(ParquetFolder(spark, data_dir))


def split_dumps_to_json_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert both dumps from JSON documents to JSON Lines; return each line's id and key count."""
    tables, output = ParquetFolder(spark, data_dir), output or new_output_path(
        spark, "json-lines"
    )

    def convert_dump(source: Source) -> DataFrame:
        documents_path, lines_path = (
            f"{output}/{subdir}/{source.name}" for subdir in ("documents", "lines")
        )
        lay_out_documents(tables, source, documents_path)
        convert_to_json_lines(spark, source, documents_path, lines_path)
        return read_json_lines(spark, lines_path).selectExpr(
            f"'{source.name}' AS source",
            "seq AS position",
            "from_json(raw, '`@id` STRING').`@id` AS uri",
            "size(array_distinct(json_object_keys(raw))) AS n_keys",
        )

    return union_all(
        run_concurrently(spark, [partial(convert_dump, source) for source in SOURCES])
    )


def _classify_all_dumps(tables: Tables) -> DataFrame:
    return union_all(
        classify_dump_rows(s, tables[s.dump_table].select("seq", "raw"))
        for s in SOURCES
    )

"""Streaming jobs that ingest and monitor the dumps.

Each job takes streaming DataFrames and a store, and returns a writer for the caller to configure
with a trigger and start. No job uses a watermark: late rows are never dropped, and state grows
with the number of distinct keys, not the number of rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    floor,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from placelink.operators.skew import lookup_join
from placelink.plans.deliveries import classify_dump_rows
from placelink.plans.entries import union_all, with_counts
from placelink.plans.imports import ImportOptions, import_dumps, with_child_counts
from placelink.schemas import RECORD_VALUE_COLUMNS, get_column_names
from placelink.sources.dumps import (
    AUTHORITY,
    GAZETTEER,
    IDENTIFIER_TABLES,
    Source,
    filter_accepted,
    parse_records,
)
from placelink.sources.store import Snapshot, Store, open_working_store
from placelink.sources.tables import ParquetFolder
from placelink.sources.vocabulary import EXAMPLE_VOCABULARY, Vocabulary
from placelink.streaming.feeds import replay, replay_into_store
from placelink.streaming.sinks import into_store, keep_up_to_date

_MICROSECONDS_PER_DAY = 86_400_000_000


def import_feed(
    store: Store,
    dump_stream: DataFrame,
    source: Source = GAZETTEER,
    options: ImportOptions = ImportOptions(quarantine=True),
) -> DataStreamWriter:
    """Append incoming dump rows to the source's tables, quarantining rejected rows by default.

    Running counts per outcome are logged and persisted in the store; see ``import_totals``.
    """

    def append_batch(batch_df: DataFrame, metadata: dict) -> Snapshot:
        return import_dumps(store, {source: batch_df}, options, metadata).store

    return into_store(dump_stream, store, source.dump_table, append_batch)


def track_latest_records(
    store: Store, nodes: DataFrame, vocabulary: Vocabulary = EXAMPLE_VOCABULARY
) -> DataStreamWriter:
    """Maintain each record's latest version (by ``modified_at``, ``seq``) in ``current_records``."""
    latest_df = (
        filter_accepted(parse_records(nodes, vocabulary))
        .groupBy("dnb_id")
        .agg(
            F.max(struct("modified_at", "seq", *RECORD_VALUE_COLUMNS)).alias("latest"),
            count("*").alias("n_versions"),
        )
    )
    current_df = latest_df.select("*", "latest.*").select(
        *get_column_names("current_records")
    )
    return keep_up_to_date(current_df, store, "current_records")


def count_feeds(
    store: Store,
    places: DataFrame,
    nodes: DataFrame,
    vocabulary: Vocabulary = EXAMPLE_VOCABULARY,
) -> DataStreamWriter:
    """Maintain row counts per source, UTC modification date and outcome in ``feed_counts``."""
    classified_df = union_all(
        [
            classify_dump_rows(GAZETTEER, places),
            classify_dump_rows(AUTHORITY, nodes, vocabulary),
        ]
    )
    utc_date = date_from_unix_date(
        floor(unix_micros("modified_at") / _MICROSECONDS_PER_DAY).cast("int")
    )
    counts_df = classified_df.groupBy("source", utc_date.alias("day"), "outcome").agg(
        count("*").alias("n"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return keep_up_to_date(counts_df, store, "feed_counts")


def stream_import_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``gaz_dump`` into a new store and return each place with its child row counts."""
    snapshot = replay_into_store(spark, data_dir, output, import_feed, "gaz_dump")
    counts_df = with_child_counts(
        snapshot,
        "gaz_meta",
        n_names=["gaz_name"],
        n_identifiers=list(IDENTIFIER_TABLES),
    )
    return counts_df.selectExpr(
        "source_seq AS seq",
        "gaz_id",
        "pref_title",
        "pref_lang",
        "n_names",
        "n_identifiers",
    )


def stream_import_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``dnb_dump`` into the store and return each record row with its child row counts.

    Variant names and old numbers reference their record's first row, whose id is ``first_id``.
    """
    store = open_working_store(spark, output, data_dir)
    options = ImportOptions(old_numbers=True, quarantine=True)
    job = partial(import_feed, store, source=AUTHORITY, options=options)
    replay(
        ParquetFolder(spark, data_dir),
        ["dnb_dump"],
        f"{store.root}/feeds",
        job,
        in_order=True,
    )

    snapshot = store.snapshot()
    first_ids_df = (
        snapshot["dnb_meta"].groupBy("dnb_id").agg(F.min("id").alias("first_id"))
    )
    records_df = lookup_join(snapshot["dnb_meta"], first_ids_df, "dnb_id").withColumn(
        "dnb_meta_id", col("id")
    )
    child_tables = {
        "n_variants": snapshot["dnb_name"],
        "n_old_numbers": snapshot["dnb_old_auth"],
    }
    counts_df = with_counts(records_df, "dnb_meta_id", child_tables)
    return counts_df.select(*get_column_names("dnb_meta"), "first_id", *child_tables)


def stream_latest_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``dnb_dump`` and return the latest version of each record."""
    snapshot = replay_into_store(
        spark, data_dir, output, track_latest_records, "dnb_dump"
    )
    return snapshot["current_records"]


def stream_import_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream both dumps and return daily counts of accepted and skipped rows."""
    snapshot = replay_into_store(
        spark, data_dir, output, count_feeds, "gaz_dump", "dnb_dump"
    )
    return snapshot["feed_counts"]

"""Upsert dumps into a store, keeping only the latest version of each incoming entry.

Merged entry rows have an extra ``action`` column that marks them as inserted or updated.
A merge commit drops the match tables, since they would reference names that no longer exist.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnull,
)

from placelink.operators.skew import first_per_group, lookup_join
from placelink.plans.entries import (
    first_row_per_entry,
    union_all,
    with_counts,
    with_record_id,
)
from placelink.plans.flattening import (
    Entries,
    child_rows,
    own_rows,
    place_rows,
    rank,
    staged,
)
from placelink.schemas import MATCH_TABLES, RECORD_VALUE_COLUMNS, get_column_names
from placelink.sources.dumps import AUTHORITY, GAZETTEER, Source, filter_accepted
from placelink.sources.store import Snapshot, Store, open_working_store
from placelink.sources.tables import ParquetFolder, Tables
from placelink.sources.vocabulary import EXAMPLE_VOCABULARY, Vocabulary
from placelink.workspace import run_concurrently, materialize, scratch_scope


def latest_versions(
    source: Source, dump: DataFrame, vocabulary: Vocabulary = EXAMPLE_VOCABULARY
) -> DataFrame:
    """Return each entry's latest accepted version by ``modified_at`` (null is oldest), then ``seq``."""
    versions = filter_accepted(source.parse(dump, vocabulary))
    newest_first = [desc_nulls_last("modified_at"), desc("seq")]
    return first_per_group(versions, [source.entry_id], newest_first)


def merge_place_dump(store: Store, dump: DataFrame) -> Snapshot:
    """Replace each incoming place's rows in all six tables with those of its latest version."""
    base = store.snapshot()
    with scratch_scope():
        upserts, last_ids = _resolve_upserts(base, GAZETTEER, dump)
        incoming_ids = upserts.rows.select("gaz_id")
        new_rows = place_rows(upserts, last_ids, "action")
        merged = {
            t: _replace_rows_by_owner(base, t, incoming_ids, rows)
            for t, rows in new_rows.items()
        }
        return store.commit(base, overwrite=merged, drop=MATCH_TABLES)


def merge_record_dump(
    store: Store, dump: DataFrame, vocabulary: Vocabulary = EXAMPLE_VOCABULARY
) -> Snapshot:
    """Upsert one row per incoming record, reusing its lowest stored id, and replace its child rows."""
    base = store.snapshot()
    child_tables = ["dnb_name", "dnb_old_auth"]
    with scratch_scope():
        upserts, last_ids = _resolve_upserts(base, AUTHORITY, dump, vocabulary)
        row_id = coalesce("stored_id", col("entries_before") + last_ids["dnb_meta"] + 1)
        ranked = rank(upserts, isnull("stored_id").cast("int"), child_tables)
        ranked = ranked.withColumns({"id": row_id, "dnb_meta_id": row_id})

        incoming_ids = upserts.rows.select("dnb_id")
        records = own_rows(ranked, "dnb_meta", "action")
        merged = {
            "dnb_meta": _replace_rows_by_owner(base, "dnb_meta", incoming_ids, records)
        }
        # Also delete orphan rows that reference a newly assigned id, or they would join to the new record.
        parent_ids = lookup_join(base["dnb_meta"], incoming_ids, "dnb_id").selectExpr(
            "id AS dnb_meta_id"
        )
        parent_ids = parent_ids.union(
            ranked.filter("stored_id IS NULL").select("dnb_meta_id")
        )
        for table in child_tables:
            children = child_rows(ranked, table, last_ids[table])
            merged[table] = _replace_rows_by_owner(base, table, parent_ids, children)
        return store.commit(base, overwrite=merged, drop=MATCH_TABLES)


def compute_pending_changes(
    tables: Tables, dump: DataFrame, vocabulary: Vocabulary = EXAMPLE_VOCABULARY
) -> DataFrame:
    """Report which columns and how many variant names a merge would change per incoming record."""
    latest = latest_versions(AUTHORITY, dump, vocabulary)
    incoming = materialize(latest.select("dnb_id", *RECORD_VALUE_COLUMNS, "dnb_name"))
    stored_names = with_record_id(tables, "dnb_name").selectExpr(
        "dnb_id", "var_name", "false"
    )
    name_changes = (
        incoming.selectExpr("dnb_id", "inline(dnb_name)", "true AS delivered")
        .union(stored_names)
        .groupBy("dnb_id", "var_name")
        .agg(
            expr("bool_and(delivered) AS added"),
            expr("NOT bool_or(delivered) AS removed"),
        )
        .groupBy("dnb_id")
        .agg(
            *(
                count_if(change).alias(f"n_names_{change}")
                for change in ("added", "removed")
            )
        )
    )
    stored = first_row_per_entry(tables, "dnb_meta").selectExpr(
        "dnb_id", "struct(*) AS stored"
    )
    diff_sql = ", ".join(
        f"if({c} <=> stored.{c}, NULL, '{c}')" for c in sorted(RECORD_VALUE_COLUMNS)
    )
    status_sql = """CASE
        WHEN stored IS NULL THEN 'new'
        WHEN changed_columns = '' AND n_names_added + n_names_removed = 0 THEN 'unchanged'
        ELSE 'changed' END AS status"""
    return (
        incoming.join(stored, "dnb_id", "left")
        .join(name_changes, "dnb_id", "left")
        .fillna(0, ["n_names_added", "n_names_removed"])
        .selectExpr(
            "*",
            f"if(stored IS NULL, '', concat_ws(',', {diff_sql})) AS changed_columns",
        )
        .selectExpr(
            "dnb_id", status_sql, "changed_columns", "n_names_added", "n_names_removed"
        )
    )


def _resolve_upserts(
    tables: Tables,
    source: Source,
    dump: DataFrame,
    vocabulary: Vocabulary = EXAMPLE_VOCABULARY,
) -> tuple[Entries, dict[str, int]]:
    """Return the latest versions with ``stored_id`` and ``action``, and each table's maximum id."""
    join_key = source.entry_id
    stored_ids = (
        tables[source.meta_table].groupBy(join_key).agg(F.min("id").alias("stored_id"))
    )
    upserts = latest_versions(source, dump, vocabulary).join(
        stored_ids, join_key, "left"
    )
    upserts = upserts.withColumn(
        "action", expr("if(stored_id IS NULL, 'inserted', 'updated')")
    )
    jobs = [partial(staged, upserts), partial(tables.last_ids, source.tables)]
    return tuple(run_concurrently(tables.spark, jobs))


def _replace_rows_by_owner(
    snapshot: Snapshot, table: str, owner_keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return the table with all rows that match ``owner_keys`` replaced by ``new_rows``."""
    unchanged_rows = lookup_join(
        snapshot.with_source(table), owner_keys, owner_keys.columns, "left_anti"
    )
    return union_all([new_rows, unchanged_rows])


def upsert_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge ``gaz_dump`` into the store and return a post-merge summary of each place."""
    dump = ParquetFolder(spark, data_dir)["gaz_dump"]
    merged = merge_place_dump(open_working_store(spark, output, data_dir), dump)
    places = merged.with_fields("gaz_meta", "source_seq BIGINT", "action STRING")
    tables_to_count = {
        "n_names": "gaz_name",
        "n_gnd": "gaz_ident_gnd",
        "n_geonames": "gaz_ident_geonames",
    }
    children = {name: merged[table] for name, table in tables_to_count.items()}
    return with_counts(
        first_per_group(places, ["gaz_id"], ["id"]), "gaz_id", children
    ).selectExpr(
        "gaz_id",
        "if(action = 'updated', 'replaced', coalesce(action, 'kept')) AS action",
        "if(action IS NULL, NULL, source_seq) AS seq",
        "pref_title",
        "pref_lang",
        *children,
    )


def upsert_authority_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge ``dnb_dump`` into the store and return every record row with its child row counts."""
    dump = ParquetFolder(spark, data_dir)["dnb_dump"]
    merged = merge_record_dump(open_working_store(spark, output, data_dir), dump)
    records = merged.with_fields("dnb_meta", "action STRING").withColumn(
        "dnb_meta_id", col("id")
    )
    children = {
        "n_variants": merged["dnb_name"],
        "n_old_numbers": merged["dnb_old_auth"],
    }
    return with_counts(records, "dnb_meta_id", children).selectExpr(
        *get_column_names("dnb_meta"), "coalesce(action, 'kept') AS action", *children
    )


def dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that merging ``dnb_dump`` would make to each incoming record."""
    tables = ParquetFolder(spark, data_dir)
    return compute_pending_changes(tables, tables["dnb_dump"])

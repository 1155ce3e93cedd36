"""Find and repair integrity problems the store does not prevent: orphans, duplicates and blanks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from placelink.operators.skew import lookup_join
from placelink.plans.entries import place_ids, union_all
from placelink.schemas import MATCH_TABLES, OWNER_AND_VALUE_COLUMNS, get_column_names
from placelink.sources.store import Store, open_working_store
from placelink.sources.tables import ParquetFolder, Tables

_ENTRY_TABLES = ("gaz_meta", "dnb_meta")


def integrity_problems(tables: Tables) -> DataFrame:
    """Return ``table_name``, ``id`` and ``problem`` per violation; empty if all rows are valid."""
    parent_ids = {
        "gaz_id": place_ids(tables),
        "dnb_meta_id": tables["dnb_meta"].selectExpr("id AS dnb_meta_id"),
    }
    problem_dfs = []
    for table, (owner_col, value_col) in OWNER_AND_VALUE_COLUMNS.items():
        df = tables[table]
        violations = {"no_value": df.filter(f"coalesce(string({value_col}), '') = ''")}
        if table in _ENTRY_TABLES:
            key_stats = df.groupBy(owner_col).agg(
                F.min("id").alias("first_id"), count("*").alias("n")
            )
            violations["repeated_key"] = lookup_join(
                df, key_stats.filter("n > 1"), owner_col
            ).filter("id > first_id")
        else:
            violations["orphan"] = lookup_join(
                df, parent_ids[owner_col], owner_col, "left_anti"
            )
        problem_dfs += [
            invalid_df.selectExpr(
                f"'{table}' AS table_name", "id", f"'{problem}' AS problem"
            )
            for problem, invalid_df in violations.items()
        ]
    return union_all(problem_dfs)


def deduplicate_store(store: Store) -> dict[str, DataFrame]:
    """Deduplicate each table, keeping the smallest id, and return the rows with ``n_copies``.

    Entry tables are deduplicated by entry id. Child tables are deduplicated by all columns except
    ``id``, after remapping their foreign key to the record's retained row. Stored matches may
    reference deleted rows, so the same commit drops the match tables.
    """
    snapshot = store.snapshot()
    records = snapshot["dnb_meta"]
    retained_ids = records.groupBy("dnb_id").agg(F.min("id").alias("survivor"))
    id_mapping = lookup_join(records, retained_ids, "dnb_id").filter("id != survivor")
    id_mapping = id_mapping.selectExpr("id AS dnb_meta_id", "survivor")

    deduplicated = {}
    for table in filter(snapshot.__contains__, OWNER_AND_VALUE_COLUMNS):
        df = snapshot[table]
        columns = get_column_names(table)
        if "dnb_meta_id" in columns:
            df = lookup_join(df, id_mapping, "dnb_meta_id", "left")
            df = df.withColumn("dnb_meta_id", coalesce("survivor", "dnb_meta_id"))
        if table in _ENTRY_TABLES:
            groups = df.groupBy(OWNER_AND_VALUE_COLUMNS[table][0]).agg(
                F.min(struct(*columns)).alias("first"), count("*").alias("n_copies")
            )
            deduplicated[table] = groups.select("first.*", "n_copies")
        else:
            groups = df.groupBy(*columns[1:]).agg(
                F.min("id").alias("id"), count("*").alias("n_copies")
            )
            deduplicated[table] = groups.select(*columns, "n_copies")
    new_snapshot = store.commit(snapshot, overwrite=deduplicated, drop=MATCH_TABLES)
    return {
        table: new_snapshot.with_fields(table, "n_copies BIGINT")
        for table in deduplicated
    }


def check_store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that are orphaned, duplicate an entry id or have no value."""
    return integrity_problems(ParquetFolder(spark, data_dir))


def compact_repeated_imports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove duplicates left by repeated imports, and return the retained rows with copy counts."""
    owner_cols = {
        table: owner_col for table, (owner_col, _) in OWNER_AND_VALUE_COLUMNS.items()
    } | {"dnb_meta": "id"}
    return union_all(
        df.selectExpr(
            f"'{table}' AS table_name",
            "id",
            f"{owner_cols[table]} AS owner_id",
            "n_copies",
        )
        for table, df in deduplicate_store(
            open_working_store(spark, output, data_dir)
        ).items()
    )

"""Entry-level views of the catalogue tables, shared by many jobs.

The tables are dirty: an entry may have several rows, and child rows may be duplicated or orphaned.
These views centralize the handling of those cases.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from placelink.functions.transliteration import name_key
from placelink.operators.skew import first_per_group, lookup_join
from placelink.schemas import OWNER_AND_VALUE_COLUMNS
from placelink.sources.tables import Tables


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def placeholder_rows(spark: SparkSession, column: str, values: Iterable) -> DataFrame:
    """Create rows to union in before grouping by ``column``, so that empty groups appear too."""
    return spark.sql("SELECT 1").select(explode(lit(list(values))).alias(column))


def with_counts(
    df: DataFrame, key: str, related_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a column for each name in ``related_dfs``, counting its rows per ``key``.

    ``key`` must be unique in ``df``.
    """
    indicators = union_all(
        related_df.selectExpr(key, f"1 AS {name}")
        for name, related_df in related_dfs.items()
    )
    counts = indicators.groupBy(key).agg(
        *(count(name).alias(name) for name in related_dfs)
    )
    return df.join(counts, key, "left").fillna(0, list(related_dfs))


def place_ids(tables: Tables) -> DataFrame:
    return tables["gaz_meta"].select("gaz_id").distinct()


def record_ids(tables: Tables) -> DataFrame:
    return tables["dnb_meta"].select("dnb_id").distinct()


def first_row_per_entry(tables: Tables, table: str) -> DataFrame:
    """Deduplicate ``gaz_meta`` or ``dnb_meta``, keeping each entry's row with the smallest id."""
    return first_per_group(tables[table], OWNER_AND_VALUE_COLUMNS[table][:1], ["id"])


def filter_known_places(tables: Tables, df: DataFrame) -> DataFrame:
    """Keep the rows whose ``gaz_id`` exists in ``gaz_meta``."""
    return lookup_join(df, place_ids(tables), "gaz_id", "left_semi")


def with_record_id(tables: Tables, table: str) -> DataFrame:
    """Add the parent's ``dnb_id`` to a child table of ``dnb_meta``, dropping orphaned rows."""
    parents = tables["dnb_meta"].selectExpr("id AS dnb_meta_id", "dnb_id")
    return lookup_join(tables[table], parents, "dnb_meta_id")


def record_names(tables: Tables) -> DataFrame:
    """Return ``dnb_id`` and ``name`` for all preferred and variant names, with duplicates."""
    preferred = tables["dnb_meta"].selectExpr("dnb_id", "pref_name AS name")
    return preferred.union(
        with_record_id(tables, "dnb_name").select("dnb_id", "var_name")
    )


def place_names(tables: Tables) -> DataFrame:
    """Return ``gaz_id`` and ``name`` for all preferred and alternative names, with duplicates."""
    preferred = tables["gaz_meta"].selectExpr("gaz_id", "pref_title AS name")
    return preferred.union(
        filter_known_places(tables, tables["gaz_name"]).select("gaz_id", "title")
    )


def preferred_keys(tables: Tables, table: str) -> DataFrame:
    """Return the entry id as ``member`` and the name ``key`` per ``gaz_meta``/``dnb_meta`` row."""
    id_col, name_col = OWNER_AND_VALUE_COLUMNS[table]
    return tables[table].select(
        col(id_col).alias("member"), name_key(name_col).alias("key")
    )


def citations(tables: Tables) -> DataFrame:
    """Return distinct pairs of ``gaz_id`` and cited ``dnb_id``, whether or not either exists."""
    cited = tables["gaz_ident_gnd"].filter("gnd_id IS NOT NULL")
    return cited.selectExpr("gnd_id AS dnb_id", "gaz_id").distinct()


def known_links(tables: Tables) -> DataFrame:
    """Return the distinct pairs of a stored record and a stored place that cites it."""
    return filter_known_places(
        tables,
        lookup_join(citations(tables), record_ids(tables), "dnb_id", "left_semi"),
    )


def record_geonames(tables: Tables) -> DataFrame:
    """Return distinct ``dnb_id`` and ``geonames_id`` pairs for records with a GeoNames id."""
    geonames_ids = tables["dnb_meta"].selectExpr(
        "dnb_id", "owl_geonames AS geonames_id"
    )
    return geonames_ids.filter("geonames_id IS NOT NULL").distinct()


def place_geonames(tables: Tables) -> DataFrame:
    """Return distinct ``gaz_id`` and ``geonames_id`` pairs, whether or not the place is stored."""
    geonames_ids = tables["gaz_ident_geonames"].select("gaz_id", "geonames_id")
    return geonames_ids.filter("geonames_id IS NOT NULL").distinct()

"""Link records and places by exact matches on cited ids, external ids and names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    sort_array,
)

from placelink.functions.scores import DEFAULT_THRESHOLD
from placelink.functions.transliteration import link_key, name_key
from placelink.operators.homonyms import closest_partners, partners_by_key
from placelink.operators.skew import (
    fanout_join,
    first_per_group,
    add_exists_flag,
    lookup_join,
)
from placelink.plans import entries
from placelink.plans.citations import resolved_citations
from placelink.plans.entries import union_all
from placelink.sources.exports import export, write_csv
from placelink.sources.store import open_working_store
from placelink.sources.tables import ParquetFolder, Tables, run_sql
from placelink.workspace import (
    run_concurrently,
    materialize,
    new_output_path,
    scratch_scope,
)

# Equi-join on the name. Skewed names are salted into a grid of tiles of about 256 by 256 rows,
# because adaptive query execution cannot see how much output a hot key produces.
SAME_PREFERRED_NAME_SQL = """
    WITH grids AS (
        SELECT name, ceil(count_if(is_record) / 256) AS height,
            ceil(count_if(NOT is_record) / 256) AS width
        FROM (SELECT pref_name AS name, true AS is_record FROM dnb_meta
              UNION ALL SELECT pref_title, false FROM gaz_meta)
        GROUP BY name HAVING height * width > 1
    ), records AS (
        SELECT dnb_id, pref_name, pmod(xxhash64(id), coalesce(height, 1)) AS tile_row,
            explode(sequence(0L, coalesce(width, 1) - 1)) AS tile_column
        FROM dnb_meta LEFT JOIN grids ON pref_name = name AND hash(pref_name) = hash(name)
    ), places AS (
        SELECT gaz_id, pref_title, pmod(xxhash64(id), coalesce(width, 1)) AS tile_column,
            explode(sequence(0L, coalesce(height, 1) - 1)) AS tile_row
        FROM gaz_meta LEFT JOIN grids ON pref_title = name AND hash(pref_title) = hash(name)
    )
    SELECT /*+ MERGE(p) */ dnb_id, pref_name, gaz_id, pref_title
    FROM records AS r JOIN places AS p
        ON pref_name = pref_title AND r.tile_row = p.tile_row AND r.tile_column = p.tile_column
"""

# Maps each id column of a linked record to its identifier context in the gazetteer export.
EXPORT_CONTEXTS = {
    "dnb_id": "GND-ID",
    "owl_loc": "loc",
    "owl_viaf": "viaf",
    "owl_wikidata": "wikidata",
}


def identifier_links(tables: Tables) -> DataFrame:
    """Join each record row to every citation of its id and every row of the citing place."""
    records = tables["dnb_meta"].selectExpr(
        "id AS record_row", "dnb_id", "owl_gnd", "pref_name"
    )
    citations = tables["gaz_ident_gnd"].selectExpr(
        "id AS citation_row", "gnd_id AS dnb_id", "gaz_id"
    )
    places = tables["gaz_meta"].selectExpr("id AS place_row", "gaz_id", "pref_title")
    return fanout_join(
        fanout_join(records, citations, ["dnb_id"]), places, ["gaz_id"]
    ).selectExpr(
        "dnb_id",
        "owl_gnd AS dnb_owl_gnd",
        "pref_name AS dnb_name",
        "dnb_id AS gaz_gnd_id",
        "pref_title AS gaz_name",
    )


def geonames_links(tables: Tables) -> DataFrame:
    """Join records and places on GeoNames id; ``cited`` says whether the place cites the record."""
    places = entries.filter_known_places(tables, entries.place_geonames(tables))
    links = fanout_join(entries.record_geonames(tables), places, ["geonames_id"])
    flagged = add_exists_flag(
        links, entries.citations(tables), ["dnb_id", "gaz_id"], "cited"
    )
    return flagged.select("dnb_id", "gaz_id", "geonames_id", "cited")


def name_key_links(tables: Tables) -> DataFrame:
    """Join records and places on link keys, returning each pair's key count and smallest key."""
    jobs = [partial(materialize, keys.distinct()) for keys in _link_keys(tables)]
    shared_keys = fanout_join(*run_concurrently(tables.spark, jobs), ["key"])
    return shared_keys.groupBy("dnb_id", "gaz_id").agg(
        count("*").alias("n_shared"), F.min("key").alias("first_key")
    )


def concordance(tables: Tables) -> DataFrame:
    """Link each place to records using the highest-priority method that finds a match.

    In priority order: current cited id, superseded cited id, shared GeoNames id, exact name, most
    similar name. Only places without an exact match go into the similarity join.
    """
    by_citation = (
        resolved_citations(tables)
        .filter("dnb_id IS NOT NULL")
        .groupBy(col("gaz_id").alias("member"), "status")
        .agg(
            F.min("dnb_id").alias("first_partner"),
            count_distinct("dnb_id").alias("n_partners"),
        )
    )
    by_geonames = partners_by_key(
        tables["dnb_meta"].selectExpr(
            "dnb_id AS member", "string(owl_geonames) AS key"
        ),
        tables["gaz_ident_geonames"].selectExpr(
            "gaz_id AS member", "string(geonames_id) AS key"
        ),
    )
    by_name = partners_by_key(
        tables["dnb_meta"].selectExpr("dnb_id AS member", "pref_name AS key"),
        tables["gaz_meta"].selectExpr("gaz_id AS member", "pref_title AS key"),
    )
    candidates = union_all(
        [
            by_citation.selectExpr(
                "* EXCEPT (status)",
                "if(status = 'current', 'identifier', 'old_number') AS method",
            ),
            by_geonames.withColumn("method", lit("geonames")),
            by_name.withColumn("method", lit("exact_name")),
        ]
    )
    priority = expr("find_in_set(method, 'identifier,old_number,geonames,exact_name')")
    exact_matches = materialize(first_per_group(candidates, ["member"], [priority]))

    unmatched = lookup_join(
        entries.preferred_keys(tables, "gaz_meta"), exact_matches, "member", "left_anti"
    )
    records = entries.preferred_keys(tables, "dnb_meta")
    best_matches = closest_partners(records, unmatched, DEFAULT_THRESHOLD)
    fuzzy_matches = best_matches.withColumn("method", lit("similar_name"))
    links = union_all([exact_matches, fuzzy_matches]).withColumnRenamed(
        "member", "gaz_id"
    )
    return (
        entries.place_ids(tables)
        .join(links, "gaz_id", "left")
        .selectExpr(
            "gaz_id",
            "coalesce(method, 'none') AS method",
            "first_partner AS dnb_id",
            "coalesce(n_partners, 0) AS n_records",
            "score AS jarow",
        )
    )


def records_without_links(tables: Tables) -> DataFrame:
    """Return the records not linked to any stored place by citation, GeoNames id or link key.

    Only the existence of a match matters, so records are semi-joined against the places' distinct
    values and no pairs are generated.
    """
    record_keys, place_keys = _link_keys(tables)
    geonames_ids = entries.filter_known_places(
        tables, entries.place_geonames(tables)
    ).drop("gaz_id")
    linked_dfs = [
        entries.filter_known_places(
            tables, resolved_citations(tables).filter("dnb_id IS NOT NULL")
        ),
        lookup_join(
            entries.record_geonames(tables),
            geonames_ids.distinct(),
            "geonames_id",
            "left_semi",
        ),
        lookup_join(
            record_keys, place_keys.select("key").distinct(), "key", "left_semi"
        ),
    ]
    linked_ids = union_all(df.select("dnb_id") for df in linked_dfs).distinct()
    variant_counts = (
        entries.with_record_id(tables, "dnb_name")
        .groupBy("dnb_id")
        .agg(count_distinct("var_name").alias("n_variants"))
    )
    return (
        entries.first_row_per_entry(tables, "dnb_meta")
        .join(linked_ids, "dnb_id", "left_anti")
        .join(variant_counts, "dnb_id", "left")
        .selectExpr("dnb_id", "pref_name", "coalesce(n_variants, 0) AS n_variants")
    )


def enrichments(tables: Tables) -> DataFrame:
    """Return the record's ids and new names for each place with a one-to-one citation link."""
    links = entries.known_links(tables)
    one_to_one = links
    for id_col in ("dnb_id", "gaz_id"):
        one_to_one = lookup_join(
            one_to_one,
            links.groupBy(id_col).count().filter("count = 1"),
            id_col,
            "left_semi",
        )
    one_to_one = materialize(one_to_one)

    candidates = lookup_join(
        entries.record_names(tables).filter("name != ''"), one_to_one, "dnb_id"
    )
    existing = lookup_join(
        entries.place_names(tables), one_to_one, "gaz_id", "left_semi"
    )
    candidates, existing = (
        names.withColumn("key", name_key("name")) for names in (candidates, existing)
    )
    new_names = (
        lookup_join(
            candidates,
            existing.select("gaz_id", "key").distinct(),
            ["gaz_id", "key"],
            "left_anti",
        )
        .groupBy("gaz_id")
        .agg(sort_array(collect_set("name")).alias("new_names"))
    )
    return (
        one_to_one.join(entries.first_row_per_entry(tables, "dnb_meta"), "dnb_id")
        .join(new_names, "gaz_id", "left")
        .selectExpr(
            "gaz_id", *EXPORT_CONTEXTS, "coalesce(new_names, array()) AS new_names"
        )
    )


def to_gazetteer_objects(enriched: DataFrame) -> DataFrame:
    """Convert ``enrichments`` to the gazetteer dump schema, with string ids to keep precision."""
    identifier_exprs = ", ".join(
        f"struct({column} AS value, '{context}' AS context)"
        for column, context in EXPORT_CONTEXTS.items()
    )
    return enriched.selectExpr(
        "string(gaz_id) AS gazId",
        "transform(new_names, name -> struct(name AS title)) AS names",
        f"filter(array({identifier_exprs}), item -> item.value IS NOT NULL) AS identifiers",
    )


def _link_keys(tables: Tables) -> list[DataFrame]:
    """Return a record and a place DataFrame with the non-empty link ``key`` of each name."""
    return [
        names.withColumn("key", link_key("name")).filter("key != ''").drop("name")
        for names in (entries.record_names(tables), entries.place_names(tables))
    ]


def export_identifier_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export, as CSV, every link between a record and a place that cites its id."""
    links = materialize(identifier_links(ParquetFolder(spark, data_dir)))
    write_csv(links, output or new_output_path(spark, "identifier-links"))
    return links


def link_by_name_sql(
    spark: SparkSession, data_dir: str, query: str = SAME_PREFERRED_NAME_SQL
) -> DataFrame:
    """Run SQL over the tables; by default, list the rows with exactly the same preferred name."""
    return run_sql(ParquetFolder(spark, data_dir), query)


def link_by_geonames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records and places that share a GeoNames id."""
    return geonames_links(ParquetFolder(spark, data_dir))


def link_by_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records and places that share any name, ignoring script, accents, case and padding."""
    return name_key_links(ParquetFolder(spark, data_dir))


def tiered_concordance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the concordance from places to records, and commit it as a table in the store."""
    store = open_working_store(spark, output, data_dir)
    tables = store.snapshot()
    with scratch_scope():
        return store.commit(tables, overwrite={"concordance": concordance(tables)})[
            "concordance"
        ]


def unlinked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records not linked to any place, as candidates for new gazetteer entries."""
    return records_without_links(ParquetFolder(spark, data_dir))


def export_enriched_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export, as JSON Lines, places enriched with external ids and new names from their records."""
    enriched = materialize(enrichments(ParquetFolder(spark, data_dir)))
    export(
        to_gazetteer_objects(enriched),
        output or new_output_path(spark, "enriched-places"),
        "json",
    )
    return enriched

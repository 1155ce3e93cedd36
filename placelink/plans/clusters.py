"""Group related entries and names: duplicate detection, same-as chains and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, least

from placelink.operators.chains import resolve_chain_ends
from placelink.operators.components import connected_components
from placelink.operators.similarity_join import Search, similar_keys, similarity_join
from placelink.operators.skew import lookup_join, join_shared_values
from placelink.plans import entries
from placelink.plans.entries import union_all
from placelink.sources.tables import ParquetFolder, Tables
from placelink.workspace import materialize

EXTERNAL_ID_COLUMNS = ("owl_geonames", "owl_loc", "owl_viaf", "owl_wikidata")


def probable_duplicates(tables: Tables, threshold: float = 0.9) -> DataFrame:
    """Return pairs of places with similar preferred titles, flagging shared identifiers."""
    titles = materialize(entries.preferred_keys(tables, "gaz_meta").distinct())
    matches = similarity_join(
        titles.toDF("one", "key"),
        titles.toDF("other", "key"),
        Search(threshold, ordered=True),
    )
    pairs = materialize(
        matches.filter("one != other")
        .groupBy(
            least("one", "other").alias("gaz_id_a"),
            greatest("one", "other").alias("gaz_id_b"),
        )
        .agg(F.max("score").alias("jarow"))
    )
    identifiers = (
        entries.citations(tables)
        .filter("dnb_id != ''")
        .selectExpr("gaz_id", "true AS is_gnd", "dnb_id AS value")
        .union(
            entries.place_geonames(tables).selectExpr(
                "gaz_id", "false", "string(geonames_id)"
            )
        )
    )
    ids_a, ids_b = (
        identifiers.withColumnRenamed("gaz_id", id_col)
        for id_col in ("gaz_id_a", "gaz_id_b")
    )
    shared_id_flags = (
        join_shared_values(pairs, ids_a, ids_b)
        .groupBy("gaz_id_a", "gaz_id_b")
        .agg(
            expr("bool_or(is_gnd) AS same_gnd"),
            expr("bool_or(NOT is_gnd) AS same_geonames"),
        )
    )
    return pairs.join(shared_id_flags, ["gaz_id_a", "gaz_id_b"], "left").fillna(False)


def records_sharing_ids(tables: Tables) -> DataFrame:
    """Return the records that share an external id with other records, grouped transitively."""
    id_exprs = ", ".join(
        f"'{column} ' || nullif(string({column}), '')" for column in EXTERNAL_ID_COLUMNS
    )
    edges = tables["dnb_meta"].selectExpr(
        "'dnb:' || dnb_id AS a", f"explode(array({id_exprs})) AS b"
    )
    clustered = _with_component_aggregates(
        entries.first_row_per_entry(tables, "dnb_meta").selectExpr(
            "'dnb:' || dnb_id AS node", "*"
        ),
        edges,
        F.min("dnb_id").alias("first_id"),
        count("*").alias("n_records"),
    )
    return clustered.filter("n_records > 1").select(
        "dnb_id", "pref_name", "first_id", "n_records"
    )


def connected_entries(tables: Tables) -> DataFrame:
    """Assign each entry to a cluster connected by citations, same-as pointers and GeoNames ids.

    Each GeoNames id is modeled as its own node, so the entries that share it need one edge each
    rather than one per pair.
    """
    record_node = "'dnb:' || dnb_id"
    place_node = "'gaz:' || gaz_id"
    geonames_node = "'geonames:' || geonames_id"
    pointers = tables["dnb_meta"].selectExpr("dnb_id AS origin", "owl_gnd AS dnb_id")
    edge_specs = [
        (entries.known_links(tables), place_node, record_node),
        (
            lookup_join(pointers, entries.record_ids(tables), "dnb_id", "left_semi"),
            "'dnb:' || origin",
            record_node,
        ),
        (entries.record_geonames(tables), record_node, geonames_node),
        (
            entries.filter_known_places(tables, entries.place_geonames(tables)),
            place_node,
            geonames_node,
        ),
    ]
    edges = union_all(
        df.selectExpr(f"{src} AS a", f"{dst} AS b") for df, src, dst in edge_specs
    )
    nodes = (
        entries.record_ids(tables)
        .selectExpr(f"{record_node} AS node", "true AS is_record")
        .union(entries.place_ids(tables).selectExpr(place_node, "false"))
    )
    clustered = _with_component_aggregates(
        nodes,
        edges,
        F.min("node").alias("cluster"),
        expr("count_if(is_record) AS n_records"),
        expr("count_if(NOT is_record) AS n_places"),
    )
    return clustered.selectExpr("node AS entry", "cluster", "n_records", "n_places")


def final_records(tables: Tables) -> DataFrame:
    """Resolve each record to the end of its same-as chain, or to null if it runs into a cycle."""
    edges = entries.first_row_per_entry(tables, "dnb_meta").selectExpr(
        "dnb_id AS node", "owl_gnd AS target"
    )
    records = entries.record_ids(tables)
    valid_edges = lookup_join(
        edges.filter("node != target"), records.toDF("target"), "target", "left_semi"
    )
    resolved = records.toDF("node").join(
        resolve_chain_ends(valid_edges), "node", "left"
    )
    return resolved.selectExpr(
        "node AS dnb_id",
        "CASE WHEN ends THEN target WHEN ends IS NULL THEN node END AS final_id",
        "CASE WHEN ends THEN hops WHEN ends IS NULL THEN 0 END AS hops",
        "ends <=> false AS endless",
    )


def name_families(tables: Tables, threshold: float = 0.95) -> DataFrame:
    """Cluster preferred-name keys by similarity, labeling each cluster with its most common key."""
    names = union_all(
        entries.preferred_keys(tables, table).select("key")
        for table in ("dnb_meta", "gaz_meta")
    )
    key_counts = materialize(
        names.filter("key != ''").groupBy("key").agg(count("*").alias("n_rows"))
    )
    similar_pairs = similar_keys(
        key_counts, key_counts, Search(threshold, ordered=True)
    ).pairs
    clustered = _with_component_aggregates(
        key_counts.withColumnRenamed("key", "node"),
        similar_pairs.selectExpr("left_key AS a", "right_key AS b"),
        expr("min(struct(-n_rows, node)).node AS standard_key"),
        count("*").alias("family_size"),
    )
    return clustered.selectExpr(
        "node AS name_key", "n_rows", "standard_key", "family_size"
    )


def _with_component_aggregates(
    nodes: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add per-component ``agg_exprs`` to each node. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    return lookup_join(
        labelled, labelled.groupBy("component").agg(*agg_exprs), "component"
    )


def duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that are probable duplicates stored under different ids."""
    return probable_duplicates(ParquetFolder(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that probably describe the same place because they share an external id."""
    return records_sharing_ids(ParquetFolder(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records and places that are directly or transitively connected."""
    return connected_entries(ParquetFolder(spark, data_dir))


def follow_same_as_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each record's same-as pointers to the end of the chain, and flag cycles."""
    return final_records(ParquetFolder(spark, data_dir))


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the preferred names of both catalogues by nearly identical spelling."""
    return name_families(ParquetFolder(spark, data_dir))

"""Resolve outdated or mistyped cited ids to the records they refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from placelink.functions.scores import DEFAULT_THRESHOLD, name_similarity
from placelink.operators.skew import fanout_join, first_per_group, lookup_join
from placelink.plans import entries
from placelink.plans.entries import union_all
from placelink.sources.tables import ParquetFolder, Tables

# Strip whitespace and any surrounding URI from a cited id, and uppercase its check character.
_NORMALIZED_GND_ID_SQL = (
    r"translate(regexp_replace(gnd_id, r'(?s)\A.*/(?=[^/\s])|[/\s]', ''), 'x', 'X')"
)


def resolved_citations(tables: Tables) -> DataFrame:
    """Return each citation with its ``status`` and, if unambiguous, the current record id.

    An id that is not current is ``superseded`` if exactly one record lists it as a same-as
    reference or former id, ``ambiguous`` if several do, and ``unknown`` if none does.
    """
    records = tables["dnb_meta"]
    known_ids_df = union_all(
        [
            records.selectExpr("dnb_id AS gnd_id", "true AS current"),
            records.selectExpr("owl_gnd AS gnd_id", "dnb_id AS claimant"),
            entries.with_record_id(tables, "dnb_old_auth").selectExpr(
                "gnd_id", "dnb_id AS claimant"
            ),
        ]
    )
    status_sql = """CASE WHEN bool_or(current) THEN 'current'
                     WHEN min(claimant) = max(claimant) THEN 'superseded'
                     ELSE 'ambiguous' END AS status"""
    id_lookup_df = (
        known_ids_df.filter("gnd_id != ''")
        .groupBy("gnd_id")
        .agg(expr(status_sql), F.min("claimant").alias("claimant"))
    )
    return lookup_join(
        tables["gaz_ident_gnd"], id_lookup_df, "gnd_id", "left"
    ).selectExpr(
        "id",
        "gaz_id",
        "gnd_id",
        "coalesce(status, if(gnd_id != '', 'unknown', 'blank')) AS status",
        "CASE status WHEN 'current' THEN gnd_id WHEN 'superseded' THEN claimant END AS dnb_id",
    )


def proposed_repairs(tables: Tables, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Propose the most likely record for citations of unknown ids.

    ``repair`` is ``format`` if the normalized id equals a record id. It is ``typo`` if the two are
    equal after deleting at most one character from each (symmetric delete), which covers a
    substitution, deletion, insertion or transposition. Such near matches also occur by chance, so
    a typo is accepted only if the preferred names in some rows of the two entries score at least
    ``threshold``.
    """

    def explode_deletion_variants(column: str) -> str:
        delete_char_sql = f"n -> overlay({column} PLACING '' FROM n + 1 FOR 1)"
        variants_sql = f"transform(sequence(0, length({column})), {delete_char_sql})"
        return f"explode(array_distinct({variants_sql})) AS shortened"

    titles_df = tables["gaz_meta"].select("gaz_id", "pref_title").distinct()
    unknown_df = resolved_citations(tables).filter("status = 'unknown'").drop("dnb_id")
    normalized_df = unknown_df.withColumn(
        "tidied", expr(_NORMALIZED_GND_ID_SQL)
    ).filter("tidied != ''")
    id_variants_df = entries.record_ids(tables).selectExpr(
        "dnb_id", explode_deletion_variants("dnb_id")
    )
    candidates_df = lookup_join(
        normalized_df.selectExpr("*", explode_deletion_variants("tidied")),
        id_variants_df.hint("merge"),
        "shortened",
    )
    names_df = tables["dnb_meta"].select("dnb_id", "pref_name").distinct()
    with_names_df = fanout_join(
        candidates_df.drop("shortened").distinct(), names_df, ["dnb_id"]
    )
    plausible_df = (
        lookup_join(with_names_df, titles_df, "gaz_id", "left")
        .withColumn("repair", expr("if(tidied = dnb_id, 'format', 'typo')"))
        .withColumn("jarow", name_similarity("pref_name", "pref_title"))
        .filter((col("repair") == "format") | (col("jarow") >= threshold))
    )
    best_df = first_per_group(plausible_df, ["id"], ["repair", desc("jarow"), "dnb_id"])
    return best_df.select("id", "gaz_id", "gnd_id", "repair", "dnb_id", "jarow")


def resolve_cited_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each id cited by a place to the current record."""
    return resolved_citations(ParquetFolder(spark, data_dir))


def repair_cited_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the correct id for citations that are padded, written as a URI or mistyped."""
    return proposed_repairs(ParquetFolder(spark, data_dir))

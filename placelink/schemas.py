"""Explicit schemas for all tables. Schemas are never inferred from data.

``gaz`` is the gazetteer, whose entries are *places*; ``dnb`` is the authority file, whose entries
are *records*. ``id`` is a row number, unique within its table.
"""

from __future__ import annotations

_DISTANCE_COLUMNS_DDL = (
    "dleven INT, edit INT, hamm INT, jarow DOUBLE, leven INT, osa INT"
)
_RECORD_VALUES_DDL = (
    "pref_name STRING, owl_geonames BIGINT, owl_gnd STRING, owl_loc STRING, owl_viaf STRING, "
    "owl_wikidata STRING"
)

DELIVERY_TABLES = {
    "gaz_dump": "seq BIGINT, modified_at TIMESTAMP, raw STRING",
    "dnb_dump": "seq BIGINT, group_no BIGINT, modified_at TIMESTAMP, raw STRING",
    "candidate_pairs": (
        "pair_id BIGINT, dnb_id STRING, gaz_id BIGINT, record_name STRING, place_name STRING, "
        "proposed_at TIMESTAMP, verdict BOOLEAN"
    ),
}

PLACE_TABLES = {
    "gaz_meta": "id BIGINT, gaz_id BIGINT, pref_title STRING, pref_lang STRING",
    "gaz_name": "id BIGINT, gaz_id BIGINT, title STRING, lang STRING",
    "gaz_ident_geonames": "id BIGINT, gaz_id BIGINT, geonames_id BIGINT",
    "gaz_ident_gnd": "id BIGINT, gaz_id BIGINT, gnd_id STRING",
    "gaz_ident_zenon_systemnr": "id BIGINT, gaz_id BIGINT, zenon_id STRING",
    "gaz_ident_zenon_thesaurus": "id BIGINT, gaz_id BIGINT, zenon_id STRING",
}

RECORD_TABLES = {
    "dnb_meta": f"id BIGINT, dnb_id STRING, {_RECORD_VALUES_DDL}",
    "dnb_name": "id BIGINT, dnb_meta_id BIGINT, var_name STRING",
    "dnb_old_auth": "id BIGINT, dnb_meta_id BIGINT, number STRING, prefix STRING, gnd_id STRING",
}

MATCH_TABLES = {
    "fuzzy_meta": f"id BIGINT, dnb_meta_id BIGINT, gaz_meta_id BIGINT, {_DISTANCE_COLUMNS_DDL}",
    "fuzzy_name": f"id BIGINT, dnb_name_id BIGINT, gaz_name_id BIGINT, {_DISTANCE_COLUMNS_DDL}",
}

RESULT_TABLES = {
    "concordance": "gaz_id BIGINT, method STRING, dnb_id STRING, n_records BIGINT, jarow DOUBLE",
    "quarantine": "source STRING, seq BIGINT, outcome STRING, raw STRING",
    "current_records": (
        f"dnb_id STRING, seq BIGINT, modified_at TIMESTAMP, {_RECORD_VALUES_DDL}, n_versions BIGINT"
    ),
    "feed_counts": (
        "source STRING, day DATE, outcome STRING, n BIGINT, first_seq BIGINT, last_seq BIGINT"
    ),
    "arrival_matches": "seq BIGINT, dnb_meta_id BIGINT, gaz_id BIGINT, dnb_id STRING, jarow DOUBLE",
    "sightings": "dnb_id STRING, gaz_id BIGINT, seq BIGINT",
    "identifier_links": "gaz_id BIGINT, dnb_id STRING, gaz_seq BIGINT, dnb_seq BIGINT",
    "best_candidates": (
        "dnb_id STRING, n_pairs BIGINT, n_matches BIGINT, pair_id BIGINT, gaz_id BIGINT, "
        "jarow DOUBLE"
    ),
}

SCHEMAS = DELIVERY_TABLES | PLACE_TABLES | RECORD_TABLES | MATCH_TABLES | RESULT_TABLES

# Primary key columns of the tables that support upserts.
UPSERT_KEYS = {
    "current_records": ["dnb_id"],
    "feed_counts": ["source", "day", "outcome"],
    "sightings": ["dnb_id", "gaz_id"],
    "identifier_links": ["gaz_id", "dnb_id"],
    "best_candidates": ["dnb_id"],
}

# For each imported table: the key column of the owning entry, and the main value column.
OWNER_AND_VALUE_COLUMNS = {
    "gaz_meta": ("gaz_id", "pref_title"),
    "gaz_name": ("gaz_id", "title"),
    "gaz_ident_geonames": ("gaz_id", "geonames_id"),
    "gaz_ident_gnd": ("gaz_id", "gnd_id"),
    "gaz_ident_zenon_systemnr": ("gaz_id", "zenon_id"),
    "gaz_ident_zenon_thesaurus": ("gaz_id", "zenon_id"),
    "dnb_meta": ("dnb_id", "pref_name"),
    "dnb_name": ("dnb_meta_id", "var_name"),
    "dnb_old_auth": ("dnb_meta_id", "gnd_id"),
}

NAME_COLUMNS = {
    "dnb_meta": "pref_name",
    "dnb_name": "var_name",
    "gaz_meta": "pref_title",
    "gaz_name": "title",
}


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]


RECORD_VALUE_COLUMNS = get_column_names("dnb_meta")[2:]

"""Parse and validate the elements of both dumps, in batch or streaming DataFrames.

A dump is a DataFrame with one row per element: a unique position ``seq`` and the JSON text ``raw``.
Parsing preserves the input rows and columns, and adds the ``outcome``, the entry's top-level
values, and one array of child rows per child table, named after that table.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placelink.functions.identifiers import (
    parse_geonames_id,
    extract_last_uri_suffix,
    sql_literal,
    parse_old_number,
    parse_long,
)
from placelink.schemas import PLACE_TABLES, RECORD_TABLES
from placelink.sources.vocabulary import EXAMPLE_VOCABULARY, Vocabulary

ACCEPTED = "accepted"
IGNORED = "ignored"
MALFORMED = "malformed"
NO_ID = "no_id"
BAD_ID = "bad_id"
OUTCOMES = (ACCEPTED, IGNORED, MALFORMED, NO_ID, BAD_ID)

# For each identifier table: the ``context`` value that routes identifiers to it, and its target column.
IDENTIFIER_TABLES = {
    "gaz_ident_geonames": ("geonames", "geonames_id"),
    "gaz_ident_gnd": ("GND-ID", "gnd_id"),
    "gaz_ident_zenon_systemnr": ("zenon-systemnr", "zenon_id"),
    "gaz_ident_zenon_thesaurus": ("zenon-thesaurus", "zenon_id"),
}

# The id is a VARIANT because the number 0 means "no id" while the string "0" is a valid id.
_PLACE_FIELDS = {
    "gazId": "VARIANT",
    "prefName": "STRUCT<title STRING, language STRING>",
    "names": "ARRAY<STRUCT<title STRING, language STRING>>",
    "identifiers": "ARRAY<STRUCT<value STRING, context STRING>>",
}

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unparsed')"""

# Keys of the JSON envelope that wraps an element. They are randomized per process, so input
# cannot spoof them.
_ITEMS, _END_MARK = (f"{prefix}_{secrets.token_hex(8)}" for prefix in ("items", "end"))


@dataclass(frozen=True)
class Source:
    """One of the two source catalogues: its tables, entry id column and document structure."""

    name: str
    tables: tuple[str, ...]
    inner_array: str | None

    @property
    def entry_id(self) -> str:
        return f"{self.name}_id"

    @property
    def dump_table(self) -> str:
        return f"{self.name}_dump"

    @property
    def meta_table(self) -> str:
        return f"{self.name}_meta"

    @property
    def name_table(self) -> str:
        return f"{self.name}_name"

    @property
    def levels(self) -> int:
        """The array nesting depth of an element in a document."""
        return 2 if self.inner_array else 1

    def parse(
        self, dump: DataFrame, vocabulary: Vocabulary = EXAMPLE_VOCABULARY
    ) -> DataFrame:
        return (
            parse_places(dump) if self == GAZETTEER else parse_records(dump, vocabulary)
        )


GAZETTEER = Source("gaz", tuple(PLACE_TABLES), inner_array=None)
AUTHORITY = Source("dnb", tuple(RECORD_TABLES), inner_array="group_no")
SOURCES = (GAZETTEER, AUTHORITY)


def parse_places(dump: DataFrame) -> DataFrame:
    """Parse gazetteer objects, accepting those whose ``gazId`` is all digits and fits a BIGINT."""
    parsed = _with_parsed_entry(dump, _PLACE_FIELDS).selectExpr(
        "*",
        "schema_of_variant(entry.gazId) AS id_type",
        "try_cast(entry.gazId AS STRING) AS id_text",
    )
    is_zero = "id_type != 'STRING' AND try_cast(id_text AS DOUBLE) <=> 0"
    no_id = f"coalesce(id_text, '') = '' OR {is_zero}"
    gaz_id = f"if({no_id} OR id_type NOT IN ('STRING', 'BIGINT'), NULL, {parse_long('id_text')})"
    return parsed.selectExpr(
        *dump.columns,
        f"""CASE WHEN entry IS NULL THEN '{MALFORMED}' WHEN {no_id} THEN '{NO_ID}'
                 WHEN {gaz_id} IS NULL THEN '{BAD_ID}' ELSE '{ACCEPTED}' END AS outcome""",
        f"{gaz_id} AS gaz_id",
        "entry.prefName.title AS pref_title",
        "entry.prefName.language AS pref_lang",
        "transform(entry.names, n -> struct(n.title AS title, n.language AS lang)) AS gaz_name",
        *(
            f"{_identifiers_sql(*spec)} AS {table}"
            for table, spec in IDENTIFIER_TABLES.items()
        ),
    )


def parse_records(
    dump: DataFrame, vocabulary: Vocabulary = EXAMPLE_VOCABULARY
) -> DataFrame:
    """Parse JSON-LD nodes, accepting those whose ``@id`` is a record URI, regardless of type."""
    value_array_type = "ARRAY<STRUCT<`@value` STRING>>"
    fields = {
        "@id": "STRING",
        vocabulary.same_as: "ARRAY<STRUCT<`@id` STRING>>",
        vocabulary.preferred_names: value_array_type,
        vocabulary.variant_names: value_array_type,
        vocabulary.old_numbers: value_array_type,
    }
    uri = "entry.`@id`"
    prefix = vocabulary.record_prefix
    is_record = (
        f"startswith({uri}, {sql_literal(prefix)}) AND NOT endswith({uri}, '/about')"
    )
    external_ids = {
        column: extract_last_uri_suffix(
            f"entry.`{vocabulary.same_as}`.`@id`", uri_prefix
        )
        for column, uri_prefix in vocabulary.same_as_prefixes.items()
    }
    external_ids["owl_geonames"] = parse_geonames_id(external_ids["owl_geonames"])
    variants, old_numbers = map(
        _non_empty_values_sql, (vocabulary.variant_names, vocabulary.old_numbers)
    )
    return _with_parsed_entry(dump, fields).selectExpr(
        *dump.columns,
        f"""CASE WHEN entry IS NULL THEN '{MALFORMED}' WHEN coalesce({uri}, '') = '' THEN '{NO_ID}'
                 WHEN {is_record} THEN '{ACCEPTED}' ELSE '{IGNORED}' END AS outcome""",
        f"if({is_record}, substr({uri}, {len(prefix) + 1}), NULL) AS dnb_id",
        f"get(entry.`{vocabulary.preferred_names}`, 0).`@value` AS pref_name",
        *(f"{value} AS {column}" for column, value in external_ids.items()),
        f"transform({variants}, name -> struct(name AS var_name)) AS dnb_name",
        f"transform({old_numbers}, number -> {parse_old_number('number')}) AS dnb_old_auth",
    )


def filter_accepted(entries: DataFrame) -> DataFrame:
    """Keep the accepted elements and drop the ``raw`` and ``outcome`` columns."""
    return entries.filter(col("outcome") == ACCEPTED).drop("raw", "outcome")


def is_rejected() -> Column:
    """Return whether a parsed element is invalid, as opposed to accepted or ignored."""
    return col("outcome").isin(MALFORMED, NO_ID, BAD_ID)


def count_children(table: str) -> Column:
    """Count a parsed entry's rows for a child table."""
    return F.expr(f"bigint(coalesce(array_size({table}), 0))")


def is_well_formed() -> Column:
    """Return whether the ``raw`` column is exactly one JSON object."""
    return F.expr(f"{_parse_single_object_sql({})} IS NOT NULL")


def _identifiers_sql(context: str, column: str) -> str:
    value = parse_geonames_id("item.value") if column == "geonames_id" else "item.value"
    matching = f"filter(entry.identifiers, item -> item.context = '{context}')"
    return f"transform({matching}, item -> struct({value} AS {column}))"


def _non_empty_values_sql(key: str) -> str:
    return f"filter(entry.`{key}`.`@value`, value -> value != '')"


def _with_parsed_entry(dump: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add the ``entry`` struct, which is null unless ``raw`` is exactly one JSON object.

    The text is parsed once, and reparsed only on failure, to distinguish malformed JSON from
    valid JSON with a type mismatch.
    """
    fallback = f"if({_parse_single_object_sql({})} IS NULL, NULL, {_parse_leniently_sql(fields)})"
    entry = f"coalesce({_parse_single_object_sql(fields)}, {fallback})"
    # A generator keeps the optimizer from repeating the parse for every filter on its result.
    return dump.selectExpr("*", f"explode(array({entry})) AS entry")


def _parse_single_object_sql(fields: Mapping[str, str]) -> str:
    """Build SQL to parse ``raw`` plus an end marker, since ``from_json`` ignores trailing text."""
    envelope = f"""'{{"{_ITEMS}":[' || raw || ',{{"{_END_MARK}":true}}]}}'"""
    envelope_schema = sql_literal(
        f"{_ITEMS} ARRAY<{_entry_schema_ddl(fields)}>, unparsed STRING"
    )
    items = f"parsed.{_ITEMS}"
    is_complete = (
        f"parsed.unparsed IS NULL AND size({items}) = 2 AND get({items}, 1).{_END_MARK}"
    )
    parsed = f"from_json({envelope}, {envelope_schema}, {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), parsed -> if({is_complete}, get({items}, 0), NULL))[0]"


def _parse_leniently_sql(fields: Mapping[str, str]) -> str:
    """Build SQL to parse ``raw``, nulling mistyped values without affecting other array elements."""
    lenient_fields = dict(fields)
    field_exprs = {name: f"loose.`{name}`" for name in [*fields, _END_MARK]}
    for name, dtype in fields.items():
        if dtype.startswith("ARRAY<"):
            element = f"from_json(to_json(item), {sql_literal(dtype.removeprefix('ARRAY<')[:-1])})"
            lenient_fields[name] = "ARRAY<VARIANT>"
            field_exprs[name] = f"transform({field_exprs[name]}, item -> {element})"
    struct_args = ", ".join(
        f"{sql_literal(name)}, {expr}" for name, expr in field_exprs.items()
    )
    parsed = f"from_json(raw, {sql_literal(_entry_schema_ddl(lenient_fields))}, {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), loose -> named_struct({struct_args}))[0]"


def _entry_schema_ddl(fields: Mapping[str, str]) -> str:
    all_fields = {**fields, _END_MARK: "BOOLEAN"}
    return f"STRUCT<{', '.join(f'`{name}` {dtype}' for name, dtype in all_fields.items())}>"

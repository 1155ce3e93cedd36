"""SQL expression builders for parsing identifiers. Expressions are passed and returned as text."""

from __future__ import annotations

# Legacy authority number: the issuer prefix in parentheses, followed by the id.
_OLD_NUMBER_PATTERN = r"(?s)\A\(([^)]+)\)(.*)"


def sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_long(expr: str) -> str:
    """Parse ASCII digits as a BIGINT; null for any other input and for values of 2^63 or more."""
    return rf"try_cast(regexp_extract({expr}, r'\A([0-9]+)\z') AS BIGINT)"


def parse_geonames_id(expr: str) -> str:
    """Parse like ``parse_long``, but allow the trailing slash of a GeoNames URI."""
    return rf"try_cast(regexp_extract({expr}, r'\A([0-9]+)/?\z') AS BIGINT)"


def extract_last_uri_suffix(uris: str, prefix: str) -> str:
    """Strip ``prefix`` from the last URI in the array that starts with it; null if none does."""
    matching = f"filter({uris}, uri -> startswith(uri, {sql_literal(prefix)}))"
    return f"substr(try_element_at({matching}, -1), {len(prefix) + 1})"


def parse_old_number(number: str) -> str:
    """Parse ``(prefix)id`` into a struct of ``number``, ``prefix`` and ``gnd_id``.

    For any other format, ``prefix`` and ``gnd_id`` are null.
    """
    pattern = sql_literal(_OLD_NUMBER_PATTERN)
    prefix, gnd_id = (
        f"if({number} RLIKE {pattern}, regexp_extract({number}, {pattern}, {group}), NULL)"
        for group in (1, 2)
    )
    return f"struct({number} AS number, {prefix} AS prefix, {gnd_id} AS gnd_id)"

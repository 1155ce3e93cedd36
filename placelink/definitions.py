"""Reference implementations of the queries in plain, unoptimized DuckDB SQL.

The statements live in a ``sql`` directory next to the code they specify, one file per query or
shared relation, and the tests validate the Spark jobs against them. A statement can reference
another by its file name and can use two macros: ``KEY(column)`` for a name's match key, and
``SCORE(column, column)`` for the similarity of two keys.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_MACROS = {"KEY": "match_key", "SCORE": "key_similarity"}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    return set(_find_sql_files())


def sql(name: str) -> str:
    """Build a self-contained statement for ``name``, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        text = _text(relation)
        for dependency in re.findall(r"(?:\bFROM|\bJOIN|,) (\w+)", text):
            if dependency in _find_sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = re.sub(r"\b(KEY|SCORE)\(([\w., ]+)\)", _expand_macro, text)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{n} AS MATERIALIZED (\n{text}\n)" for n, text in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8").strip()


def _expand_macro(call: re.Match) -> str:
    args = [arg.strip() for arg in call[2].split(",")]
    body = re.sub(
        r"\$(\d)", lambda match: args[int(match[1]) - 1], _text(_SQL_MACROS[call[1]])
    )
    return f"(\n{body})"

"""Test helpers for inspecting results and exercising large-input code paths on small data."""

import csv
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from placelink import definitions
from placelink.operators import components, similarity_join
from placelink.sources import store


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting lists to tuples and rounding off floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return [
        tuple(map(_to_hashable, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]


def row_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    return Counter(rows(result, *columns))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for a query or relation in DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(definitions.sql(name)))


def read_csv(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the common header and the ordered data rows of an export's CSV part files."""
    headers, data_rows = set(), []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file, delimiter="|")
        headers.add(tuple(header))
        data_rows += lines
    (header,) = headers
    return list(header), data_rows


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written by its own plan."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return total


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 12)
    return tuple(value) if isinstance(value, list) else value

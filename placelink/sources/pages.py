"""Export listings as paginated HTML, rendered and written in parallel by Spark tasks."""

from __future__ import annotations

import html
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    when,
)

from placelink.files import StoragePath, get_arrow_file_system
from placelink.sources.exports import replace_output
from placelink.workspace import run_concurrently

ROWS_PER_PAGE = 2000
STYLESHEET = "style.css"

_PAGE_NAME_PATTERN = r"(\w+)-([0-9]+)\.html"

_DEFAULT_CSS = """body { font-family: sans-serif; margin: 2em; }
table { border-collapse: collapse; }
th, td { border-bottom: 1px solid #ccc; padding: 0.2em 1em; text-align: left; }
"""

# Format arguments: title, stylesheet, headings, timestamp, page number, links and rows.
_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>%1$s</title>
<link rel="stylesheet" href="%2$s">
</head>
<body>
<h1>%1$s</h1>
<nav>Page %5$d %6$s</nav>
<table>
<thead><tr>%3$s</tr></thead>
<tbody>%7$s</tbody>
</table>
<footer>Generated <time>%4$s</time></footer>
</body>
</html>
"""


@dataclass(frozen=True)
class Listing:
    """A table to paginate. ``rows`` has a consecutive 1-based ``position`` and the ``headings`` columns."""

    source: str
    title: str
    headings: Mapping[str, str]
    rows: DataFrame


def write_pages(
    listings: Sequence[Listing],
    path: str,
    rows_per_page: int = ROWS_PER_PAGE,
    stylesheet: str = STYLESHEET,
) -> None:
    """Write ``<source>-<page>.html`` files and a default stylesheet, replacing existing pages.

    Nulls are rendered as ``None``, and an empty listing produces no pages.
    """
    if rows_per_page < 1:
        raise ValueError(f"a page cannot hold {rows_per_page} rows")
    spark = listings[0].rows.sparkSession
    generated_at = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_listing(listing: Listing, uri: str) -> None:
        pages = _render_pages(listing, rows_per_page, stylesheet, generated_at)
        written_files = pages.mapInArrow(
            partial(_write_page_files, uri=uri), "name STRING"
        )
        written_files.write.format("noop").mode("append").save()

    def write_all(uri: str) -> None:
        (StoragePath(spark, uri) / STYLESHEET).publish_text(_DEFAULT_CSS)
        run_concurrently(
            spark, [partial(write_listing, listing, uri) for listing in listings]
        )

    replace_output(spark, path, write_all, f"{_PAGE_NAME_PATTERN}|{STYLESHEET}")


def read_pages(
    spark: SparkSession, path: str, rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Read each HTML table row back as ``source``, ``position``, ``page`` and ``html``."""
    file_name = col("_metadata.file_name")
    rows = spark.read.text(path, wholetext=True, pathGlobFilter="*.html").select(
        regexp_extract(file_name, _PAGE_NAME_PATTERN, 1).alias("source"),
        regexp_extract(file_name, _PAGE_NAME_PATTERN, 2).cast("bigint").alias("page"),
        posexplode(regexp_extract_all("value", lit("<tr>(?:<td>[^<]*</td>)+</tr>"), 0)),
    )
    position = f"(page - 1) * {rows_per_page} + pos + 1 AS position"
    return rows.selectExpr("source", position, "page", "col AS html")


def _render_pages(
    listing: Listing, rows_per_page: int, stylesheet: str, generated_at: str
) -> DataFrame:
    page = col("page")
    page_count = -(-listing.rows.count() // rows_per_page)

    def format_file_name(page_number: Column) -> Column:
        return format_string("%s-%05d.html", lit(listing.source), page_number)

    def render_link(label: str, page_number: Column) -> Column:
        anchor = format_string(
            f'<a href="%s">{label}</a>', format_file_name(page_number)
        )
        return when(page_number.between(1, page_count), anchor)

    row_html = concat(
        lit("<tr>"), *map(_render_cell, listing.headings), lit("</tr>")
    ).alias("row")
    body_html = array_join(
        sort_array(collect_list(struct("position", row_html)))["row"], ""
    )
    page_expr = expr(f"(position - 1) div {rows_per_page} + 1 AS page")
    headings = "".join(
        f"<th>{html.escape(heading)}</th>" for heading in listing.headings.values()
    )
    static_args = map(
        lit,
        (html.escape(listing.title), html.escape(stylesheet), headings, generated_at),
    )
    links = concat_ws(
        " ", render_link("previous", page - 1), render_link("next", page + 1)
    )
    content = format_string(_PAGE_TEMPLATE, *static_args, page, links, "rows").alias(
        "content"
    )
    rows_by_page = listing.rows.groupBy(page_expr).agg(body_html.alias("rows"))
    return rows_by_page.select(format_file_name(page).alias("name"), content)


def _render_cell(column: str) -> Column:
    text = coalesce(col(column).cast("string"), lit("None"))
    for character in "&<>":
        text = replace(text, lit(character), lit(html.escape(character)))
    return concat(lit("<td>"), text, lit("</td>"))


def _write_page_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each page to a temporary file and rename it once complete. Task retries are idempotent."""
    fs, folder = get_arrow_file_system(uri)
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as file:
                file.write(content.as_buffer())
            fs.move(temp_path, f"{folder}/{name}")
        yield batch.select(["name"])

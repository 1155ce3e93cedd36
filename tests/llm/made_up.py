"""Builders for test corpora. All texts, URLs and labels are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "an be ci do eu fa gö hi jo ku lé mo nu pa ri so tu 北 𠀀".split()

# Column names that the operators also use internally.
CLASHING_COLUMNS = (
    "row hash content score kept spans length start sequence_id node group x".split()
)

EDGE_CASE_TEXTS = [
    *(None, "", " ", "\t\n\x0b\x0c\r", "one", "ONE", "one two", "One\ttwo ", "a b c d"),
    *("a b c d e", "É é", "é É", "no break spaces\x1c\x85", "\x00 nul \x00"),
    *(
        "<|endoftext|> it's 12,5",
        "again " * 300,
        "x" * 5000,
        "?!... ---",
        "é\n  é \n\n𠀀 ",
    ),
]

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://",
        "http://net",
        "http://net/",
        "a://b://c.net/",
    ),
    *("HTTP://WWW.Example.NET/en/X", "http://example.net/EN/", "http://example.net/en"),
    *(
        "http://myexample.net/en/",
        "http://example.net?q=/en/",
        "http://example.com/de/#x/y",
    ),
    *(
        "http://example.com:80/de/",
        "http://É.org/fr/\nz",
        "http://.org/fr/",
        "http://net.org/fr/?",
    ),
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng = random.Random(seed)
    edited_words = text.split()
    for i in range(n_edits):
        position = rng.randrange(len(edited_words))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited_words[position : position + n_removed] = [f"edit{seed}n{i}"] * n_added
    return " ".join(edited_words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs or plain texts, numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return spark.createDataFrame(
        _to_arrow_table(pairs, doc_id=pa.int64(), text=pa.string())
    )


def edge_case_documents() -> list[tuple]:
    """Return edge-case texts, a very long text, about a third duplicates, and null or repeated ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 30_000),
        *(random_text(n, 80) for n in range(2, 22)),
    ]
    texts += [random_text(2, 80)] * 25 + [
        apply_random_edits(random_text(3, 80), n, 1) for n in range(8)
    ]
    texts += [
        f"{random_text(30, 20)} {random_text(900, 14).replace(' ', '-')}, {random_text(31, 70)}"
    ]
    rows = [(7 * n - 50, text) for n, text in enumerate(texts)]
    rows += [
        (None, None),
        (None, random_text(2, 80)),
        (None, random_text(40, 60)),
        (2**62, random_text(41, 60)),
    ]
    rows += [rows[25], rows[25], (rows[26][0], random_text(42, 60))]
    return random.Random(0).sample(rows, len(rows))


def write_corpus(folder: Path, empty: bool = False) -> str:
    """Write the four corpus tables with edge-case rows (or none) and conflicting column names."""
    items = [(10, random_text(900, 14)), (9, random_text(900, 12)), (9, "Two!")]
    items += [(None, "c d"), (3, None), (4, "-")]
    labels = [(7 * n - 50, int(n >= len(EDGE_CASE_TEXTS))) for n in range(40)]
    labels += [(None, 1), (-50, None), (-43, 1), (-36, 7)]
    pages = [
        (n // 2 or None, url)
        for n, url in enumerate(EDGE_CASE_URLS + EDGE_CASE_URLS[-1:])
    ]
    tables = {
        "documents": _to_arrow_table(
            edge_case_documents(), doc_id=pa.int64(), text=pa.string()
        ),
        "benchmark": _to_arrow_table(items, item_id=pa.int64(), text=pa.string()),
        "labels": _to_arrow_table(labels, doc_id=pa.int64(), quality=pa.int32()),
        "pages": _to_arrow_table(pages, page_id=pa.int64(), url=pa.string()),
    }
    for name, table in tables.items():
        for column in [*CLASHING_COLUMNS, "host", "rule", "dotted.name"]:
            table = table.append_column(
                column, pa.array([None, "x"] * len(table))[: len(table)]
            )
        pq.write_table(table[:0] if empty else table, folder / f"{name}.parquet")
    return str(folder)


def _to_arrow_table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )

"""Fuzzy-match record names against place names, and persist the matches in the store."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from placelink.functions.edit_distances import all_distances
from placelink.functions.measures import JARO_WINKLER, LEVENSHTEIN, Measure
from placelink.functions.scores import DEFAULT_THRESHOLD
from placelink.functions.transliteration import core_key, name_key
from placelink.operators.similarity_join import Search, similarity_join
from placelink.operators.skew import join_endpoints
from placelink.plans.entries import place_names, record_names, union_all
from placelink.plans.imports import both_dumps, import_dumps
from placelink.schemas import NAME_COLUMNS, get_column_names
from placelink.sources.store import Snapshot, Store, open_working_store
from placelink.sources.tables import ParquetFolder, Tables
from placelink.workspace import run_concurrently, scratch_scope, stored

log = logging.getLogger(__name__)

THRESHOLD_DECIMALS = 5

Normalizer = Callable[[Column], Column]


@dataclass(frozen=True)
class MatchKind:
    """The input tables and the output table for one kind of name matching.

    For ``strict`` kinds, reports count a match only if its score exceeds the threshold.
    """

    name: str
    table: str
    record_table: str
    place_table: str
    strict: bool

    @property
    def inputs(self) -> tuple[str, str]:
        return self.record_table, self.place_table

    @property
    def row_ids(self) -> list[str]:
        """The match table's two foreign key columns, which reference the matched rows."""
        return [f"{table}_id" for table in self.inputs]


META = MatchKind("meta", "fuzzy_meta", "dnb_meta", "gaz_meta", strict=False)
NAMES = MatchKind("names", "fuzzy_name", "dnb_name", "gaz_name", strict=True)
KINDS = (META, NAMES)


def read_match_keys(
    tables: Tables, table: str, normalize: Normalizer = name_key
) -> DataFrame:
    """Read a name table as ``<table>_id`` and the normalized name ``key``."""
    key = normalize(col(NAME_COLUMNS[table]))
    return tables[table].select(col("id").alias(f"{table}_id"), key.alias("key"))


def read_all_match_keys(tables: Tables) -> DataFrame:
    """Return ``table_name``, ``id`` and ``name_key`` for every row of the four name tables."""
    names = union_all(
        tables[table].selectExpr(f"'{table}' AS table_name", "id", f"{column} AS name")
        for table, column in NAME_COLUMNS.items()
    )
    return names.select("table_name", "id", name_key("name").alias("name_key"))


def find_matches(
    tables: Tables,
    kind: MatchKind,
    threshold: float = DEFAULT_THRESHOLD,
    normalize: Normalizer = name_key,
    measure: Measure = JARO_WINKLER,
) -> DataFrame:
    """Return row ids, keys and ``score`` for every row pair scoring at least ``threshold``."""
    left, right = (read_match_keys(tables, table, normalize) for table in kind.inputs)
    return similarity_join(
        left, right, Search(round(threshold, THRESHOLD_DECIMALS), measure)
    )


def replace_matches(
    store: Store,
    kinds: Sequence[MatchKind] = KINDS,
    threshold: float = DEFAULT_THRESHOLD,
    normalize: Normalizer = name_key,
    measure: Measure = JARO_WINKLER,
) -> Snapshot:
    """Recompute and overwrite the match tables of the given kinds, leaving other kinds unchanged.

    The score is stored in ``jarow`` regardless of the similarity measure.
    """
    if not kinds:
        raise ValueError("name at least one kind of matching")
    snapshot = store.snapshot()
    method = _describe_method(threshold, normalize, measure)

    def build_match_table(kind: MatchKind) -> DataFrame:
        log.info("%s: reading the names of %s and %s", kind.table, *kind.inputs)
        matches = find_matches(snapshot, kind, threshold, normalize, measure)
        log.info("%s: scoring the pairs that may reach %s", kind.table, threshold)
        return _to_match_table_schema(matches, kind)

    with scratch_scope():
        jobs = [
            partial(_bases, snapshot, kinds, method),
            *(partial(build_match_table, k) for k in kinds),
        ]
        lineages, *match_dfs = run_concurrently(store.spark, jobs)
        new_snapshot = store.commit(
            snapshot, overwrite=dict(zip(lineages, match_dfs)), notes=lineages
        )
    log.info("stored %s in %s", " and ".join(lineages), store.root)
    return new_snapshot


def append_new_matches(
    store: Store,
    kind: MatchKind,
    normalize: Normalizer = name_key,
    measure: Measure = JARO_WINKLER,
) -> Snapshot:
    """Incrementally match the rows imported since the last run, using that run's threshold.

    The normalizer and measure must be the same as in that run. Old rows are not compared with each
    other again. Appended matches have an extra ``new_side`` column that says which of the two
    matched rows is new: ``dnb``, ``gaz`` or ``both``.
    """
    snapshot = store.snapshot()
    if kind.table not in snapshot:
        raise LookupError(
            f"{store.root} has no {kind.table} to extend; run a full matching"
        )
    prev_lineage = snapshot.notes[kind.table]
    lineage = _bases(
        snapshot,
        [kind],
        _describe_method(prev_lineage["threshold"], normalize, measure),
    )[kind.table]
    if lineage["functions"] != prev_lineage.get("functions"):
        raise ValueError(f"{kind.table} was made with another normalization or measure")
    if lineage["rewritten_at"] != prev_lineage["rewritten_at"]:
        raise LookupError(
            f"the rows behind {kind.table} were rewritten; run a full matching"
        )
    if lineage == prev_lineage:
        return snapshot

    def read_tagged_keys(table: str, this_side: str, other_side: str) -> DataFrame:
        """Add the ``new_side`` join key: new rows join all rows, old rows join only new ones."""
        is_new = col(f"{table}_id") > prev_lineage["last_ids"][table]
        join_tags = when(is_new, lit([this_side, "both"])).otherwise(lit([other_side]))
        return read_match_keys(snapshot, table, normalize).withColumn(
            "new_side", explode(join_tags)
        )

    log.info("%s: matching the rows after %s", kind.table, prev_lineage["last_ids"])
    with scratch_scope():
        left = read_tagged_keys(kind.record_table, "dnb", "gaz")
        right = read_tagged_keys(kind.place_table, "gaz", "dnb")
        matches = similarity_join(
            left, right, Search(lineage["threshold"], measure, ("new_side",))
        )
        last_id = snapshot.last_ids([kind.table])[kind.table]
        new_matches = _to_match_table_schema(matches, kind, last_id, "new_side")
        return store.commit(
            snapshot, append={kind.table: new_matches}, notes={kind.table: lineage}
        )


def match_with_checkpoints(
    store: Store,
    kind: MatchKind,
    threshold: float = DEFAULT_THRESHOLD,
    n_parts: int = 16,
    max_parts: int | None = None,
    normalize: Normalizer = name_key,
    measure: Measure = JARO_WINKLER,
) -> bool:
    """Match in parts, checkpointing after each one and resuming from the last checkpoint.

    Each part is a hash partition of the records' distinct keys. Checkpointed parts are reused only
    if the threshold, normalizer, measure, number of parts and keys are unchanged. Readers see the
    previous matches until the last part completes. ``max_parts`` limits how many parts this call
    processes. Returns whether all parts are complete.
    """
    snapshot, method = store.snapshot(), _describe_method(threshold, normalize, measure)
    checkpoint_key = f"{kind.table} in parts"
    checkpoint = snapshot.notes.get(checkpoint_key, {})
    with scratch_scope():
        left, right = stored(
            *(read_match_keys(snapshot, table, normalize) for table in kind.inputs)
        )
        run_config = method | {"n_parts": n_parts, "keys": _fingerprint(left, right)}
        saved_segments = (
            list(checkpoint["saved"]) if checkpoint.get("run") == run_config else []
        )
        for part in range(len(saved_segments), n_parts)[:max_parts]:
            with scratch_scope():
                left_part = left.filter(pmod(xxhash64("key"), n_parts) == part)
                matches = similarity_join(
                    left_part, right, Search(method["threshold"], measure)
                )
                match_rows = _to_match_table_schema(matches, kind).withColumn(
                    "id", col("id") * n_parts + part
                )
                saved_segments.append(
                    store.write_segments({kind.table: match_rows})[kind.table]
                )
            snapshot = store.publish(
                snapshot,
                {},
                {checkpoint_key: {"run": run_config, "saved": saved_segments}},
            )
            log.info(
                "%s: saved part %d of %d", kind.table, len(saved_segments), n_parts
            )
    if (
        len(saved_segments) == n_parts
        and snapshot.segments.get(kind.table) != saved_segments
    ):
        store.publish(
            snapshot, {kind.table: saved_segments}, _bases(snapshot, [kind], method)
        )
    return len(saved_segments) == n_parts


def backfill_edit_distances(store: Store, kind: MatchKind) -> Snapshot:
    """Backfill the edit distances of the stored matches, which matching itself leaves null."""
    snapshot = store.snapshot()
    pairs = read_stored_matches(snapshot, kind).select("id", *kind.row_ids, "jarow")
    key_dfs = (
        read_match_keys(snapshot, t).withColumnRenamed("key", f"{t}_key")
        for t in kind.inputs
    )
    matches = join_endpoints(pairs, *key_dfs)
    with_distances = matches.withColumns(
        all_distances(*(f"{table}_key" for table in kind.inputs))
    )
    return store.commit(
        snapshot,
        overwrite={kind.table: with_distances.select(*get_column_names(kind.table))},
    )


def read_stored_matches(tables: Tables, kind: MatchKind) -> DataFrame:
    """Read a match table. Raise if it was never computed, so it is not mistaken for empty."""
    if kind.table not in tables:
        raise LookupError(f"there is no {kind.table} yet; run the matching first")
    return tables[kind.table]


def find_all_name_matches(tables: Tables, threshold: float) -> DataFrame:
    """Return record-place pairs that match on any name, with their best score and match count."""
    key_dfs = [
        names.withColumn("key", name_key("name")).drop("name").distinct()
        for names in (record_names(tables), place_names(tables))
    ]
    pairs = similarity_join(*key_dfs, Search(threshold))
    return pairs.groupBy("dnb_id", "gaz_id").agg(
        F.max("score").alias("jarow"), count("*").alias("n_key_pairs")
    )


def build_matched_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *kinds: MatchKind,
    **match_options,
) -> Snapshot:
    """Open a working store from ``data_dir`` and run ``replace_matches`` with the given options."""
    return replace_matches(
        open_working_store(spark, output, data_dir), kinds, **match_options
    )


def _to_match_table_schema(
    matches: DataFrame, kind: MatchKind, last_id: int = 0, *extra_cols: str
) -> DataFrame:
    """Project matches onto the match table schema. Nothing references the ids, so gaps are fine."""
    exprs_by_column = {name: name for name in kind.row_ids}
    exprs_by_column |= {
        "id": f"monotonically_increasing_id() + {last_id + 1}",
        "jarow": "score",
    }
    columns = (
        f"{exprs_by_column.get(name, 'int(NULL)')} AS {name}"
        for name in get_column_names(kind.table)
    )
    return matches.selectExpr(*columns, *extra_cols)


def _describe_method(threshold: float, normalize: Normalizer, measure: Measure) -> dict:
    """Return the matching configuration in a form that can be saved in store notes and compared."""
    function_ids = [
        _function_identifier(normalize, "name"),
        _function_identifier(measure.score, "left", "right"),
    ]
    return {
        "threshold": round(threshold, THRESHOLD_DECIMALS),
        "functions": function_ids,
    }


def _function_identifier(function: Callable[..., Column], *input_cols: str) -> str:
    """Identify library functions by name, and custom ones by hashing their code and expression."""
    if getattr(function, "__module__", "").startswith("placelink.functions."):
        return function.__qualname__
    # Strip the numeric suffixes of lambda variables, which Spark regenerates for every expression.
    expression = re.sub(
        r"\b([xyz])_[0-9]+\b", r"\1", str(function(*map(col, input_cols)))
    )
    return hashlib.sha256(cloudpickle.dumps(function) + expression.encode()).hexdigest()


def _bases(
    tables: Snapshot, kinds: Sequence[MatchKind], method: dict
) -> dict[str, dict]:
    """Return each match table's lineage: the matching method and the state of its input tables."""
    last_ids = tables.last_ids([table for kind in kinds for table in kind.inputs])
    return {
        kind.table: method
        | {"last_ids": {table: last_ids[table] for table in kind.inputs}}
        | {"rewritten_at": [tables.rewritten_at.get(table, 0) for table in kind.inputs]}
        for kind in kinds
    }


def _fingerprint(*dfs: DataFrame) -> list[int]:
    hashes = union_all(
        df.selectExpr(f"xxhash64({i}, *) AS hash") for i, df in enumerate(dfs)
    )
    return list(hashes.agg(count("*"), bit_xor("hash")).first())


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match key of every stored name."""
    return read_all_match_keys(ParquetFolder(spark, data_dir))


def match_preferred_names(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Find and store every pair of a record row and a place row with similar preferred names."""
    snapshot = replace_matches(
        open_working_store(spark, output, data_dir), [META], threshold
    )
    return snapshot[META.table].select(*META.row_ids, "jarow")


def match_variant_names(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Find and store every similar pair of a variant name and a place's alternative name."""
    snapshot = replace_matches(
        open_working_store(spark, output, data_dir), [NAMES], threshold
    )
    return snapshot[NAMES.table].select(*NAMES.row_ids, "jarow")


def rematch_and_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match both kinds at 0.9, then again at 0.98, and return the final match table contents."""
    store = open_working_store(spark, output, data_dir)
    replace_matches(store, KINDS, 0.9)
    snapshot = replace_matches(store, KINDS, 0.98)
    return union_all(
        snapshot[kind.table]
        .select(lit(kind.name), *kind.row_ids, "jarow")
        .toDF("kind", "dnb_row_id", "gaz_row_id", "jarow")
        for kind in KINDS
    )


def resume_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match half of the variant names at 0.9, resume from the checkpoint and return all matches."""
    root = open_working_store(spark, output, data_dir).root
    match_with_checkpoints(Store(spark, root), NAMES, 0.9, n_parts=2, max_parts=1)
    match_with_checkpoints(Store(spark, root), NAMES, 0.9, n_parts=2)
    return Store(spark, root).snapshot()[NAMES.table].select(*NAMES.row_ids, "jarow")


def match_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import both dumps into a matched store, and return the new preferred-name matches."""
    store = open_working_store(spark, output, data_dir)
    base_snapshot = replace_matches(store, [META])
    import_dumps(store, both_dumps(ParquetFolder(spark, data_dir)))
    increment = append_new_matches(store, META).added_since(base_snapshot)
    return increment.with_fields(META.table, "new_side STRING").select(
        *META.row_ids, "jarow", "new_side"
    )


def measure_stored_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the preferred-name matches, and return them with all five edit distances backfilled."""
    store = open_working_store(spark, output, data_dir)
    replace_matches(store, [META])
    return backfill_edit_distances(store, META)[META.table].drop("id")


def match_custom_normalizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match preferred names that score at least 0.9, ignoring case and qualifiers."""
    matches = find_matches(
        ParquetFolder(spark, data_dir), META, 0.9, normalize=core_key
    )
    return matches.selectExpr(*META.row_ids, "score AS jarow")


def match_custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match preferred names whose normalized Levenshtein similarity is at least 0.8."""
    matches = find_matches(ParquetFolder(spark, data_dir), META, measure=LEVENSHTEIN)
    return matches.selectExpr(
        *META.row_ids, "levenshtein(left_key, right_key) AS leven", "score"
    )


def match_all_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records and places on any pair of names, preferred or not, scoring at least 0.9."""
    return find_all_name_matches(ParquetFolder(spark, data_dir), 0.9)

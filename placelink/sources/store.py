"""A versioned store of Parquet tables with atomic multi-table commits.

Spark writes every change as new Parquet folders (*segments*). A numbered JSON manifest then lists
the segments of each table. Files are immutable and the manifest is written last, so a job that
fails at any point leaves the store unchanged, and an append writes only the new rows.
Jobs checkpoint their progress in the manifest's ``notes``, so it is committed with the data.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import desc, expr, lit

from placelink.files import StoragePath
from placelink.operators.skew import first_per_group
from placelink.schemas import PLACE_TABLES, RECORD_TABLES, SCHEMAS, UPSERT_KEYS
from placelink.sources.tables import ParquetFolder, read_parquet, scan_last_ids
from placelink.workspace import run_concurrently, new_output_path, get_observed_metrics

# Streams add a segment per micro-batch, and compact the newest ones to stay within this limit.
MAX_SEGMENTS = 16

# Tables with this column are kept sorted by it, which enables data skipping on read.
BUCKET_COLUMN = "bucket"

# Match tables are by far the largest. Parquet's delta encoding compresses their ids very well.
_MATCH_TABLES = ("fuzzy_meta", "fuzzy_name", "arrival_matches")
_COMPACT_PARQUET_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}

Frames = Mapping[str, DataFrame]


class ConcurrentModificationError(RuntimeError):
    """Another job committed first. The failed job has changed nothing and can be retried."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a store at one version. It stays readable after later commits.

    ``rewritten_at`` maps each table to the version since which it has been append-only.
    """

    spark: SparkSession
    root: str
    version: int = 0
    segments: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    known_last_ids: Mapping[str, int] = field(default_factory=dict)
    rewritten_at: Mapping[str, int] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.segments

    def __getitem__(self, table: str) -> DataFrame:
        if table in UPSERT_KEYS and len(self.segments.get(table, [])) > 1:
            return _latest_per_upsert_key(
                table, self.with_fields(table, "version BIGINT")
            ).drop("version")
        return self.with_fields(table)

    def with_source(self, table: str) -> DataFrame:
        """Read an imported table with ``source_seq``, the dump position that each row came from."""
        return self.with_fields(table, "source_seq BIGINT")

    def added_since(self, earlier: Snapshot) -> Snapshot:
        """Return a snapshot of only the segments written after ``earlier``."""
        seen_paths = {path for paths in earlier.segments.values() for path in paths}
        added = {
            t: [p for p in paths if p not in seen_paths]
            for t, paths in self.segments.items()
        }
        return replace(self, segments=added, known_last_ids={})

    def last_ids(self, names: Iterable[str]) -> dict[str, int]:
        cached_ids = {name: self.known_last_ids.get(name) for name in names}
        return cached_ids | scan_last_ids(
            self, [name for name, last_id in cached_ids.items() if last_id is None]
        )

    def with_fields(self, table: str, *extra_fields: str) -> DataFrame:
        """Read a table with extra columns beyond its declared schema, null where not written."""
        schema = ", ".join([SCHEMAS[table], *extra_fields])
        return read_parquet(self.spark, self.paths_of(table), schema)

    def paths_of(self, table: str) -> list[str]:
        return [
            p if _is_external_segment(p) else f"{self.root}/{p}"
            for p in self.segments.get(table, [])
        ]


class Store:
    """A store in the folder ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot at ``version``, defaulting to the latest."""
        version = self._latest_version() if version is None else version
        if not version:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(self._manifest(version).read_text())
        return Snapshot(self.spark, self.root, version, **manifest)

    def adopt(self, folder: ParquetFolder) -> Snapshot:
        """Initialize the store from a folder's catalogue tables, without copying or modifying them."""
        paths = {table: folder.path_of(table) for table in PLACE_TABLES | RECORD_TABLES}
        segments = {table: [path] for table, path in paths.items() if path}
        return self.publish(Snapshot(self.spark, self.root), segments)

    def commit(
        self,
        base: Snapshot,
        *,
        append: Frames | None = None,
        overwrite: Frames | None = None,
        upsert: Frames | None = None,
        drop: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Atomically commit the given changes as the version after ``base``.

        Appended rows must have larger ids than the stored ones. ``upsert`` takes one row per key
        for the tables in ``UPSERT_KEYS``.
        """
        append, overwrite = dict(append or {}), dict(overwrite or {})
        for table, df in (upsert or {}).items():
            append[table] = df.withColumn(
                "version", lit(base.version + 1).cast("bigint")
            )
        to_write = append | overwrite
        observations = {
            table: Observation() for table, df in to_write.items() if "id" in df.columns
        }
        for table, observation in observations.items():
            to_write[table] = to_write[table].observe(
                observation, expr("max(id) AS id")
            )
        segments = {
            table: [*(base.segments.get(table, []) if table in append else []), path]
            for table, path in self.write_segments(to_write).items()
        }
        last_ids = {
            table: get_observed_metrics(obs).get("id")
            for table, obs in observations.items()
        }
        dropped = dict.fromkeys(drop)
        return self.publish(
            base, dropped | segments, notes, last_ids, [*dropped, *overwrite]
        )

    def merge_segments(self, base: Snapshot, tables: Iterable[str]) -> Snapshot:
        """Compact the given tables to at most ``MAX_SEGMENTS`` without changing their content.

        Merges the newest segments, plus each older one while it is at most twice their combined size.
        This limits write amplification to about one rewrite of a row per doubling of its table.
        """
        retained, compacted = {}, {}
        for table in (
            t for t in tables if len(base.segments.get(t, [])) > MAX_SEGMENTS
        ):
            segments, paths = base.segments[table], base.paths_of(table)
            sizes = [StoragePath(self.spark, path).size() for path in paths]
            start = MAX_SEGMENTS - 1
            n_external = sum(map(_is_external_segment, segments))
            while start > n_external and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            df = self.spark.read.parquet(*paths[start:], mergeSchema=True)
            df = _latest_per_upsert_key(table, df) if table in UPSERT_KEYS else df
            retained[table] = segments[:start]
            is_bucketed = BUCKET_COLUMN in df.columns
            compacted[table] = (
                df.orderBy(BUCKET_COLUMN) if is_bucketed else df.hint("rebalance")
            )
        if not compacted:
            return base
        new_paths = self.write_segments(compacted)
        segments = {
            table: [*retained[table], path] for table, path in new_paths.items()
        }
        return self.publish(base, segments, {}, base.known_last_ids)

    def write_segments(self, tables: Frames) -> dict[str, str]:
        """Write each DataFrame as a new segment of its table, invisible to readers until published."""
        paths = {table: f"{table}/{uuid.uuid4().hex}" for table in tables}

        def write_segment(table: str) -> None:
            options = _COMPACT_PARQUET_OPTIONS if table in _MATCH_TABLES else {}
            tables[table].write.options(**options).parquet(
                f"{self.root}/{paths[table]}"
            )

        run_concurrently(
            self.spark, [partial(write_segment, table) for table in tables]
        )
        return paths

    def publish(
        self,
        base: Snapshot,
        segments: Mapping[str, list[str] | None],
        notes: Mapping[str, Any] | None = None,
        last_ids: Mapping[str, int | None] | None = None,
        rewritten: Iterable[str] = (),
    ) -> Snapshot:
        """Write the next manifest by applying changes to ``base``; a ``None`` value removes an entry."""
        manifest = {
            "segments": _apply_changes(base.segments, segments),
            "notes": _apply_changes(base.notes, notes or {}),
            "known_last_ids": _apply_changes(
                base.known_last_ids, dict.fromkeys(segments) | (last_ids or {})
            ),
            "rewritten_at": {
                **base.rewritten_at,
                **dict.fromkeys(rewritten, base.version + 1),
            },
        }
        try:
            self._manifest(base.version + 1).publish_text(
                json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.root} is past version {base.version}"
            ) from error
        return Snapshot(self.spark, self.root, base.version + 1, **manifest)

    def _latest_version(self) -> int:
        """Binary search the consecutive versions, to avoid listing the many manifests of a stream."""

        def is_unused(version: int) -> bool:
            return not self._manifest(version).exists()

        upper_bound = next(filter(is_unused, (2**n for n in count())))
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def _manifest(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/manifests/{version:012d}.json")


def open_working_store(
    spark: SparkSession, output: str | None, data_dir: str | None = None
) -> Store:
    """Open the store at ``output``, or a new one in the shared folder.

    A store without any commits is initialized from the tables in ``data_dir``, if given.
    """
    store = Store(spark, output or new_output_path(spark, "store"))
    if data_dir and not store.snapshot().version:
        store.adopt(ParquetFolder(spark, data_dir))
    return store


def open_empty_store(spark: SparkSession, output: str | None) -> Store:
    """Open a working store and clear its tables and notes. Earlier versions stay readable."""
    store = open_working_store(spark, output)
    if version := store.snapshot().version:
        store.publish(Snapshot(spark, store.root, version), {})
    return store


def _is_external_segment(segment: str) -> bool:
    return ":" in segment


def _latest_per_upsert_key(table: str, df: DataFrame) -> DataFrame:
    return first_per_group(df, UPSERT_KEYS[table], [desc("version")])


def _apply_changes(
    entries: Mapping[str, Any], changes: Mapping[str, Any]
) -> dict[str, Any]:
    return {
        name: value
        for name, value in {**entries, **changes}.items()
        if value is not None
    }

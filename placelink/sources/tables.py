"""Access tables by name, from a plain folder of Parquet files or from a store."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from placelink.files import StoragePath
from placelink.schemas import DELIVERY_TABLES, SCHEMAS, get_column_names

# Spark assigns a scan task up to this many bytes, but never splits a Parquet row group.
_BYTES_PER_SCAN_TASK = 1 << 27

# Target on-disk bytes per task for delivery tables, which are parsed or scored row by row.
_DELIVERY_BYTES_PER_TASK = 1 << 18


class Tables(Protocol):
    """The read interface for jobs, e.g. ``tables["gaz_meta"]``. A missing table reads as empty."""

    spark: SparkSession

    def __contains__(self, table: str) -> bool: ...

    def __getitem__(self, table: str) -> DataFrame: ...

    def last_ids(self, names: Iterable[str]) -> dict[str, int]:
        """Return the maximum row id of each named table, or 0 if it is empty."""


class ParquetFolder:
    """A folder that holds each table as the file or folder ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        folder = StoragePath(spark, path)
        if not folder.exists():
            raise FileNotFoundError(path)
        self.spark = spark
        self._folder = folder

    def path_of(self, table: str) -> str | None:
        location = self._folder / f"{table}.parquet"
        return location.uri if location.exists() else None

    def __contains__(self, table: str) -> bool:
        return self.path_of(table) is not None

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(
            table, _DELIVERY_BYTES_PER_TASK if table in DELIVERY_TABLES else None
        )

    def read(self, table: str, bytes_per_task: int | None = None) -> DataFrame:
        """Read a table. Set ``bytes_per_task`` to repartition a small one for costly per-row work."""
        path = self.path_of(table)
        df = read_parquet(self.spark, [path] if path else [], SCHEMAS[table])
        num_partitions = self.tasks_for(table, bytes_per_task) if bytes_per_task else 1
        if 1 < num_partitions <= self.spark.sparkContext.defaultParallelism:
            return df.repartition(num_partitions, get_column_names(table)[0])
        return df

    def tasks_for(
        self, table: str, bytes_per_task: int = _DELIVERY_BYTES_PER_TASK
    ) -> int:
        """Return a size-based task count, capped at the default parallelism unless a scan needs more."""
        path = self.path_of(table)
        size_bytes = StoragePath(self.spark, path).size() if path else 0
        capped_tasks = min(
            size_bytes // bytes_per_task, self.spark.sparkContext.defaultParallelism
        )
        return max(1, capped_tasks, size_bytes // _BYTES_PER_SCAN_TASK)

    def last_ids(self, names: Iterable[str]) -> dict[str, int]:
        return scan_last_ids(self, names)


def read_parquet(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, returning an empty DataFrame if there are no paths."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) LIMIT 0"
    )


def scan_last_ids(tables: Tables, names: Iterable[str]) -> dict[str, int]:
    """Compute ``Tables.last_ids`` by scanning the id columns."""
    last_ids = dict.fromkeys(names, 0)
    id_dfs = [
        tables[name].selectExpr(f"'{name}' AS name", "id")
        for name in last_ids
        if name in tables
    ]
    if id_dfs:
        last_ids.update(
            reduce(DataFrame.union, id_dfs).groupBy("name").max("id").collect()
        )
    return last_ids


def register_views(tables: Tables) -> None:
    """Register every table as a temporary view of the same name."""
    for table in SCHEMAS:
        tables[table].createOrReplaceTempView(table)


def run_sql(tables: Tables, query: str) -> DataFrame:
    """Run a caller-supplied SQL query against the tables."""
    register_views(tables)
    return tables.spark.sql(query)

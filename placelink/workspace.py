"""Durable intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is held only in executor memory or on executor disks, so a lost executor costs a job no
more than the tasks it was running.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from threading import Thread
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from placelink.files import TempDirectory

OBSERVATION_SECONDS = 60

_REJECT_CORE_SETTINGS = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"

_current_scope: ContextVar[list[TempDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)
_folder_by_dataframe: WeakKeyDictionary[DataFrame, TempDirectory] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="placelink-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/placelink"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path for a job. The output outlives the session."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession) -> TempDirectory:
    """Create a temp directory, deleted with the enclosing ``scratch_scope`` or at process exit."""
    folder = TempDirectory(spark, f"{get_shared_root(spark)}/scratch")
    scope = _current_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage."""
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.mode("append").parquet(folder.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _folder_by_dataframe[materialized_df] = folder
    return materialized_df


def stored(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize the DataFrames concurrently, reusing any that are already materialized."""
    pending = [df for df in dfs if df not in _folder_by_dataframe]
    materialized = run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in pending]
    )
    return [df if df in _folder_by_dataframe else materialized.pop(0) for df in dfs]


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Do not read them again."""
    for df in dfs:
        if folder := _folder_by_dataframe.pop(df, None):
            folder.remove()


def materialize_with(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *agg_exprs))
    return (
        materialized_df,
        get_observed_metrics(observation)
        or materialized_df.agg(*agg_exprs).first().asDict(),
    )


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics of a completed action, or an empty dict on timeout.

    Metrics are delivered by a listener event, which a busy application may drop, so waiting
    without a timeout could hang.
    """
    metrics: dict[str, Any] = {}
    thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    thread.start()
    thread.join(OBSERVATION_SECONDS)
    return dict(metrics)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block on exit.

    To keep its result, a job must either write it out or pass it to the yielded function, which
    materializes it in the outer scope.
    """
    outer_context, folders = copy_context(), []
    token = _current_scope.set(folders)
    try:
        yield lambda result: outer_context.run(materialize, result)
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.remove()


def clone_session(spark: SparkSession, overrides: Mapping[str, Any]) -> SparkSession:
    """Return a copy of the session with config overrides, leaving the original unchanged."""
    session = spark.newSession()
    # A builder that reuses a running session adds its core configs to that session, and Spark
    # would otherwise refuse to copy them. ``spark.checkpoint.dir`` may be one of them.
    session.conf.set(_REJECT_CORE_SETTINGS, False)
    for name, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        if name != _REJECT_CORE_SETTINGS:
            session.conf.set(name, value)
    return session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]

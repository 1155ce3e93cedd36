from pathlib import Path
from threading import Event
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from placelink import workspace
from placelink.schemas import SCHEMAS, get_column_names
from placelink.sources import store as store_module
from placelink.sources.store import ConcurrentModificationError, Store
from placelink.sources.tables import ParquetFolder, run_sql
from tests.helpers import rows


def make_citations_df(spark, *ids):
    return spark.createDataFrame([(n, n, "x") for n in ids], SCHEMAS["gaz_ident_gnd"])


def ids(snapshot):
    return sorted(n for (n,) in rows(snapshot["gaz_ident_gnd"], "id"))


def test_all_snapshot_versions_remain_readable(spark, tmp_path):
    store = Store(spark, tmp_path)
    first = store.commit(
        store.snapshot(), append={"gaz_ident_gnd": make_citations_df(spark, 1, 2)}
    )
    second = store.commit(
        first, append={"gaz_ident_gnd": make_citations_df(spark, 7)}, notes={"job": 1}
    )
    third = store.commit(second, append={"gaz_ident_gnd": make_citations_df(spark)})
    store.commit(third, overwrite={"gaz_ident_gnd": make_citations_df(spark, 4)})

    snapshots = [
        Store(spark, tmp_path).snapshot(version) for version in (0, 1, 2, 3, None)
    ]
    assert list(map(ids, snapshots)) == [[], [1, 2], [1, 2, 7], [1, 2, 7], [4]]
    assert [s.last_ids(["gaz_ident_gnd"])["gaz_ident_gnd"] for s in snapshots] == [
        0,
        2,
        7,
        7,
        4,
    ]
    assert ids(third.added_since(first)) == [7]
    assert snapshots[-1].notes == {"job": 1}


def test_compaction_merges_only_small_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SEGMENTS", 3)
    store = Store(spark, tmp_path)
    large_df = spark.range(-20_000, 0).selectExpr(
        "id", "id AS gaz_id", "md5(string(id)) AS gnd_id"
    )
    current = first = store.commit(store.snapshot(), append={"gaz_ident_gnd": large_df})
    for n in range(6):
        batch_df = make_citations_df(spark, n).withColumn("source_seq", col("id"))
        current = store.commit(current, append={"gaz_ident_gnd": batch_df})
        current = store.merge_segments(current, ["gaz_ident_gnd"])
        assert len(current.segments["gaz_ident_gnd"]) <= 3
    assert current.segments["gaz_ident_gnd"][0] == first.segments["gaz_ident_gnd"][0]
    appended_df = current.added_since(first).with_source("gaz_ident_gnd")
    assert sorted(rows(appended_df, "id", "source_seq")) == [(n, n) for n in range(6)]
    assert current == store.snapshot() and not current.rewritten_at


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    before = store.commit(
        store.snapshot(), append={"gaz_ident_gnd": make_citations_df(spark, 1)}
    )
    failing_df = spark.range(1).select(
        raise_error("out of disk").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="out of disk"):
        store.commit(
            before,
            overwrite={
                "gaz_ident_gnd": make_citations_df(spark, 2),
                "gaz_meta": failing_df,
            },
        )
    assert store.snapshot() == before
    assert ids(store.snapshot()) == [1]


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path)
    base_snapshot = store.snapshot()
    store.commit(base_snapshot, append={"gaz_ident_gnd": make_citations_df(spark, 1)})
    with pytest.raises(ConcurrentModificationError):
        store.commit(
            base_snapshot, append={"gaz_ident_gnd": make_citations_df(spark, 2)}
        )
    assert ids(store.snapshot()) == [1]


def test_missing_tables_are_empty_with_expected_schema(spark, tmp_path):
    for tables in (
        Store(spark, tmp_path).snapshot(),
        ParquetFolder(spark, str(tmp_path)),
    ):
        matches_df = run_sql(tables, "SELECT * FROM fuzzy_meta")
        assert matches_df.columns == get_column_names("fuzzy_meta")
        assert dict(matches_df.dtypes)["jarow"] == "double"
        assert not rows(matches_df)
    with pytest.raises(FileNotFoundError):
        ParquetFolder(spark, str(tmp_path / "absent"))


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        (inner_df,) = workspace.run_concurrently(
            spark, [lambda: workspace.materialize(outer_df)]
        )
        assert inner_df.count() == 3
    shared_root = urlparse(workspace.get_shared_root(spark)).path
    assert all(
        path.exists() and path.is_relative_to(shared_root)
        for path in get_input_paths(outer_df)
    )
    assert not any(path.exists() for path in get_input_paths(inner_df))


def test_retained_result_outlives_scope_until_released(spark):
    with workspace.scratch_scope() as retain:
        result_df = retain(workspace.materialize(spark.range(3)))
    paths = [Path(urlparse(uri).path) for uri in result_df.inputFiles()]
    assert result_df.count() == 3
    workspace.release_materialized(result_df, spark.range(1))
    assert paths and not any(path.exists() for path in paths)


def test_observation_timeout_falls_back_to_reading_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "OBSERVATION_SECONDS", 0.01)
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    assert workspace.materialize_with(spark.range(3), last=F.max("id"))[1] == {
        "last": 2
    }
    store = Store(spark, tmp_path)
    snapshot = store.commit(
        store.snapshot(), append={"gaz_ident_gnd": make_citations_df(spark, 1, 9)}
    )
    assert snapshot.last_ids(["gaz_ident_gnd"]) == {"gaz_ident_gnd": 9}


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))

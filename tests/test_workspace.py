from pyspark.sql import SparkSession

from placelink.workspace import clone_session, get_shared_root


def test_cloned_session_inherits_core_config_set_after_startup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkSession, "_instantiatedSession", spark.newSession())
    builder_conf = {"spark.driver.memory": "3g", "spark.checkpoint.dir": str(tmp_path)}
    caller_session = SparkSession.builder.config(map=builder_conf).getOrCreate()
    original_conf = caller_session.conf.getAll

    cloned_session = clone_session(caller_session, {"spark.sql.shuffle.partitions": 7})
    assert get_shared_root(cloned_session) == f"{tmp_path}/placelink"
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "7"
    assert caller_session.conf.getAll == original_conf
    assert get_shared_root(spark) != get_shared_root(caller_session)

"""Tests for shared directory resolution and concurrent job execution."""

from types import SimpleNamespace

import pytest

from usagerank.runtime import LOCAL_DIR_ENV_VAR, map_concurrently, get_shared_dir


def make_fake_session(master, configured_dir):
    """Return a stub Spark session and a list that records its ``setCheckpointDir`` calls."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: recorded_dirs[0] if recorded_dirs else None,
        setCheckpointDir=recorded_dirs.append,
    )
    conf = {
        "spark.checkpoint.dir": configured_dir,
        "spark.sql.warehouse.dir": "file:/warehouse/",
    }
    return SimpleNamespace(sparkContext=context, conf=conf), recorded_dirs


def test_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared")
    assert [get_shared_dir(session)] == recorded_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_dir(monkeypatch):
    monkeypatch.setenv(LOCAL_DIR_ENV_VAR, "/scratch")
    with pytest.raises(RuntimeError, match="shared storage"):
        get_shared_dir(make_fake_session("yarn", None)[0])


@pytest.mark.parametrize(
    ("variable", "expected"),
    [("/scratch", "/scratch"), ("", "file:/warehouse/usagerank")],
)
def test_local_session_uses_env_var_or_warehouse_dir(monkeypatch, variable, expected):
    monkeypatch.setenv(LOCAL_DIR_ENV_VAR, variable)
    session, recorded_dirs = make_fake_session("local[2]", None)
    assert (
        [get_shared_dir(session)]
        == [get_shared_dir(session)]
        == recorded_dirs
        == [expected]
    )


def test_local_cluster_requires_shared_dir():
    session, _ = make_fake_session("local-cluster[3,2,1024]", None)
    with pytest.raises(RuntimeError, match="shared storage"):
        get_shared_dir(session)


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        results = map_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("owner")), range(12)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(n, "nightly") for n in range(12)]

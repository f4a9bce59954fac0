"""Driver memory usage stays bounded regardless of how long training runs."""

import math
from contextlib import closing
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import RDD, cloudpickle

from tests.support import simulate_executor_loss, session_settings
from usagerank import runtime
from usagerank.learning import passes
from usagerank.learning.base import NO_FOLD
from usagerank.learning.binning import fit_binnings
from usagerank.learning.boosting import Boosting
from usagerank.learning.forest import RandomForest
from usagerank.learning.trees import Trees
from usagerank.operators.metrics import roc_auc

USERS = 200


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, USERS, 1, 2).selectExpr(
        "string(id) AS uid",
        "array(double(id)) AS features",
        "int(id % 70 < 30) AS label",
    )


def open_model_passes(df, model):
    binnings = fit_binnings(df, 4, [NO_FOLD])
    return closing(passes.open_passes(df, binnings, [model], samples_users=True))


def test_checkpoint_releases_trees_without_breaking_recovery(spark, rows, monkeypatch):
    monkeypatch.setattr(passes, "PASSES_PER_UPDATE", 1)
    monkeypatch.setattr(passes, "UPDATES_PER_CHECKPOINT", 2)
    model = passes.ModelState(0, [])
    retained_counts = []
    request = passes.AggregationRequest(lambda _, sums: [sums.sum()], [float], 1)
    with open_model_passes(rows, model) as shard_passes:
        for num_trees in range(1, 6):
            model.trees.append(Trees(1, 0, *np.zeros((3, 1), int), np.ones(1)))
            assert shard_passes.total({0: request}) == {0: [USERS * num_trees]}
            retained_counts.append(len(shard_passes.applied))
        simulate_executor_loss(spark)
        assert shard_passes.total({0: request}) == {0: [USERS * 5]}
    assert retained_counts == [1, 1, 2, 1, 2]


def test_zero_entries_in_partial_sums_are_not_collected(rows, monkeypatch):
    pattern = np.zeros((3, 10_000))
    original_collect = RDD.collect
    collected_bytes = []
    pattern[:, 7], pattern[1, 9_999] = (1, -0.5, 0.25), 2

    def spy_collect(rdd):
        result = original_collect(rdd)
        collected_bytes.append(len(cloudpickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", spy_collect)
    request = passes.AggregationRequest(
        lambda _, sums: [len(sums) * pattern], [np.asarray], pattern.size
    )
    with open_model_passes(rows, passes.ModelState(0, [])) as shard_passes:
        (total,) = shard_passes.total({0: request})[0]
    assert np.array_equal(total, USERS * pattern)
    assert max(collected_bytes) < pattern.nbytes / 10


def test_grouped_auc_does_not_broadcast_scores(spark, capsys):
    scores_df = spark.range(0, 4000, 1, 2).selectExpr(
        "int(id % 4) AS point", "double(id) AS score", "int(id >= 1000) AS label"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        auc_df = roc_auc(scores_df, ["point"])
        assert sorted(auc_df.collect()) == [
            (point, 750, 250, 1.0) for point in range(4)
        ]
        auc_df.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "learner",
    [RandomForest(trees=1, max_depth=1), Boosting(trees=1)],
    ids=["forest", "boosting"],
)
def test_fit_triggers_full_gc_on_driver(spark, rows, monkeypatch, learner):
    java = spark._jvm.java
    soft_ref = java.lang.ref.SoftReference(stale_object := java.lang.Object())
    weak_ref = java.lang.ref.WeakReference(stale_object)
    spark.sparkContext._gateway.detach(stale_object)
    # A full GC promotes the object to the old generation, where minor GCs cannot reclaim it.
    java.lang.System.gc()
    soft_ref.clear()
    monkeypatch.setattr(runtime, "_next_sweep", -math.inf, raising=False)
    learner.fit(rows)
    assert weak_ref.get() is None


@pytest.mark.parametrize(
    ("took", "expected"), [(0.1, [0, 30, 60, 90, 120]), (1.9, [0, 100])]
)
def test_driver_gc_is_throttled_to_limit_overhead(monkeypatch, took, expected):
    clock = SimpleNamespace(now=0)
    context = Mock()
    gc_start_times = []

    def fake_gc():
        gc_start_times.append(clock.now)
        clock.now += took

    context._jvm.System.gc = fake_gc
    monkeypatch.setattr(runtime, "time", SimpleNamespace(monotonic=lambda: clock.now))
    monkeypatch.setattr(runtime, "_next_sweep", -math.inf)
    for second in range(0, 130, 10):
        clock.now = second
        runtime.maybe_run_driver_gc(context)
    assert gc_start_times == expected

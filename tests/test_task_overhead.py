"""Tests for per-task overhead, which must stay low because tree learners run thousands of tasks."""

import gc

import numpy as np
import pytest
from pyspark import TaskContext

from tests.test_columns import make_random_shard, make_tree_builder
from usagerank import runtime
from usagerank.learning import columns, forest, passes
from usagerank.learning.binning import Binning


@pytest.mark.parametrize("learner", ["forest", "boosting"])
@pytest.mark.parametrize(
    ("context", "expected"), [(object(), 1), (None, 0)], ids=["task", "main"]
)
def test_gc_freeze_runs_once_and_only_on_workers(
    monkeypatch, learner, context, expected
):
    (shard, binning), freeze_calls = make_random_shard(100, [4, 4]), []
    monkeypatch.setattr(TaskContext, "get", lambda: context)
    monkeypatch.setattr(gc, "freeze", lambda: freeze_calls.append(True))
    runtime.prepare_for_short_tasks.cache_clear()
    for _ in range(2):
        if learner == "forest":
            list(
                forest._build_histograms(
                    ([make_tree_builder(binning, 1, 2)], (0, shard))
                )
            )
        else:
            list(
                passes._process_requests(
                    {}, [passes.ModelState(0, [])], (shard, np.zeros((1, 100)))
                )
            )
    assert len(freeze_calls) == expected


@pytest.mark.parametrize(("users", "expected"), [(120_000, 3), (12_000_000, 10)])
def test_wave_size_depends_on_histogram_cells_for_row_count(
    spark, monkeypatch, users, expected
):
    shards_rdd = spark.sparkContext.parallelize([], 2)
    wave_sizes = []

    def fake_grow_wave(_, make_builders, batches, growing):
        wave_sizes.append(
            sum(
                builder.trees.size
                for batch in batches
                for builder in make_builders(batch)
            )
        )
        return shards_rdd

    monkeypatch.setattr(forest, "_grow_wave", fake_grow_wave)
    learner = forest.RandomForest(trees=590, max_depth=14, min_leaf_rows=10)
    learner._grow(spark, shards_rdd, Binning([np.arange(31)] * 80), users, 2, [])
    assert len(wave_sizes) == expected and sum(wave_sizes) == learner.trees


def test_small_shard_computes_each_split_mask_once(monkeypatch):
    (shard, _), computed_splits = make_random_shard(5000, [32] * 80), []
    monkeypatch.setattr(
        columns, "_above", lambda _, *split: computed_splits.append(split)
    )
    bin_columns = columns.BinColumns(shard.bins)
    splits = list(np.ndindex(80, 31))
    for split in 2 * splits:
        bin_columns._above(*split)
    assert computed_splits == splits

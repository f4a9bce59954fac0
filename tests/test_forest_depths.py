"""Test that forests differing only in maximum depth share their upper levels."""

from dataclasses import replace

import numpy as np
import pytest

from tests.test_columns import make_random_shard, make_tree_builder
from usagerank.learning import forest, trees
from usagerank.learning.base import fit_all
from usagerank.learning.tree_files import iter_tree_groups
from usagerank.runtime import materialize


@pytest.mark.parametrize("most_cells", [trees.MAX_HISTOGRAM_CELLS, 400])
def test_truncated_trees_match_trees_trained_to_same_depth(monkeypatch, most_cells):
    monkeypatch.setattr(trees, "MAX_HISTOGRAM_CELLS", most_cells)
    shard, binning = make_random_shard(600, [32, 8, 2, 16, 5])
    builders = {
        depth: make_tree_builder(binning, 3, depth) for depth in (1, 2, 4, 5, 30)
    }
    for builder in builders.values():
        while not builder.finished:
            builder.split_by(*builder.histograms(shard))
    for depth, builder in builders.items():
        truncated_trees, gains = builders[30].down_to(depth)
        assert all(map(np.array_equal, truncated_trees, builder.trees))
        assert gains == pytest.approx(builder.gains, rel=1e-12)


def test_shallow_forest_reuses_passes_of_deeper_forest(spark, monkeypatch):
    df = materialize(
        spark.range(0, 400, 1, 2).selectExpr(
            "string(id) AS uid",
            "int(id % 2) AS fold",
            "transform(sequence(1, 4), i -> hash(id, i) / 1e9) AS features",
            "int(features[0] + features[1] > hash(id) / 1e9) AS label",
        )
    )
    shallow_learner = forest.RandomForest(trees=4, max_depth=2)
    (standalone_model,), original_grow, grow_calls = (
        shallow_learner.fit(df, [0]).models,
        forest._grow_one_level,
        [],
    )

    def spy_grow(*args):
        grow_calls.append(args)
        return original_grow(*args)

    monkeypatch.setattr(forest, "_grow_one_level", spy_grow)
    monkeypatch.setattr(forest, "MAX_COLLECTED_NODES", 0)
    fitted_forests = fit_all(
        [shallow_learner, replace(shallow_learner, max_depth=3)], df, [0]
    )
    (shallow_trees,), (deep_trees,) = (
        iter_tree_groups(fitted.models[0].groups) for fitted in fitted_forests
    )
    assert len(grow_calls) == deep_trees.depth == 3
    assert all(map(np.array_equal, shallow_trees, standalone_model.groups[0]))
    assert fitted_forests[0].models[0].gains == pytest.approx(
        standalone_model.gains, rel=1e-12
    )

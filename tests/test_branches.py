"""Test the histograms a task uses to grow a branch of a boosted tree."""

import numpy as np
import pytest

from tests.brute_force import reference_tree_predictions
from tests.test_columns import make_random_shard
from usagerank.learning import boosting, trees
from usagerank.learning.shards import generate_salts


@pytest.mark.parametrize("most_cells", [trees.MAX_HISTOGRAM_CELLS, 100])
def test_branch_routes_rows_during_aggregation_and_matches_brute_force(
    monkeypatch, most_cells
):
    shard, binning = make_random_shard(3000, [12, 2, 7, 1])
    p = np.random.default_rng(1).uniform(0.2, 0.6, 3000)
    gradient, hessian = p - shard.label, p * (1 - p)
    builder = trees.TreeBuilder(
        generate_salts(0, 1), trees.SplitRule(5, 150), binning, np.arange(4), 4
    )
    with monkeypatch.context() as patcher:
        patcher.setattr(trees, "MAX_HISTOGRAM_CELLS", most_cells)
        patcher.delattr(trees.Trees, "descend")
        chunks = [(shard.bins, np.stack([np.ones(3000), gradient, hessian]))]
        branch, _, _ = boosting._grow_branch(builder, chunks)
    expected = reference_tree_predictions(
        shard.bins,
        np.ones(3000, bool),
        5,
        strength=lambda mask: gradient[mask].sum() ** 2 / (hessian[mask].sum() or 1),
        allowed=lambda *child_masks: min(mask.sum() for mask in child_masks) >= 150,
        leaf=lambda mask: -gradient[mask].sum() / hessian[mask].sum(),
    )
    assert branch.total(shard.bins) == pytest.approx(expected, rel=1e-9)

"""Test that bitmask scoring of large batches gives the same sums as small-batch scoring."""

import numpy as np

from tests.test_columns import make_random_shard, make_tree_builder, find_leaf_nodes
from usagerank.learning import trees
from usagerank.learning.columns import BinColumns


def test_large_batch_traverses_only_lower_levels_row_by_row(monkeypatch):
    shard, binning = make_random_shard(20_003, [32, 8, 2, 16, 5])
    builder = make_tree_builder(binning, 3, 9)
    while not builder.finished:
        builder.split_by(*builder.histograms(shard))
    model = builder.trees.compact(np.float32)
    original_descend = trees.Trees.descend
    traversal_depths = []

    def spy_descend(self, *args):
        traversal_depths.append(self.depth)
        return original_descend(self, *args)

    monkeypatch.setattr(trees.Trees, "descend", spy_descend)
    expected = sum(
        model.value[find_leaf_nodes(model, root, shard.bins)].astype(float)
        for root in range(3)
    )
    assert np.array_equal(BinColumns(shard.bins).total(model), expected)
    assert traversal_depths == [4, 4, 4]
    assert np.array_equal(BinColumns(shard.bins[:50]).total(model), expected[:50])

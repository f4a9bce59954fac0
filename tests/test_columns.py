"""Test columnar routing and aggregation against row-by-row tree traversal."""

import numpy as np
import pytest

from usagerank.learning import columns, forest, trees
from usagerank.learning.binning import Binning
from usagerank.learning.shards import Shard, generate_salts


def make_random_shard(
    num_rows: int, bins_per_feature: list[int]
) -> tuple[Shard, Binning]:
    rng = np.random.default_rng(0)
    binning = Binning([np.arange(num_bins - 1) for num_bins in bins_per_feature])
    bins = rng.integers(0, bins_per_feature, (num_rows, len(bins_per_feature))).astype(
        binning.bin_type
    )
    label = (rng.random(num_rows) < (bins / bins_per_feature).mean(axis=1)).astype(
        np.int8
    )
    return (
        Shard(bins, label, None, rng.integers(2**64, size=num_rows, dtype=np.uint64)),
        binning,
    )


def make_tree_builder(
    binning: Binning, num_trees: int, max_depth: int
) -> forest._BaggedTreeBuilder:
    builder_args = (
        trees.SplitRule(max_depth, 20),
        binning,
        np.arange(len(binning.cuts)),
        4,
    )
    return forest._BaggedTreeBuilder(0, generate_salts(0, num_trees), *builder_args)


def find_leaf_nodes(tree_group: trees.Trees, root: int, bins: np.ndarray) -> np.ndarray:
    row_indices = np.arange(len(bins))
    nodes = np.full(len(bins), root)
    for _ in range(tree_group.depth):
        nodes = tree_group.left[nodes] + (
            bins[row_indices, tree_group.feature[nodes]] > tree_group.last_bin[nodes]
        )
    return nodes


@pytest.mark.parametrize(
    "widths", [[32, 1, 2, 16, 16, 5, 32], [256, 1, 2, 3], [300, 7, 2, 40, 1]]
)
@pytest.mark.parametrize("rows", [700, 30_001])
def test_histogram_matches_brute_force_at_each_level(rows, widths):
    shard, binning = make_random_shard(rows, widths)
    builder = make_tree_builder(binning, 2, 8)
    while not builder.finished:
        frontier = builder.frontier()
        expected = np.zeros((3, frontier.tried, len(frontier.nodes), frontier.width))
        for root, sample_counts in enumerate(
            forest.bootstrap_counts(shard, builder.salts)
        ):
            leaf_nodes = find_leaf_nodes(builder.trees, root, shard.bins)
            for slot, (node, features) in enumerate(
                zip(frontier.nodes, frontier.candidates())
            ):
                row_indices = np.flatnonzero((leaf_nodes == node) & (sample_counts > 0))
                for stat_histogram, weights in zip(
                    expected,
                    (
                        1,
                        (sample_counts * shard.label)[row_indices],
                        sample_counts[row_indices],
                    ),
                ):
                    for candidate, feature in enumerate(features):
                        np.add.at(
                            stat_histogram[candidate, slot],
                            shard.bins[row_indices, feature],
                            weights,
                        )
        (histogram,) = builder.histograms(shard)
        nonempty_cells = np.flatnonzero(np.unpackbits(histogram[0]))
        assert np.array_equal(nonempty_cells, np.flatnonzero(expected[0]))
        assert np.array_equal(histogram[1], expected.reshape(3, -1)[:, nonempty_cells])
        builder.split_by(histogram)


def test_upper_levels_grow_without_row_by_row_traversal(monkeypatch):
    shard, binning = make_random_shard(40_000, [32, 8, 2, 16, 5])
    builder = make_tree_builder(binning, 1, 3)
    bin_columns = columns.BinColumns(shard.bins)
    monkeypatch.delattr(trees.Trees, "stepper")
    while not builder.finished:
        builder.split_by(*builder.histograms(shard, bin_columns))
    assert builder.trees.depth == 3

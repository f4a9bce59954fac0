"""Columnar layout of a block's bins, optimized for the few large nodes in upper tree levels."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np

from usagerank.learning.trees import Frontier, Trees, pick, chunk_slices

# Rows are routed with one bitmask per node while a level has at least this many rows per node.
MIN_MASK_ROWS = 1024

# A row's path through these levels must fit in one byte.
MAX_MASK_LEVELS = 8

# Trees in a forest repeat their upper splits, so masks are held in an LRU cache with these limits.
MAX_CACHED_MASKS = 4096
MAX_MASK_CACHE_BYTES = 32 << 20

# Per-node aggregation scans each node's columns in full, so it only pays off for a few large nodes.
MAX_COLUMN_NODES = 8
MIN_NODE_ROWS = 4096

# Features share a joint histogram of at most this many cells, so one update per row covers them all.
MAX_JOINT_CELLS = 4096

_TRANSPOSED_ROWS = 2048
_SUMMED_ROWS = 16_384


class BinColumns:
    """Column-major copy of a block's bins, built once and reused across trees."""

    def __init__(self, bins: np.ndarray):
        self.bins = bins
        self.columns = np.empty(bins.shape[::-1], bins.dtype)
        for chunk in chunk_slices(len(bins), _TRANSPOSED_ROWS):
            self.columns[:, chunk] = bins[chunk].T
        self.widths = [
            max_bin + 1 for max_bin in self.columns.max(axis=1, initial=0).tolist()
        ]
        self.levels = min(MAX_MASK_LEVELS, (len(bins) // MIN_MASK_ROWS).bit_length())
        cache_size = min(MAX_CACHED_MASKS, MAX_MASK_CACHE_BYTES // (len(bins) // 8 + 1))
        self._above = lru_cache(cache_size)(partial(_above, self.columns))

    def enter(
        self, trees: Trees, root: int, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Route ``rows`` (default: all) through the upper ``levels`` and return each row's node."""
        paths = np.zeros(len(self.bins), np.uint8)
        mask_bytes = -(-len(self.bins) // 8)
        levels = min(self.levels, trees.depth)
        level_masks = np.zeros((levels, mask_bytes), np.uint8)
        node_by_path = np.zeros(2**levels, np.min_scalar_type(len(trees.left)))
        stack = [(root, 0, 0, np.full(mask_bytes, 255, np.uint8))]
        while stack:
            node, level, path, mask = stack.pop()
            left = trees.left.item(node)
            if level == levels or left == node:
                node_by_path[path << (levels - level)] = node
                continue
            right_mask = mask & self._above(
                trees.feature.item(node), trees.last_bin.item(node)
            )
            level_masks[level] |= right_mask
            mask ^= right_mask
            stack.append((left, level + 1, 2 * path, mask))
            stack.append((left + 1, level + 1, 2 * path + 1, right_mask))
        for level_mask in level_masks:
            paths += paths
            paths += np.unpackbits(level_mask, count=len(paths))
        return pick(node_by_path, paths if rows is None else pick(paths, rows))

    def lower(self, trees: Trees) -> Trees:
        """Return the trees with ``depth`` reduced to the levels remaining after :meth:`enter`."""
        return trees._replace(depth=max(0, trees.depth - self.levels))

    def total(self, trees: Trees) -> np.ndarray:
        """Return each row's sum of leaf values across the trees."""
        if len(self.bins) < MIN_NODE_ROWS:
            return trees.total(self.bins)
        rows = np.arange(len(self.bins))
        result = np.zeros(len(self.bins))
        subtrees = self.lower(trees)
        node_values = trees.value.astype(float)
        for root in range(trees.size):
            result += pick(
                node_values, subtrees.descend(self.bins, rows, self.enter(trees, root))
            )
        return result

    def sum_from(
        self,
        frontier: Frontier,
        rows: np.ndarray,
        start_nodes: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Build the frontier's weighted histogram for rows already routed to ``start_nodes``."""
        remaining_depth = self.lower(frontier.trees).depth
        slots = frontier.slots()
        num_nodes = len(frontier.nodes)
        if remaining_depth or num_nodes > min(
            MAX_COLUMN_NODES, len(rows) // MIN_NODE_ROWS
        ):
            nodes, candidate_bins = frontier.read(
                self.bins, rows, start_nodes, remaining_depth
            )
            return frontier.tally(pick(slots, nodes), candidate_bins, [weights])[0]
        histogram = np.zeros((frontier.tried, num_nodes, frontier.width), weights.dtype)
        slots = pick(slots.astype(np.int8), start_nodes)
        for node, features in enumerate(frontier.candidates()):
            indices = np.flatnonzero(slots == node)
            self._sum_node(features, rows, indices, weights, histogram[:, node])
        return histogram.ravel()

    def _sum_node(
        self,
        features: np.ndarray,
        rows: np.ndarray,
        indices: np.ndarray,
        weights: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Aggregate the rows and weights at ``indices`` into ``out`` by candidate and bin."""
        widths = [self.widths[f] for f in features]
        columns = [self.columns[f] for f in features]
        joint_histograms = [
            (group, np.zeros(math.prod(widths[i] for i in group), weights.dtype))
            for group in _group_by_joint_size(
                widths, min(MAX_JOINT_CELLS, len(indices))
            )
        ]
        for chunk in chunk_slices(len(indices), _SUMMED_ROWS):
            chunk_rows = pick(rows, indices[chunk])
            chunk_weights = pick(weights, indices[chunk])
            for (first, *others), histogram in joint_histograms:
                cells = pick(columns[first], chunk_rows).astype(
                    np.min_scalar_type(len(histogram))
                )
                for other in others:
                    cells *= widths[other]
                    cells += pick(columns[other], chunk_rows)
                np.add.at(histogram, cells.astype(np.intp), chunk_weights)
        for group, histogram in joint_histograms:
            for candidate in group:
                by_bin = histogram.reshape(widths[candidate], -1)
                out[candidate, : len(by_bin)], histogram = by_bin.sum(
                    axis=1
                ), by_bin.sum(axis=0)


def _group_by_joint_size(widths: list[int], max_cells: int) -> Iterator[list[int]]:
    """Yield groups of indices whose widths multiply to at most ``max_cells``.

    A width that exceeds the limit gets its own group.
    """
    remaining = sorted(range(len(widths)), key=widths.__getitem__, reverse=True)
    while remaining:
        group, num_cells = [], 1
        for index in remaining:
            if not group or num_cells * widths[index] <= max_cells:
                group.append(index)
                num_cells *= widths[index]
        remaining = [index for index in remaining if index not in group]
        yield group


def _above(columns: np.ndarray, feature: int, last_bin: int) -> np.ndarray:
    return np.packbits(columns[feature] > last_bin)

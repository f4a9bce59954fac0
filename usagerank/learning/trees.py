"""Level-wise, histogram-based decision tree training.

Each task sums three statistics (count, gradient, hessian) per open node, candidate feature and bin.
Spark merges these histograms, and splits are chosen from the merged sums alone. Histogram size
depends on the hyperparameters, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from usagerank.functions.hashing import splitmix64
from usagerank.learning.binning import Binning

MIN_GAIN = 1e-6
GAIN_TOLERANCE = 1e-9
SUM_TOLERANCE = 1e-10

# Nodes that would push a histogram over this size are deferred to the next pass.
MAX_HISTOGRAM_CELLS = 2**22

# Rows are processed in chunks that fit in the CPU cache.
PIECE_ROWS = 6144
CHUNK_CELLS = 262_144


class Trees(NamedTuple):
    """A group of binary trees stored as flat node arrays. Tree ``i`` is rooted at node ``i``.

    A row goes to node ``left`` if its bin for ``feature`` is at most ``last_bin``, and otherwise to
    ``left + 1``. Leaves point to themselves, so all rows can take the same number of steps.
    """

    size: int
    depth: int
    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in self[2:])

    @property
    def root_total(self) -> float:
        return float(self.value[: self.size].sum(dtype=float))

    def descend(
        self, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each of ``rows`` reaches from the matching entry of ``nodes``."""
        step_down = self.stepper(bins)
        leaves = np.empty_like(nodes)
        for chunk in chunk_slices(len(rows), PIECE_ROWS):
            row_offsets = rows[chunk] * bins.shape[1]
            current = nodes[chunk].astype(np.intp)
            for _ in range(self.depth):
                _, current = step_down(row_offsets, current)
            leaves[chunk] = current
        return leaves

    def total(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values across all trees."""
        result = np.empty(len(bins))
        step = max(1, 2**16 // self.size)
        for start in range(0, len(bins), step):
            chunk = bins[start : start + step]
            roots, rows = np.indices((self.size, len(chunk))).reshape(2, -1)
            leaf_values = self.value.take(self.descend(chunk, rows, roots))
            result[start : start + step] = np.bincount(rows, leaf_values)
        return result

    def add_credits(self, bins: np.ndarray, contributions: np.ndarray) -> None:
        """Accumulate node value changes along each decision path, flattened by row and feature."""
        step_down = self.stepper(bins)
        node_values = self.value.astype(float)
        step = max(1, PIECE_ROWS // self.size)
        for start in range(0, len(bins), step):
            nodes, rows = np.indices((self.size, min(step, len(bins) - start))).reshape(
                2, -1
            )
            row_offsets = (start + rows) * bins.shape[1]
            current_values = pick(node_values, nodes)
            for _ in range(self.depth):
                cells, nodes = step_down(row_offsets, nodes)
                parent_values = current_values
                current_values = pick(node_values, nodes)
                np.add.at(contributions, cells, current_values - parent_values)

    def stepper(self, bins: np.ndarray) -> Callable:
        """Return a function mapping row offsets and nodes to flat ``bins`` indices and children."""
        flat_bins = bins.ravel()
        feature = self.feature.astype(np.intp)
        # Adding a bin above last_bin carries into the upper 32 bits, turning left into left + 1.
        jump_table = (self.left.astype(np.int64) << 32) + (2**32 - 1) - self.last_bin

        def step_down(
            row_offsets: np.ndarray, nodes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            cells = pick(feature, nodes)
            children = pick(jump_table, nodes)
            cells += row_offsets
            children += pick(flat_bins, cells)
            children >>= 32
            return cells, children

        return step_down

    def compact(self, value_dtype: np.dtype | type) -> Trees:
        """Return a copy with the smallest index dtypes and values cast to ``value_dtype``."""
        index_arrays = (self.feature, self.last_bin, self.left)
        downcast = (
            array.astype(np.min_scalar_type(array.max())) for array in index_arrays
        )
        return Trees(self.size, self.depth, *downcast, self.value.astype(value_dtype))


class SplitRule(NamedTuple):
    """Split constraints and the formulas for split gain and leaf values."""

    max_depth: int
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    min_leaf_hessian: float = 0.0
    l2: float = 0.0
    shrinkage: float = 1.0
    second_order: bool = True

    def strength(self, sums: np.ndarray) -> np.ndarray:
        """Return the node score. Split gain is the children's total score minus the parent's."""
        count, gradient, hessian = sums
        return gradient**2 / np.maximum(
            hessian + self.l2 if self.second_order else count, 1e-12
        )

    def leaf_value(self, sums: np.ndarray) -> np.ndarray:
        _, gradient, hessian = sums
        return -self.shrinkage * gradient / np.maximum(hessian + self.l2, 1e-12)

    def may_be_leaf(self, sums: np.ndarray) -> np.ndarray:
        count, _, hessian = sums
        return (count >= self.min_leaf_rows) & (
            hessian >= self.min_leaf_hessian - SUM_TOLERANCE
        )

    def may_split(self, sums: np.ndarray, depth: np.ndarray) -> np.ndarray:
        large_enough = (sums[0] >= self.min_split_rows) & self.may_be_leaf(sums / 2)
        return large_enough & (depth < self.max_depth)


class Frontier(NamedTuple):
    """The open nodes of a tree group, with all the state a task needs for one pass."""

    trees: Trees
    nodes: np.ndarray
    keys: np.ndarray
    """For each node, a hash of its tree's salt and its path from the root."""
    rule: SplitRule
    columns: np.ndarray
    tried: int
    width: int

    def candidates(self) -> np.ndarray:
        """Sample ``tried`` candidate features per node, seeded only by the node's key."""
        count = len(self.columns)
        if self.tried == count:
            return np.tile(self.columns, (len(self.nodes), 1))
        pos = np.arange(self.tried, dtype=np.uint64)[:, np.newaxis]
        swaps = (pos + splitmix64(self.keys ^ splitmix64(pos)) % (count - pos)).astype(
            np.intp
        )
        offsets = np.arange(len(self.nodes)) * count
        pool = np.tile(
            np.arange(count, dtype=np.min_scalar_type(count)), len(self.nodes)
        )
        sampled = np.empty(swaps.shape, np.intp)
        for i, swap_indices in enumerate(swaps + offsets):
            sampled[i] = pool.take(swap_indices)
            pool[swap_indices] = pool[i::count]
        return self.columns.take(sampled).T

    def part(self, nodes: slice) -> Frontier:
        """Return a slice of the frontier with only the state needed to choose its splits."""
        return self._replace(trees=None, nodes=self.nodes[nodes], keys=self.keys[nodes])

    def locate(
        self, bins: np.ndarray, rows: np.ndarray, roots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and slots of the (row, tree) pairs that reach an open node."""
        return self.among(self.trees.descend(bins, rows, roots))

    def slots(self) -> np.ndarray:
        """Return each tree node's slot: its index among the open nodes, or -1."""
        slots = np.full(len(self.trees.left), -1)
        slots[self.nodes] = np.arange(len(self.nodes))
        return slots

    def among(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and slots of the open nodes in ``nodes``."""
        slots = pick(self.slots(), nodes)
        active = np.flatnonzero(slots >= 0)
        return active, pick(slots, active)

    def histogram(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        statistics: np.ndarray,
    ) -> np.ndarray:
        """Sum each statistic into histogram cells, ordered by candidate feature, node and bin."""
        _, candidate_bins = self.read(bins, rows, pick(self.nodes, slots), steps=0)
        return unpack_statistics(
            *self.tally(slots, candidate_bins, pack_statistics(statistics))
        )

    def read(
        self, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance rows by ``steps`` levels and return their nodes and candidate feature bins.

        Both are computed on small copied chunks, so each row is fetched from memory only once.
        """
        num_features, slots = bins.shape[1], self.slots()
        size = max(1, min(len(rows), PIECE_ROWS, CHUNK_CELLS // num_features))
        buffer = np.empty((size, num_features), bins.dtype)
        offsets = np.arange(size) * num_features
        step_down = self.trees.stepper(buffer)
        candidate_offsets = offsets.repeat(self.tried)
        candidates = np.ascontiguousarray(self.candidates(), np.intp)
        end_nodes = np.empty(len(rows), np.intp)
        candidate_bins = np.empty((self.tried, len(rows)), bins.dtype)
        for chunk in chunk_slices(len(rows), size):
            current = nodes[chunk].astype(np.intp)
            bins.take(rows[chunk], axis=0, out=buffer[: len(current)], mode="wrap")
            for _ in range(steps):
                _, current = step_down(offsets[: len(current)], current)
            cells = pick(candidates, pick(slots, current)).ravel()
            cells += candidate_offsets[: len(cells)]
            candidate_bins[:, chunk] = (
                pick(buffer.ravel(), cells).reshape(-1, self.tried).T
            )
            end_nodes[chunk] = current
        return end_nodes, candidate_bins

    def tally(
        self,
        slots: np.ndarray,
        candidate_bins: np.ndarray,
        statistics: Sequence[np.ndarray],
    ) -> list[np.ndarray]:
        """Build one histogram per statistic over ``candidate_bins``, excluding slot -1."""
        num_cells = len(self.nodes) * self.width
        sums = [
            np.zeros((self.tried, self.width + num_cells), stat.dtype)
            for stat in statistics
        ]
        # Chunks must be large enough to amortize loading a candidate's cells into the CPU cache.
        for chunk in chunk_slices(len(slots), max(2 * PIECE_ROWS, 2 * num_cells)):
            slot_offsets = (slots[chunk] + 1) * self.width
            slot_offsets = slot_offsets.astype(
                np.min_scalar_type(self.width + num_cells)
            )
            for candidate, bins in enumerate(candidate_bins[:, chunk]):
                indices = (slot_offsets + bins).astype(np.intp)
                for total, stat in zip(sums, statistics):
                    np.add.at(total[candidate], indices, stat[chunk])
        return [total[:, self.width :].ravel() for total in sums]

    def regroup(self, root_histogram: np.ndarray) -> np.ndarray:
        """Derive the histogram of one single-feature tree from its root histogram."""
        bin_ids = np.arange(self.width)
        bins = np.tile(bin_ids[:, np.newaxis], self.columns[0] + 1)
        active, slots = self.locate(bins, bin_ids, np.zeros_like(bin_ids))
        return self.histogram(bins, active, slots, root_histogram[:, active])

    def best_splits(
        self, cells: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute :meth:`TreeBuilder.split` arguments from the merged histogram's non-empty cells.

        Gains within ``GAIN_TOLERANCE`` of the best are tied. Ties are broken by candidate order,
        then by lowest bin.
        """
        rule, count = self.rule, len(self.nodes)
        # A run consists of the non-empty bins of one (candidate, node) pair.
        bounds = np.searchsorted(cells, np.arange(self.tried * count + 1) * self.width)
        run_lengths = np.diff(bounds)
        node = np.tile(np.arange(count), self.tried).repeat(run_lengths)
        prefix_sums = np.cumulative_sum(
            sums, axis=1, dtype=np.float64, include_initial=True
        )
        totals = np.diff(prefix_sums[:, bounds[: count + 1]])
        left = prefix_sums[:, 1:] - prefix_sums[:, bounds[:-1]].repeat(
            run_lengths, axis=1
        )
        right = totals.take(node, axis=1) - left

        gain = (
            rule.strength(left)
            + rule.strength(right)
            - rule.strength(totals).take(node)
        )
        large_enough = (totals[0] >= rule.min_split_rows).take(node)
        gain *= large_enough & rule.may_be_leaf(left) & rule.may_be_leaf(right)
        best = np.zeros(count)
        np.maximum.at(best, node, gain)
        tied = np.flatnonzero(
            (gain > MIN_GAIN) & (gain >= best.take(node) * (1 - GAIN_TOLERANCE))
        )
        split_slots, first = np.unique(node[tied], return_index=True)
        selected = tied[first]
        candidate, _, last_bin = np.unravel_index(
            cells[selected], (self.tried, count, self.width)
        )
        feature = self.candidates()[split_slots, candidate]
        return totals, split_slots, feature, last_bin, gain[selected], left[:, selected]


class TreeBuilder:
    """Builds a group of trees from a queue of open nodes."""

    def __init__(
        self,
        salts: np.ndarray,
        rule: SplitRule,
        binning: Binning,
        columns: np.ndarray,
        mtry: int,
    ):
        num_trees = len(salts)
        self.salts = salts
        self.rule = rule
        self.binning = binning
        self.columns = columns
        self.tried = min(mtry, len(columns))
        self.trees = Trees(num_trees, 0, *self._leaves(0, np.zeros(num_trees)))
        self.open_nodes = np.arange(num_trees)
        self.open_keys = splitmix64(salts)
        self.node_rows = np.full(num_trees, np.inf)
        self.open_depths = np.zeros(num_trees, dtype=int)
        self.gains = np.zeros(len(binning.cuts))

    @property
    def finished(self) -> bool:
        return len(self.open_nodes) == 0

    def frontier(self) -> Frontier:
        width = self.binning.width
        max_nodes = max(1, MAX_HISTOGRAM_CELLS // (self.tried * width))
        nodes = self.open_nodes[:max_nodes]
        keys = self.open_keys[:max_nodes]
        return Frontier(
            self.trees, nodes, keys, self.rule, self.columns, self.tried, width
        )

    def split(
        self,
        totals: np.ndarray,
        slots: np.ndarray,
        feature: np.ndarray,
        last_bin: np.ndarray,
        gain: np.ndarray,
        left_sums: np.ndarray,
    ) -> None:
        """Dequeue the frontier's nodes and split those listed in ``slots`` into two children."""
        num_closed = totals.shape[1]
        first_child = len(self.trees.left)
        parents = self.open_nodes[slots]
        sums = np.stack([left_sums, totals[:, slots] - left_sums], axis=-1).reshape(
            3, -1
        )
        depths = np.repeat(self.open_depths[slots] + 1, 2)
        children = first_child + np.arange(len(depths))
        keys = splitmix64(
            np.add.outer(self.open_keys[slots], np.arange(2, dtype=np.uint64)).ravel()
        )

        new_leaves = self._leaves(first_child, self.rule.leaf_value(sums))
        arrays = map(np.concatenate, zip(self.trees[2:], new_leaves))
        self.trees = Trees(
            self.trees.size, int(depths.max(initial=self.trees.depth)), *arrays
        )
        self.trees.value[self.open_nodes[:num_closed]] = self.rule.leaf_value(totals)
        self.node_rows = np.concatenate([self.node_rows, sums[0]])
        self.trees.feature[parents] = feature
        self.trees.last_bin[parents] = last_bin
        self.trees.left[parents] = children[::2]
        self.gains += np.bincount(feature, gain, len(self.gains))

        can_split = self.may_split(sums, depths)
        self.open_nodes = np.concatenate(
            [self.open_nodes[num_closed:], children[can_split]]
        )
        self.open_keys = np.concatenate([self.open_keys[num_closed:], keys[can_split]])
        self.open_depths = np.concatenate(
            [self.open_depths[num_closed:], depths[can_split]]
        )

    def branch(self, index: int) -> TreeBuilder:
        """Create a subtree builder that inherits the key and depth of open node ``index``."""
        builder = TreeBuilder(
            self.salts[:1], self.rule, self.binning, self.columns, self.tried
        )
        builder.open_keys, builder.open_depths = (
            self.open_keys[[index]],
            self.open_depths[[index]],
        )
        return builder

    def graft(self, subtree: Trees, node_rows: np.ndarray, gains: np.ndarray) -> None:
        """Dequeue the first open node and replace it with the subtree built via :meth:`branch`."""
        root = self.open_nodes[0]
        offset = len(self.trees.left) - 1
        subtree.left[:] = np.where(subtree.left == 0, root, subtree.left + offset)
        arrays = [
            np.concatenate([old, new[1:]])
            for old, new in zip(self.trees[2:], subtree[2:])
        ]
        for merged, new in zip(arrays, subtree[2:]):
            merged[root] = new[0]
        self.trees = Trees(
            self.trees.size, max(self.trees.depth, subtree.depth), *arrays
        )
        self.node_rows = np.concatenate([self.node_rows, node_rows[1:]])
        self.gains += gains
        queues = self.open_nodes, self.open_keys, self.open_depths
        self.open_nodes, self.open_keys, self.open_depths = (
            queue[1:] for queue in queues
        )

    def average_inner_nodes(self) -> None:
        """Set each internal node's value to the mean of its leaf values, weighted by row count."""
        left, value = self.trees.left, self.trees.value
        internal_nodes = np.flatnonzero(left != np.arange(len(left)))
        children = np.stack([left[internal_nodes], left[internal_nodes] + 1])
        weights = self.node_rows[children] / self.node_rows[children].sum(axis=0)
        for _ in range(self.trees.depth):
            value[internal_nodes] = (weights * value[children]).sum(axis=0)

    def may_split(self, sums: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return self.rule.may_split(sums, depths)

    def _leaves(self, start: int, values: np.ndarray) -> tuple[np.ndarray, ...]:
        count = len(values)
        return (
            np.zeros(count, np.min_scalar_type(len(self.binning.cuts))),
            np.full(count, self.binning.width - 1, self.binning.bin_type),
            np.arange(start, start + count, dtype=np.int32),
            values,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def pack_statistics(statistics: np.ndarray) -> list[np.ndarray]:
    """Return counts and complex (gradient, hessian) pairs, so one scatter-add sums both parts."""
    grad_hess = np.empty(statistics.shape[1], complex)
    count, grad_hess.real, grad_hess.imag = statistics
    return [count, grad_hess]


def unpack_statistics(count: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
    return np.stack([count, grad_hess.real, grad_hess.imag])


def pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid. Wrap mode skips the slow bounds check."""
    return values.take(indices, axis=0, mode="wrap")


def chunk_slices(length: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]

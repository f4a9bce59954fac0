"""Random-projection spill trees for similarity search over the unit vectors in a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from usagerank.llm.components import local_connected_components

_PROBES = 2048
_GATHERED_VALUES = 1 << 20

# A vector is merged into a cluster if it has more links than this across all trees, or links to
# half a leaf's worth of rows in a single tree.
MAX_LISTED_LINKS = 128


class Links(NamedTuple):
    pairs: np.ndarray
    """``[left_rows, right_rows]`` of the similar pairs found outside clusters."""
    roots: np.ndarray
    """For each row, the lowest row index in its cluster, or its own index if unclustered."""


@dataclass(frozen=True)
class SpillTrees:
    """Trees that split at the median projection, with a ``spill`` fraction in both children."""

    threshold: float
    spill: float
    leaf_rows: int

    @property
    def shrinkage(self) -> float:
        """The fraction of a node's rows assigned to each child."""
        return (1 + self.spill) / 2

    def grow(
        self, vectors: np.ndarray, depth: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a tree and return the rows of each leaf and a probe hit mask for the first rows.

        A row's probe is a random point exactly at the similarity threshold from it, and equally far
        from the mean. The fraction of probes that land in a leaf containing their row estimates
        this tree's recall on such vectors.
        """
        projections = rng.normal(size=(depth, vectors.shape[1])) @ vectors.T
        probes = self._probes(vectors[:_PROBES], projections[:, :_PROBES], rng)
        nodes, bounds = np.arange(len(vectors))[None], []
        for projection in projections:
            nodes = np.take_along_axis(
                nodes, np.argsort(projection[nodes], axis=1), axis=1
            )
            child_size = min(
                nodes.shape[1] - 1, math.ceil(nodes.shape[1] * self.shrinkage)
            )
            split_indices = (
                [child_size - 1, child_size],
                [-child_size - 1, -child_size],
            )
            bounds.append(
                [projection[nodes[:, idx]].mean(axis=1) for idx in split_indices]
            )
            nodes = np.concatenate([nodes[:, :child_size], nodes[:, -child_size:]])

        leaves, positions = np.nonzero(nodes < _PROBES)
        rows = nodes[leaves, positions]
        for level, (upper, lower) in enumerate(bounds):
            parent = leaves % len(upper)
            probe = probes[level, rows]
            on_path = np.where(
                leaves >> level & 1, probe >= lower[parent], probe <= upper[parent]
            )
            leaves, rows = leaves[on_path], rows[on_path]
        return nodes, np.bincount(rows, minlength=probes.shape[1]) > 0

    def find_links(
        self,
        vectors: np.ndarray,
        recall: float,
        tree_range: range,
        rng: np.random.Generator,
    ) -> Links:
        """Find similar pairs, adding trees within ``tree_range`` until ``recall`` is reached.

        Two recall estimates must meet the target. One uses the probes outside clusters. The other
        uses the pairs: if a fraction m is still missing, about m ln(1/m) has been found only once.
        """
        count = len(vectors)
        depth = self.depth_for(len(vectors))
        miss_rate = 1 - recall
        pair_keys = np.zeros(0, np.int64)
        repeat_keys = np.zeros(0, np.int64)
        roots = np.arange(count)
        is_dense = np.zeros(count, bool)
        probe_hits = False
        for num_trees in range(1, tree_range.stop):
            leaves, tree_hits = self.grow(vectors, depth, rng)
            left, right = self._close_pairs(vectors, leaves)
            is_dense |= (
                2 * np.bincount(np.append(left, right), minlength=count)
                > leaves.shape[1] + 4
            )
            tree_keys = np.unique((left * count + right)[roots[left] != roots[right]])
            repeat_keys = np.union1d(
                repeat_keys, np.intersect1d(pair_keys, tree_keys, assume_unique=True)
            )
            pair_keys = np.union1d(pair_keys, tree_keys)

            left, right = np.divmod(pair_keys, count)
            is_dense |= (
                np.bincount(np.append(left, right), minlength=count) > MAX_LISTED_LINKS
            )
            to_merge = is_dense[left] | is_dense[right]
            roots = local_connected_components(
                count, roots[left[to_merge]], roots[right[to_merge]]
            )[roots]
            pair_keys = pair_keys[roots[left] != roots[right]]
            repeat_keys = np.intersect1d(repeat_keys, pair_keys, assume_unique=True)
            probe_hits = probe_hits | tree_hits

            unclustered_hits = probe_hits[(np.bincount(roots)[roots] == 1)[:_PROBES]]
            probe_recall_met = np.count_nonzero(~unclustered_hits) <= miss_rate * len(
                unclustered_hits
            )
            pair_recall_met = len(pair_keys) - len(
                repeat_keys
            ) <= -miss_rate * math.log(miss_rate) * len(pair_keys)
            if not depth or (
                num_trees in tree_range and probe_recall_met and pair_recall_met
            ):
                break
        return Links(np.stack(np.divmod(pair_keys, count)), roots)

    def depth_for(self, num_rows: int) -> int:
        depth = 0
        while num_rows > self.leaf_rows:
            num_rows = min(num_rows - 1, math.ceil(num_rows * self.shrinkage))
            depth = depth + 1
        return depth

    def _probes(
        self, vectors: np.ndarray, projections: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the probe projections. Each row is rotated about the mean by at most 90 degrees."""
        radius = np.linalg.norm(vectors - vectors.mean(axis=0), axis=1)
        cosine = 1 - (1 - self.threshold) / np.maximum(radius**2, 1 - self.threshold)
        mean = projections.mean(axis=1, keepdims=True)
        return rng.normal(
            mean + cosine * (projections - mean), radius * np.sqrt(1 - cosine**2)
        )

    def _close_pairs(self, vectors: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return same-leaf pairs whose cosine similarity meets the threshold, lower row first."""
        pairs = []
        batch_size = max(1, _GATHERED_VALUES // leaves.shape[1] // vectors.shape[1])
        for start in range(0, len(leaves), batch_size):
            rows = leaves[start : start + batch_size]
            batch = vectors[rows]
            leaf, left, right = np.nonzero(
                np.triu(batch @ batch.mT >= self.threshold, 1)
            )
            pairs.append(np.sort([rows[leaf, left], rows[leaf, right]], axis=0))
        return np.concatenate(pairs, axis=1)

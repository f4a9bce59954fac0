"""An R-tree over the count vectors of sets (Zhang et al., IEEE TKDE 2020).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. Two sets
share at most the smaller count in each bucket, so the sum of element-wise minima is an upper bound
on their overlap. The same sum against the upper corner of a bounding box bounds the overlap with
every set inside it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 16

_FEWEST_GROUPS, _MOST_GROUPS = 64, 4096


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of bucket counts for each set of 64-bit hashes.

    Uses about one bucket per four tokens of an average set. With far fewer buckets, unrelated sets
    would have similar counts and the bound would be too loose to prune anything.
    """
    num_buckets = int(
        np.clip(sum(map(len, sets)) // len(sets) // 4, _FEWEST_GROUPS, _MOST_GROUPS)
    )
    counts = [
        np.bincount((tokens >> 32) % num_buckets, minlength=num_buckets)
        for tokens in sets
    ]
    return np.array(counts, np.int32)


@dataclass(frozen=True)
class CountTree:
    """An R-tree node with the row indices of its ``members`` and their ``upper`` bounding corner.

    Two points link if their weighted overlap is at least the sum of their ``excess`` values.
    """

    points: np.ndarray
    excess: np.ndarray
    members: np.ndarray
    upper: np.ndarray
    children: tuple[CountTree, ...]

    @classmethod
    def load(
        cls, points: np.ndarray, excess: np.ndarray, members: np.ndarray
    ) -> CountTree:
        """Bulk-load the given rows of ``points``, splitting at the median of the widest axis."""
        member_points = points[members]
        children = ()
        if len(members) > LEAF_POINTS:
            ordered = members[
                np.argsort(
                    member_points[:, np.ptp(member_points, axis=0).argmax()],
                    kind="stable",
                )
            ]
            children = tuple(
                cls.load(points, excess, half) for half in np.array_split(ordered, 2)
            )
        return cls(points, excess, members, member_points.max(axis=0), children)

    def search(self, probes: np.ndarray, overlap_weight: int) -> Iterator[np.ndarray]:
        """Yield ``[probe rows, member rows]`` batches of all pairs that pass the overlap bound."""
        vectors = self.points[probes]
        probe_excess = self.excess[probes]
        member_excess = self.excess[self.members]
        may_link = (
            overlap_weight * np.minimum(vectors, self.upper).sum(axis=1)
            >= probe_excess + member_excess.min()
        )
        if not may_link.any():
            return
        for child in self.children:
            yield from child.search(probes[may_link], overlap_weight)
        if not self.children:
            bounds = np.minimum(vectors[may_link, None], self.points[self.members]).sum(
                axis=2
            )
            rows, columns = np.nonzero(
                overlap_weight * bounds >= probe_excess[may_link, None] + member_excess
            )
            yield np.stack([probes[may_link][rows], self.members[columns]])

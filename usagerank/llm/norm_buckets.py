"""Top-k inner product search for a block of queries over a page of vectors, bucketed by norm.

A query's *threshold* is its k-th best score so far. In a bucket with maximum norm l, a better
score needs a cosine of at least ``threshold / (l * query norm)``. Above 1, that local threshold
prunes the whole bucket. Near 1, it bounds each coordinate of a candidate's unit vector to a
narrow range. Otherwise it only gives a lower bound on a candidate's norm.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np

from usagerank.llm import arrays

# Added to every squared norm, so that none is zero or underestimated because of underflow.
MIN_SQUARED_NORM = 1e-300

# Bounds are widened by this much to cover rounding error in norms and in angles near zero.
TOLERANCE = 1e-6

_FOCUS_COORDINATES = 4
_COORDINATE_PRUNING_MIN_COSINE = 0.7
_QUERY_BATCH_SIZE = 256
_INT64_INFO = np.iinfo(np.int64)
_EXACT_INTEGER_LIMITS = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}

# Approximate cost of a dot product of two gathered rows, in cells of a dense matrix product.
_PAIR_COST = 16


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    """A row of longs or of doubles for each id."""
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Vectors:
        squared_norms = np.einsum("ij,ij->i", values, values, dtype=np.float64)
        return cls(ids, values, np.sqrt(squared_norms + MIN_SQUARED_NORM))

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(*(field[rows] for field in self))

    def directions(self) -> np.ndarray:
        return self.values / self.lengths[:, None]


class TopKScores:
    """Each query's top-k ``(score, id)``, best first. Unfilled slots hold its initial threshold."""

    def __init__(
        self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray
    ) -> None:
        self.k = k
        self._start = (threshold_scores[:, None], threshold_ids[:, None])
        self.scores, self.ids = (np.repeat(column, k, axis=1) for column in self._start)

    def offer_table(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Update the top k from a ``scores`` matrix with a row per query and a column per id.

        Thresholds are cast to the matrix dtype. This rounding cannot exclude a qualifying score.
        """
        is_candidate = scores >= self.scores[queries, -1:].astype(scores.dtype)
        if np.count_nonzero(is_candidate) > 2 * self.k * len(queries):
            is_candidate &= (
                scores >= np.partition(scores, -self.k, axis=1)[:, [-self.k]]
            )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(ids))
        self.offer_pairs(queries[rows], scores[rows, columns], ids[columns])

    def offer_pairs(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        scores = scores.astype(self.scores.dtype)
        is_better = _outranks(
            scores, ids, self.scores[queries, -1], self.ids[queries, -1]
        )
        queries = queries[is_better]
        scores = scores[is_better]
        ids = ids[is_better]
        updated, group_ids = np.unique(queries, return_inverse=True)
        group_ids = np.append(np.repeat(np.arange(len(updated)), self.k), group_ids)
        scores = np.append(self.scores[updated], scores)
        ids = np.append(self.ids[updated], ids)
        worst_first = np.lexsort((~ids, scores, group_ids))
        top_k = worst_first[
            np.cumsum(np.bincount(group_ids))[:, None] - 1 - np.arange(self.k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]

    def won(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and id of each entry that beats its initial threshold."""
        filled_slots = np.nonzero(_outranks(self.scores, self.ids, *self._start))
        return filled_slots[0], self.scores[filled_slots], self.ids[filled_slots]


class Bucket:
    """Vectors of similar norm, sorted by descending norm."""

    def __init__(self, vectors: Vectors, skip_own: bool) -> None:
        self.vectors, self.skip_own = vectors, skip_own

    def search(self, queries: Vectors, top_k: TopKScores) -> bool:
        """Update ``top_k`` from this bucket. Return False if it was pruned for every query."""
        min_norms = (
            np.maximum(top_k.scores[:, -1], 0) / queries.lengths * (1 - TOLERANCE)
        )
        candidate_counts = np.searchsorted(-self.vectors.lengths, -min_norms, "right")
        active_rows = np.argsort(candidate_counts, kind="stable")[
            np.count_nonzero(candidate_counts == 0) :
        ]
        for start in range(0, len(active_rows), _QUERY_BATCH_SIZE):
            batch = active_rows[start : start + _QUERY_BATCH_SIZE]
            min_cosines = min_norms[batch] / self.vectors.lengths[0]
            handled = min_cosines >= _COORDINATE_PRUNING_MIN_COSINE
            if handled.any():
                eligible_rows = batch[handled]
                max_candidates = candidate_counts[eligible_rows] // _PAIR_COST
                handled[handled] = self._prune_by_coordinates(
                    queries, eligible_rows, min_cosines[handled], max_candidates, top_k
                )
            if len(remaining := batch[~handled]):
                self._prune_by_length(
                    queries, remaining, candidate_counts[remaining].max(), top_k
                )
        return len(active_rows) > 0

    def _prune_by_length(
        self, queries: Vectors, rows: np.ndarray, n_candidates: int, top_k: TopKScores
    ) -> None:
        batch = queries.take(rows)
        candidates = self.vectors.take(slice(n_candidates))
        scores = _products(lambda left, right: left @ right.T, batch, candidates)
        if self.skip_own:
            self_columns = np.flatnonzero(np.isin(candidates.ids, batch.ids))
            self_rows, match_indices = np.nonzero(
                batch.ids[:, None] == candidates.ids[self_columns]
            )
            scores[self_rows, self_columns[match_indices]] = lowest_score(scores.dtype)
        top_k.offer_table(rows, scores, candidates.ids)

    def _prune_by_coordinates(
        self,
        queries: Vectors,
        rows: np.ndarray,
        min_cosines: np.ndarray,
        max_candidates: np.ndarray,
        top_k: TopKScores,
    ) -> np.ndarray:
        """Score the queries that one coordinate narrows to at most ``max_candidates`` candidates.

        Returns a mask of those queries. The bounds follow from the triangle inequality: two
        vectors' angles to any axis differ by no more than the angle between the vectors.
        """
        directions = queries.take(rows).directions()
        focus_axes = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        axis_angles = np.arccos(
            np.clip(np.take_along_axis(directions, focus_axes, axis=1), -1, 1)
        )
        max_angles = np.arccos(min_cosines)[:, None]
        low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - TOLERANCE
        high = np.cos(np.maximum(axis_angles - max_angles, 0)) + TOLERANCE

        coordinates, sorted_rows, keys = self._sorted_coordinates
        starts, stops = (
            np.searchsorted(keys, bound + 4 * focus_axes) for bound in (low, high)
        )
        narrowest = np.arange(len(rows)), np.argmin(stops - starts, axis=1)
        starts, widths = starts[narrowest], (stops - starts)[narrowest]
        handled = widths <= max_candidates
        offsets = arrays.lengths_to_offsets(widths * handled)
        query_indices = arrays.offsets_to_segment_ids(offsets)
        candidate_rows = sorted_rows[
            np.arange(len(query_indices)) + (starts - offsets[:-1])[query_indices]
        ]

        focus_values = coordinates[candidate_rows[:, None], focus_axes[query_indices]]
        feasible = (
            (low[query_indices] <= focus_values) & (focus_values <= high[query_indices])
        ).all(axis=1)
        if self.skip_own:
            feasible &= (
                queries.ids[rows[query_indices]] != self.vectors.ids[candidate_rows]
            )
        query_rows = rows[query_indices[feasible]]
        candidates = self.vectors.take(candidate_rows[feasible])
        scores = _products(
            lambda a, b: (a * b).sum(axis=1), queries.take(query_rows), candidates
        )
        top_k.offer_pairs(query_rows, scores, candidates.ids)
        return handled

    @cached_property
    def _sorted_coordinates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unit vectors, plus row indices and search keys sorted by axis, then coordinate.

        Each key is a coordinate offset by ``4 * axis``, so one binary search covers all axes.
        """
        directions = self.vectors.directions()
        keys = (directions + 4 * np.arange(directions.shape[1])).T
        order = np.argsort(keys, axis=1)
        return (
            directions,
            order.ravel(),
            np.take_along_axis(keys, order, axis=1).ravel(),
        )


def search_page(
    queries: Vectors, page: Vectors, top_k: TopKScores, bucket_rows: int, skip_own: bool
) -> None:
    """Update ``top_k`` from buckets in descending norm order, until all queries prune a bucket."""
    order = _order_by_norm_desc(page, top_k.k)
    for start in range(0, len(order), bucket_rows):
        bucket = Bucket(page.take(order[start : start + bucket_rows]), skip_own)
        if not bucket.search(queries, top_k):
            return


def lowest_score(kind: np.dtype) -> float | int:
    """Return a sentinel below every valid score of the given dtype."""
    return -np.inf if np.issubdtype(kind, np.floating) else _INT64_INFO.min


def _order_by_norm_desc(page: Vectors, k: int) -> np.ndarray:
    """Return row indices by descending norm, dropping duplicate vectors that cannot be in a top k.

    Duplicates tie for every query, and a query skips at most one id, so the first k + 1 suffice.
    """
    fingerprints = np.einsum(
        "ij,j->i", page.values, np.sin(1 + np.arange(page.values.shape[1]))
    )
    order = np.lexsort((page.ids, fingerprints, -page.lengths))
    ids, values, _ = page.take(order)
    is_new_vector = np.append(True, (values[1:] != values[:-1]).any(axis=1))
    dense_rank = np.cumsum(is_new_vector | np.append(True, ids[1:] != ids[:-1]))
    return order[dense_rank - np.maximum.accumulate(dense_rank * is_new_vector) <= k]


def _outranks(
    scores: np.ndarray,
    ids: np.ndarray,
    threshold_scores: np.ndarray,
    threshold_ids: np.ndarray,
) -> np.ndarray:
    return (scores > threshold_scores) | (
        (scores == threshold_scores) & (ids < threshold_ids)
    )


def _products(multiply: Callable, left: Vectors, right: Vectors) -> np.ndarray:
    """Compute inner products, using the fastest exact dtype for integer inputs.

    The product of the two norms bounds every partial sum, regardless of summation order.
    """
    if left.values.dtype == np.float64:
        return multiply(left.values, right.values)
    bound = left.lengths.max(initial=0) * right.lengths.max(initial=0)
    dtype = next(
        (dtype for dtype, limit in _EXACT_INTEGER_LIMITS.items() if bound < limit),
        object,
    )
    products = multiply(left.values.astype(dtype), right.values.astype(dtype))
    if dtype is object:
        return np.clip(products, -_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
    return products

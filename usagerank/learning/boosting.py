"""First- and second-order gradient-boosted trees with logistic loss.

The method follows Friedman, "Greedy Function Approximation" (2001), and Chen and Guestrin, "A
Scalable Tree Boosting System" (2016). Boosting runs many short sequential steps, each requiring one
aggregation over all rows. All models in a fit (folds, grid points, feature sets) are trained in
lockstep, so one round of an entire grid search needs no more Spark jobs than its slowest tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from usagerank.learning.base import NO_FOLD, Learner
from usagerank.learning.binning import Binning, fit_binnings
from usagerank.learning.ensembles import Ensemble, TreeModels
from usagerank.learning.passes import Block, ModelState, AggregationRequest, open_passes
from usagerank.learning.shards import generate_salts
from usagerank.learning.snapshots import SnapshotStore, compute_digest
from usagerank.learning.tree_files import FinishedTrees, iter_tree_groups
from usagerank.learning.trees import (
    Frontier,
    TreeBuilder,
    SplitRule,
    Trees,
    pack_statistics,
    pick,
    sigmoid,
    unpack_statistics,
)

# Histogram aggregation and split finding process each level in chunks of about this many cells.
CELLS_PER_PART = 65_536

# Below the root, shuffling a node with at most this many rows is cheaper than shuffling the
# histograms of all its deeper levels. A single task then builds the entire subtree (Panda et al.,
# "PLANET", 2009).
MAX_BRANCH_ROWS = 262_144

# Maximum cells in a subtree's bin matrix. This lowers the row limit above for wide rows.
MAX_BRANCH_CELLS = 32 << 20


class Losses(NamedTuple):
    """Mean logistic loss on the training and held-out rows after a boosting round."""

    fit: float
    holdout: float


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient-boosted trees. Each leaf adds ``-learning_rate * G / (H + l2)`` to the log-odds.

    G is the sum of gradients ``p - label`` and H the sum of Hessians ``p * (1 - p)`` in the leaf.
    """

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    second_order: bool = True
    """If true, score splits by ``G**2 / (H + l2)`` and start from probability 0.5. Otherwise,
    score them by ``G**2 / rows`` and start from the positive class rate."""
    l2: float = 1.0
    min_leaf_hessian: float = 0.0
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    rows_per_tree: float = 1.0
    """Fraction of rows sampled for each tree."""
    features_per_tree: float = 1.0
    """Fraction of features sampled for each tree. At least one feature is always selected."""
    features_per_split: int | None = None
    columns: tuple[int, ...] | None = None
    """Restrict training to these indices of the feature array."""
    max_bins: int | None = 256
    """``None`` tries every distinct value as a threshold, which suits counts and codes."""
    min_improvement: float | None = None
    """Stop early after the first tree that reduces the holdout loss by less than this."""
    seed: int = 0
    missing: float | None = None
    """Sentinel for missing values. If set, null and NaN also count as missing. Each split learns
    the best direction for missing values, defaulting to left if its node has none."""
    snapshot_folder: str | None = field(default=None, repr=False)
    """Directory for snapshots, saved every ``trees_per_snapshot`` trees. A fit with the same rows
    and settings, optionally with more trees, resumes from there and produces the same model as
    training from scratch."""
    trees_per_snapshot: int = field(default=50, repr=False)

    def __post_init__(self) -> None:
        if self.trees_per_snapshot < 1:
            raise ValueError("trees_per_snapshot must be at least 1")

    def fit(self, rows: DataFrame, held_out: Sequence[int] = (NO_FOLD,)) -> TreeModels:
        return self.fit_together([self], rows, held_out)[0]

    @classmethod
    def fit_together(
        cls, learners: Sequence[Boosting], rows: DataFrame, held_out: Sequence[int]
    ) -> list[TreeModels]:
        if len({(learner.max_bins, learner.missing) for learner in learners}) > 1:
            return super().fit_together(learners, rows, held_out)
        binnings = fit_binnings(
            rows, learners[0].max_bins, held_out, learners[0].missing
        )
        grid = [
            [
                _BoostingRun(rows.sparkSession, learner, *args)
                for args in zip(held_out, binnings)
            ]
            for learner in learners
        ]
        _train_runs([run for runs in grid for run in runs], rows, binnings)
        return [
            TreeModels(tuple(held_out), [run.model() for run in runs]) for runs in grid
        ]

    def fit_with_losses(
        self, rows: DataFrame, held_out: int
    ) -> tuple[TreeModels, list[Losses]]:
        """Fit on all folds except ``held_out``. Return the model and the losses after each tree."""
        (binning,) = fit_binnings(rows, self.max_bins, [held_out], self.missing)
        run = _BoostingRun(
            rows.sparkSession, self, held_out, binning, track_losses=True
        )
        _train_runs([run], rows, [binning])
        return TreeModels((held_out,), [run.model()]), run.losses[1:]

    @property
    def split_rule(self) -> SplitRule:
        return SplitRule(
            max_depth=self.max_depth,
            min_leaf_rows=self.min_leaf_rows,
            min_split_rows=self.min_split_rows,
            min_leaf_hessian=self.min_leaf_hessian,
            l2=self.l2,
            shrinkage=self.learning_rate,
            second_order=self.second_order,
        )


class _TreeSample(NamedTuple):
    """Row sampling parameters for one tree, plus the model's base log-odds."""

    base_log_odds: float
    held_out: int
    share: float
    salt: np.uint64

    def in_open_nodes(
        self, frontier: Frontier, block: Block, tree_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, frontier slots and statistics of sampled rows in open nodes."""
        in_sample = block.fold != self.held_out
        if self.share < 1:
            in_sample &= block.uniform(self.salt, 32) < self.share * 2**32
        rows = np.flatnonzero(in_sample)
        active, slots = frontier.locate(block.bins, rows, np.zeros_like(rows))
        rows = pick(rows, active)
        weights = pick(block.users, rows)
        p = sigmoid(self.base_log_odds + pick(tree_sums, rows))
        statistics = np.stack(
            [np.ones_like(p), p - pick(block.label, rows), p * (1 - p)]
        )
        return rows, slots, weights * statistics


class _BoostingRun:
    """Training state for a single boosted model."""

    def __init__(
        self,
        spark: SparkSession,
        settings: Boosting,
        held_out: int,
        binning: Binning,
        track_losses: bool = False,
    ):
        self.settings = settings
        self.held_out = held_out
        self.binning = binning
        self.stops_early = settings.min_improvement is not None and held_out != NO_FOLD
        self.track_losses = track_losses or self.stops_early
        self.base_log_odds = 0.0
        self.trees = FinishedTrees(spark)
        self.pending: list[Trees] = []
        """Trees not yet included in the cached per-row sums of leaf values."""
        self.gains = np.zeros(len(binning.cuts))
        self.losses: list[Losses] = []
        """Loss history: the initial losses, followed by one entry per tree."""
        self.snapshots: SnapshotStore | None = None

    def model(self) -> Ensemble:
        return Ensemble(
            self.binning, self.trees.groups(), self.base_log_odds, self.gains.tolist()
        )

    def resume(self, spark: SparkSession, data_digest: str) -> None:
        """Restore the latest matching snapshot, if any, and enable further snapshots."""
        settings = self.settings
        snapshot_key = (
            replace(settings, trees=0),
            self.held_out,
            self.track_losses,
            data_digest,
        )
        self.snapshots = SnapshotStore.of(
            spark, settings.snapshot_folder, *snapshot_key
        )
        if snapshot := self.snapshots.latest(settings.trees):
            model, losses = snapshot
            self.gains = np.array(model.gains)
            self.losses = [Losses(*pair) for pair in losses]
            for tree in iter_tree_groups(model.groups):
                self._keep(tree)

    def steps(self) -> Generator[AggregationRequest, list, None]:
        """Run the boosting loop. Each ``yield`` requests one data pass and receives its results."""
        settings = self.settings
        [((train_count, positives, _), (holdout_count, _, _))] = (
            yield self._group_sums()
        )
        if not train_count or (self.track_losses and not holdout_count):
            return
        if not settings.second_order:
            self.base_log_odds = math.log(
                max(positives, 1e-9) / max(train_count - positives, 1e-9)
            )

        start = self.trees.count
        for index, salt in enumerate(
            generate_salts(settings.seed, settings.trees)[start:], start
        ):
            builder = self._plant(index, salt)
            while not builder.finished:
                request, apply_result = self._next_pass(builder, salt)
                if self.track_losses and len(self.losses) == index:
                    # Compute the previous round's loss in the same pass as this tree's root.
                    *results, groups = yield request.followed_by(self._group_sums())
                    self.losses.append(_mean_losses(groups))
                    if self._has_levelled_off():
                        return
                else:
                    results = yield request
                for result in results:
                    apply_result(*result)
            builder.average_inner_nodes()
            self._keep(builder.trees)
            self.gains += builder.gains
            if self.snapshots and self.trees.count % settings.trees_per_snapshot == 0:
                self.snapshots.save(self.model(), self.losses)

        if self.track_losses:
            [groups] = yield self._group_sums()
            self.losses.append(_mean_losses(groups))

    def _keep(self, tree: Trees) -> None:
        self.trees.append(tree)
        self.pending.append(tree)

    def _has_levelled_off(self) -> bool:
        if not self.stops_early or len(self.losses) < 2:
            return False
        return (
            self.losses[-2].holdout - self.losses[-1].holdout
            < self.settings.min_improvement
        )

    def _plant(self, index: int, salt: np.uint64) -> TreeBuilder:
        settings = self.settings
        seed = (self.settings.seed, index)
        candidates = settings.columns or range(self.binning.features)
        count = max(1, int(settings.features_per_tree * len(candidates)))
        features = np.sort(
            np.random.default_rng(seed).choice(candidates, count, replace=False)
        )
        columns = self.binning.columns_of(features)
        cols_per_split = (
            settings.features_per_split or count
        ) * self.binning.columns_per_feature
        return TreeBuilder(
            np.array([salt]), settings.split_rule, self.binning, columns, cols_per_split
        )

    def _next_pass(
        self, builder: TreeBuilder, salt: np.uint64
    ) -> tuple[AggregationRequest, Callable]:
        """Return the next aggregation request and the ``builder`` method that applies each result.

        A tree needs one pass per level while its nodes are large, or one pass in total if it uses
        a single feature.
        """
        sample = _TreeSample(
            self.base_log_odds, self.held_out, self.settings.rows_per_tree, salt
        )
        frontier = builder.frontier()
        num_nodes = len(frontier.nodes)
        cells_per_node = frontier.tried * frontier.width
        if len(builder.columns) == 1:
            map_fn = partial(_build_histograms, frontier, [slice(1)], sample)
            grow_fn = partial(_grow_on_one_feature, builder.branch(0))
            return (
                AggregationRequest(map_fn, [grow_fn], 3 * cells_per_node),
                builder.graft,
            )
        row_counts = builder.node_rows[frontier.nodes]
        if row_counts.max() <= min(
            MAX_BRANCH_ROWS, MAX_BRANCH_CELLS // len(self.binning.cuts)
        ):
            grow_fns = [
                partial(_grow_branch, builder.branch(node)) for node in range(num_nodes)
            ]
            map_fn = partial(_rows_by_node, frontier, sample)
            return (
                AggregationRequest(map_fn, grow_fns, rows=row_counts.tolist()),
                builder.graft,
            )
        chunk_size = max(1, CELLS_PER_PART // cells_per_node)
        parts = [
            slice(start, start + chunk_size)
            for start in range(0, num_nodes, chunk_size)
        ]
        map_fn = partial(_build_histograms, frontier, parts, sample)
        split_fns = [partial(_choose_splits, frontier.part(part)) for part in parts]
        return (
            AggregationRequest(map_fn, split_fns, 3 * num_nodes * cells_per_node),
            builder.split,
        )

    def _group_sums(self) -> AggregationRequest:
        return AggregationRequest(
            partial(_group_sums, self.base_log_odds, self.held_out), [np.asarray], 6
        )


def _train_runs(
    runs: Sequence[_BoostingRun], rows: DataFrame, binnings: Sequence[Binning]
) -> None:
    """Train all runs to completion, sharing one data pass per step."""
    if not binnings[0].cuts:
        return
    if resumable := [run for run in runs if run.settings.snapshot_folder]:
        digest = compute_digest(rows)
        for run in resumable:
            run.resume(rows.sparkSession, digest)
    generators = [run.steps() for run in runs]
    requests = dict(enumerate(map(next, generators)))
    uses_subsampling = any(run.settings.rows_per_tree < 1 for run in runs)
    states = [ModelState(binnings.index(run.binning), run.pending) for run in runs]
    with closing(open_passes(rows, binnings, states, uses_subsampling)) as passes:
        while requests:
            # Subtree builds are slow, so defer them and run them together to keep all cores busy.
            sum_requests = {
                index: req for index, req in requests.items() if not req.rows
            }
            for index, results in passes.total(sum_requests or requests).items():
                try:
                    requests[index] = generators[index].send(results)
                except StopIteration:
                    del requests[index]


def _group_sums(
    base: float, held_out: int, block: Block, tree_sums: np.ndarray
) -> list:
    """Return the user count, positive count and total loss for training, then held-out, rows."""
    weights = block.users
    group = block.fold == held_out
    loss = np.logaddexp(0, (base + tree_sums) * (1 - 2 * block.label))
    return [
        np.column_stack(
            [np.bincount(group, weights * x, 2) for x in (1.0, block.label, loss)]
        )
    ]


def _mean_losses(groups: np.ndarray) -> Losses:
    return Losses(*(float(loss / user_count) for user_count, _, loss in groups))


def _choose_splits(frontier: Frontier, histogram: np.ndarray) -> tuple[np.ndarray, ...]:
    nonempty_cells = np.flatnonzero(histogram[0])
    return frontier.best_splits(nonempty_cells, histogram.take(nonempty_cells, axis=1))


def _build_histograms(
    frontier: Frontier,
    parts: Sequence[slice],
    sample: _TreeSample,
    block: Block,
    tree_sums: np.ndarray,
) -> Iterator[np.ndarray]:
    """Build one histogram for each chunk of open nodes."""
    histogram = frontier.histogram(
        block.bins, *sample.in_open_nodes(frontier, block, tree_sums)
    )
    by_node = histogram.reshape(3, frontier.tried, len(frontier.nodes), frontier.width)
    return (by_node[:, :, part].reshape(3, -1) for part in parts)


def _rows_by_node(
    frontier: Frontier, sample: _TreeSample, block: Block, tree_sums: np.ndarray
) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Yield the bins and statistics of the sampled rows, grouped by open node."""
    rows, slots, statistics = sample.in_open_nodes(frontier, block, tree_sums)
    order = np.argsort(
        slots.astype(np.min_scalar_type(len(frontier.nodes))), kind="stable"
    )
    for indices in np.split(
        order, np.searchsorted(slots[order], range(1, len(frontier.nodes)))
    ):
        chunk = block.bins.take(rows[indices], axis=0), statistics.take(indices, axis=1)
        yield [chunk] if len(indices) else []


def _grow_on_one_feature(builder: TreeBuilder, root_histogram: np.ndarray) -> tuple:
    """Build a tree from its root histogram and return the :meth:`TreeBuilder.graft` arguments."""
    while not builder.finished:
        frontier = builder.frontier()
        builder.split(*_choose_splits(frontier, frontier.regroup(root_histogram)))
    return builder.trees, builder.node_rows, builder.gains


def _grow_branch(
    builder: TreeBuilder, pieces: list[tuple[np.ndarray, np.ndarray]]
) -> tuple:
    """Build a subtree from one node's rows and return the :meth:`TreeBuilder.graft` arguments."""
    bins = np.vstack([p[0] for p in pieces])
    statistics = np.hstack([p[1] for p in pieces])
    # Sort by gradient so that the sums do not depend on the order in which chunks arrive.
    order = np.argsort(statistics[1])
    bins, packed_stats = pick(bins, order), [
        pick(x, order) for x in pack_statistics(statistics)
    ]
    rows, nodes = np.arange(len(order)), np.zeros_like(order)
    while not builder.finished:
        frontier = builder.frontier()
        # Each row's current node is tracked, so a split moves it down at most one level.
        nodes, candidate_bins = frontier.read(bins, rows, nodes, steps=1)
        slots = pick(frontier.slots(), nodes)
        histogram = unpack_statistics(
            *frontier.tally(slots, candidate_bins, packed_stats)
        )
        active = np.flatnonzero(slots >= 0)
        if len(active) < len(rows) and len(frontier.nodes) == len(builder.open_nodes):
            rows, nodes, *packed_stats = (
                pick(x, active) for x in (rows, nodes, *packed_stats)
            )
        builder.split(*_choose_splits(frontier, histogram))
    return builder.trees, builder.node_rows, builder.gains

"""Random forests trained on the executors, with large models stored in files.

Trees are trained in waves, with one Spark job per level of a wave. Each wave is partitioned into
batches of tree groups. A map task builds histograms for one data partition and one tree batch. The
shuffle co-locates each batch with its histograms, and the reduce tasks split its nodes. Only the
number of unfinished tree groups is collected.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from usagerank.learning.base import NO_FOLD, Learner
from usagerank.learning.binning import Binning, fit_binnings
from usagerank.learning.columns import BinColumns
from usagerank.learning.ensembles import Ensemble, TreeModels
from usagerank.learning.shards import (
    SHARD_ROWS,
    SHARD_STORAGE,
    Shard,
    generate_salts,
    pack_shards,
)
from usagerank.learning.tree_files import FOREST_SCHEMA, list_tree_files, to_table
from usagerank.learning.trees import TreeBuilder, SplitRule, Trees, pick
from usagerank.runtime import (
    map_concurrently,
    new_run_dir,
    prepare_for_short_tasks,
    maybe_run_driver_gc,
)

# Limits task memory, since a task holds a partition's bins in both row and column layout. Each
# partition shuffles its own histograms, so smaller partitions would cost more than they save.
PARTITION_ROWS = 500_000

# Merge a tree group's partial histograms whenever this many are buffered.
MAX_PENDING_HISTOGRAMS = 4

# Per-task memory limits: the maximum number of open-node histograms its trees can fill, and the
# number of (row, tree) pairs routed at a time.
NODES_PER_TASK = 262_144
PAIRS_PER_GROUP = 131_072

# Limits the histogram data on disk. Tree batches beyond this limit are deferred to a later wave.
MAX_TREE_SHARES = 64
TASKS_PER_CORE = 8

# Forests that may exceed this many nodes are written to the shared directory and never collected.
MAX_COLLECTED_NODES = 2_000_000

# Poisson bootstrap: each row's weight (its number of copies in the sample) is Poisson(1). Weights
# are drawn by inverse CDF lookup of a uniform random integer with this many bits.
_DRAW_BITS = 12
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(10)])
_POISSON_QUANTILES = np.searchsorted(
    _POISSON_CDF * 2**_DRAW_BITS, np.arange(2**_DRAW_BITS) + 0.5
).astype(np.int8)

# Bits per packed counter. Rows are summed in chunks if their total weight would overflow it.
_COUNT_BITS = 21

SparseHistogram = tuple[np.ndarray, np.ndarray]
"""A bitmask of non-empty cells, plus the row count, positive weight and total weight of each.

In deep nodes most cells are empty and counts are small, so this format reduces shuffle size.
"""


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest using Gini impurity, bootstrap sampling and sqrt(n) of n features per split.

    The predicted probability is the positive rate in a row's leaf, averaged over all trees.
    ``min_leaf_rows`` counts distinct rows, ignoring bootstrap weights. Training is deterministic
    for the same data and seed: the assignment of trees to tasks does not affect sampling.
    """

    trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 1
    seed: int = 0
    max_bins: int | None = 32

    def fit(self, rows: DataFrame, held_out: Sequence[int] = (NO_FOLD,)) -> TreeModels:
        return self._fit_depths(rows, held_out, [self.max_depth])[0]

    @classmethod
    def fit_together(
        cls, learners: Sequence[RandomForest], rows: DataFrame, held_out: Sequence[int]
    ) -> list[TreeModels]:
        """Fit several forests, training their upper levels once if they differ only in depth."""
        depths = [learner.max_depth for learner in learners]
        max_depth_learners = {
            replace(learner, max_depth=max(depths)) for learner in learners
        }
        if len(max_depth_learners) != 1 or min(depths) < 1:
            return super().fit_together(learners, rows, held_out)
        return max_depth_learners.pop()._fit_depths(rows, held_out, depths)

    def _fit_depths(
        self, rows: DataFrame, held_out: Sequence[int], depths: Sequence[int]
    ) -> list[TreeModels]:
        spark, num_users = rows.sparkSession, rows.count()
        binnings = fit_binnings(rows, self.max_bins, held_out)
        num_partitions = max(2, math.ceil(num_users / PARTITION_ROWS))
        cores_per_fold = math.ceil(
            spark.sparkContext.defaultParallelism / len(held_out)
        )
        shards = pack_shards(rows, binnings, num_partitions).persist(SHARD_STORAGE)

        def fit_fold(view: int) -> list[Ensemble]:
            blocks = shards.mapPartitionsWithIndex(
                partial(_build_training_block, view, held_out[view])
            )
            blocks.persist(SHARD_STORAGE)
            try:
                blocks.count()
                return self._grow(
                    spark, blocks, binnings[view], num_users, cores_per_fold, depths
                )
            finally:
                blocks.unpersist()

        try:
            shards.count()
            models_by_fold = map_concurrently(spark, fit_fold, range(len(held_out)))
        finally:
            shards.unpersist()
        return [
            TreeModels(tuple(held_out), list(ensembles))
            for ensembles in zip(*models_by_fold)
        ]

    def _grow(
        self,
        spark: SparkSession,
        blocks: RDD,
        binning: Binning,
        users: int,
        num_cores: int,
        depths: Sequence[int],
    ) -> list[Ensemble]:
        """Train one forest per depth, in waves with enough tree batches to use ``num_cores``."""
        num_partitions = blocks.getNumPartitions()
        group_size = PAIRS_PER_GROUP // min(SHARD_ROWS, users // num_partitions + 1)
        num_groups = math.ceil(self.trees / max(1, group_size))
        salts = np.array_split(generate_salts(self.seed, self.trees), num_groups)
        # Only non-empty cells are stored, and each sampled row fills one bin per candidate feature.
        expected_samples = self.trees * users * (1 - _POISSON_CDF[0])
        estimated_nodes = min(
            self._most_leaves(self.max_depth, users) / 2,
            1 + expected_samples / binning.width,
        )
        # Each batch creates one task per block, so more blocks need fewer concurrent batches.
        batches_per_wave = min(
            num_cores,
            MAX_TREE_SHARES,
            math.ceil(TASKS_PER_CORE * num_cores / num_partitions),
        )
        num_waves = math.ceil(estimated_nodes / NODES_PER_TASK / batches_per_wave)
        tree_batches = np.array_split(
            np.arange(num_groups), min(num_groups, num_waves * batches_per_wave)
        )

        feature_indices = np.arange(len(binning.cuts))
        split_rule = SplitRule(self.max_depth, self.min_leaf_rows)
        create_builders = partial(
            _plant,
            salts,
            (split_rule, binning, feature_indices, math.isqrt(len(feature_indices))),
        )
        forests = []
        for depth in depths:
            is_large = 2 * self._most_leaves(depth, users) > MAX_COLLECTED_NODES
            folder = new_run_dir(spark, "trees") if is_large else None
            forests.append(_Forest(spark, binning, depth, folder))
        for start in range(0, len(tree_batches), batches_per_wave):
            wave = _grow_wave(
                blocks,
                create_builders,
                tree_batches[start : start + batches_per_wave],
                users > 0,
            )
            try:
                for forest in forests:
                    forest.add(wave)
            finally:
                wave.unpersist()
                wave.cleanShuffleDependencies()
        return [forest.model() for forest in forests]

    def _most_leaves(self, depth: int, users: int) -> int:
        return self.trees * min(2**depth, users // max(1, self.min_leaf_rows) + 1)


class _Forest:
    """Trained trees truncated to one depth, stored in ``folder`` if set and otherwise in memory."""

    def __init__(
        self, spark: SparkSession, binning: Binning, depth: int, folder: str | None
    ):
        self.spark = spark
        self.binning = binning
        self.depth = depth
        self.folder = folder
        self.groups = []
        self.gains = np.zeros(len(binning.cuts))

    def add(self, wave: RDD) -> None:
        self.gains = sum(
            wave.flatMap(partial(_get_gains, self.depth)).collect(), self.gains
        )
        if self.folder:
            _append_trees(self.spark, wave, self.depth, self.folder)
        else:
            self.groups += wave.flatMap(partial(_compact_trees, self.depth)).collect()

    def model(self) -> Ensemble:
        groups = (
            list_tree_files(self.spark, self.folder) if self.folder else self.groups
        )
        return Ensemble(
            self.binning, groups, base_log_odds=None, gains=self.gains.tolist()
        )


def bootstrap_counts(shard: Shard, salts: np.ndarray) -> np.ndarray:
    """Return how many times each row appears in each tree's sample, given one salt per tree."""
    return pick(_POISSON_QUANTILES, shard.uniform(salts, _DRAW_BITS))


class _BaggedTreeBuilder(TreeBuilder):
    """Builder for a group of trees in one forest, each with its own bootstrap salt.

    With gradient ``-weight * label`` and hessian ``weight`` (the bootstrap weight), split gain is
    the decrease in Gini impurity, up to a constant, and a leaf's value is its positive rate.
    """

    def __init__(self, number: int, *settings):
        super().__init__(*settings)
        self.number = number
        self.split_gains = np.zeros(0)
        """The gain of each split, in the same order as the pairs of child nodes."""

    def down_to(self, depth: int) -> tuple[Trees, np.ndarray]:
        """Return the trees and feature gains as if training had stopped at ``depth``."""
        if depth >= self.trees.depth:
            return self.trees, self.gains
        # Nodes are numbered breadth-first, so the upper levels are a prefix of the node arrays.
        num_trees = self.trees.size
        left_children = self.trees.left
        level_start, level_end = 0, num_trees
        for _ in range(depth):
            internal_nodes = np.flatnonzero(
                left_children[:level_end] != np.arange(level_end)
            )
            level_start, level_end = level_end, num_trees + 2 * len(internal_nodes)
        upper_levels = (field[:level_start] for field in self.trees[2:])
        leaves = self._leaves(level_start, self.trees.value[level_start:level_end])
        trees = Trees(num_trees, depth, *map(np.concatenate, zip(upper_levels, leaves)))
        gains = self.split_gains[: len(internal_nodes)]
        return trees, np.bincount(trees.feature[internal_nodes], gains, len(self.gains))

    def may_split(self, sums: np.ndarray, depths: np.ndarray) -> np.ndarray:
        _, gradient, hessian = sums
        has_both_classes = (gradient < 0) & (-gradient < hessian)
        return super().may_split(sums, depths) & has_both_classes

    def histograms(
        self, block: Shard, columns: BinColumns | None = None
    ) -> Iterator[SparseHistogram]:
        """Yield partial histograms of the open nodes that sum to the block's full histogram."""
        columns = columns or BinColumns(block.bins)
        frontier = self.frontier()
        weights = bootstrap_counts(block, self.salts)
        samples = [np.flatnonzero(tree_weights > 0) for tree_weights in weights]
        entry_nodes = [
            columns.enter(self.trees, root, sample)
            for root, sample in enumerate(samples)
        ]
        weight_label_codes = list(map(pick, 2 * weights + block.label, samples))
        row_indices, entry_nodes, weight_label_codes = map(
            _concatenate, (samples, entry_nodes, weight_label_codes)
        )

        # Pack the three counts into one 64-bit word so a single scatter-add sums them all.
        weight, label = np.divmod(np.arange(2 * len(_POISSON_CDF)), 2)
        packed_counts = pick(
            1 | weight * label << _COUNT_BITS | weight << 2 * _COUNT_BITS,
            weight_label_codes,
        )
        chunk_capacity, chunk_ends = 2**_COUNT_BITS - len(_POISSON_CDF), []
        if (total_weight := (weight_label_codes // 2).sum()) > chunk_capacity:
            chunk_ends = np.searchsorted(
                np.cumsum(weight_label_codes // 2),
                np.arange(chunk_capacity, total_weight, chunk_capacity),
            )
        for chunk in zip(
            *(
                np.split(field, chunk_ends)
                for field in (row_indices, entry_nodes, packed_counts)
            )
        ):
            packed_sums = columns.sum_from(frontier, *chunk)
            nonzero_mask = packed_sums != 0
            counts = (
                packed_sums.compress(nonzero_mask)
                >> _COUNT_BITS * np.arange(3)[:, np.newaxis]
            )
            yield _compress_histogram(nonzero_mask, counts & (2**_COUNT_BITS - 1))

    def split_by(self, histogram: SparseHistogram) -> None:
        bitmask, counts = histogram
        cell_indices = np.flatnonzero(np.unpackbits(bitmask).view(bool))
        sums = counts * np.array([[1.0], [-1.0], [1.0]])
        *split_fields, gain, left_sums = self.frontier().best_splits(cell_indices, sums)
        self.split(*split_fields, gain, left_sums)
        self.split_gains = np.concatenate([self.split_gains, gain])


_BuilderBatch = list[_BaggedTreeBuilder]
"""A tree batch (``share``): the builders for the tree groups in one partition of a wave."""


def _build_training_block(
    view: int, held_out: int, partition_id: int, shards: Iterable[Shard]
) -> Iterator[tuple[int, Shard | None]]:
    """Yield the partition ID and a single block with one model's training rows and bins."""
    filtered_shards = [
        [field[shard.fold != held_out] for field in (shard.bins[view], *shard[1:])]
        for shard in shards
    ]
    yield partition_id, (
        Shard(*map(np.concatenate, zip(*filtered_shards))) if filtered_shards else None
    )


def _plant(
    salts: Sequence[np.ndarray], settings: tuple, group_ids: np.ndarray
) -> _BuilderBatch:
    return [
        _BaggedTreeBuilder(group_id, salts[group_id], *settings)
        for group_id in group_ids.tolist()
    ]


def _grow_wave(
    blocks: RDD,
    create_builders: Callable,
    tree_batches: Sequence[np.ndarray],
    has_unfinished: bool,
) -> RDD:
    """Train the tree batches until every tree is finished and return them as a cached RDD."""
    wave = blocks.context.parallelize(tree_batches, len(tree_batches)).map(
        create_builders
    )
    partition_by_group = {
        int(group_id): partition_id
        for partition_id, batch in enumerate(tree_batches)
        for group_id in batch
    }
    while has_unfinished:
        maybe_run_driver_gc(blocks.context)
        previous_rdd = wave
        wave = _grow_one_level(blocks, wave, partition_by_group)
        try:
            has_unfinished = (
                wave.map(
                    lambda share: sum(not builder.finished for builder in share)
                ).sum()
                > 0
            )
        finally:
            previous_rdd.unpersist()
        # Block until cleanup completes, because the next job registers the same shuffles again.
        wave.cleanShuffleDependencies(blocking=True)
    return wave


def _grow_one_level(blocks: RDD, wave: RDD, partition_by_group: dict[int, int]) -> RDD:
    """Grow the wave's trees by one level, keeping each tree group in its assigned partition."""
    records = wave.cartesian(blocks).flatMap(_build_histograms)
    partitioned_records = records.partitionBy(
        wave.getNumPartitions(), partition_by_group.get
    )
    return partitioned_records.mapPartitions(_apply_batch_splits).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _build_histograms(
    pair: tuple[_BuilderBatch, tuple[int, Shard | None]],
) -> Iterator[tuple]:
    """Yield histograms keyed by tree group ID. The first block's task also emits the builders."""
    prepare_for_short_tasks()
    builders, (partition_id, block) = pair
    columns = None if block is None else BinColumns(block.bins)
    for builder in builders:
        if partition_id == 0:
            yield builder.number, builder
        if block is not None and not builder.finished:
            yield from (
                (builder.number, histogram)
                for histogram in builder.histograms(block, columns)
            )


def _apply_batch_splits(pieces: Iterable[tuple]) -> Iterator[_BuilderBatch]:
    builders, histograms = {}, defaultdict(list)
    for group_id, payload in pieces:
        if isinstance(payload, _BaggedTreeBuilder):
            builders[group_id] = payload
        else:
            histograms[group_id].append(payload)
            if len(histograms[group_id]) == MAX_PENDING_HISTOGRAMS:
                histograms[group_id] = [_add(*histograms[group_id])]
    for group_id in list(histograms):
        builders[group_id].split_by(_add(*histograms.pop(group_id)))
    yield [builders[group_id] for group_id in sorted(builders)]


def _get_gains(depth: int, share: _BuilderBatch) -> list[np.ndarray]:
    return [builder.down_to(depth)[1] for builder in share]


def _compact_trees(depth: int, share: _BuilderBatch) -> list[Trees]:
    return [builder.down_to(depth)[0].compact(np.float32) for builder in share]


def _append_trees(spark: SparkSession, wave: RDD, depth: int, folder: str) -> None:
    """Append one Parquet file per tree batch to the table in ``folder``."""

    def serialize_trees(share: _BuilderBatch) -> tuple[bytes]:
        return (pickle.dumps(to_table(_compact_trees(depth, share), share[0].number)),)

    def deserialize_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pickled_table in batch["share"]:
                yield from pickle.loads(pickled_table.as_py()).to_batches()

    serialized_df = spark.createDataFrame(wave.map(serialize_trees), "share binary")
    serialized_df.mapInArrow(deserialize_trees, FOREST_SCHEMA).write.mode(
        "append"
    ).parquet(folder)


def _concatenate(parts: Sequence[np.ndarray]) -> np.ndarray:
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _compress_histogram(
    nonzero_mask: np.ndarray, counts: np.ndarray
) -> SparseHistogram:
    return np.packbits(nonzero_mask), counts.astype(
        np.min_scalar_type(counts.max(initial=0))
    )


def _add(*histograms: SparseHistogram) -> SparseHistogram:
    masks = [np.unpackbits(bitmask).view(bool) for bitmask, _ in histograms]
    nonzero_mask = np.logical_or.reduce(masks)
    cell_indices = np.flatnonzero(nonzero_mask)
    totals = np.zeros((3, len(cell_indices)), np.int64)
    for mask, (_, counts) in zip(masks, histograms):
        positions = np.flatnonzero(mask.take(cell_indices))
        for totals_row, counts_row in zip(totals, counts.astype(np.int64)):
            np.add.at(totals_row, positions, counts_row)
    return _compress_histogram(nonzero_mask, totals)

"""Aggregation passes over the training data, shared by multiple boosted models."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import zip_longest
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame

from usagerank.learning.binning import Binning
from usagerank.learning.shards import (
    SHARD_STORAGE,
    CellShard,
    Shard,
    count_cells,
    pack_cells,
    pack_shards,
)
from usagerank.learning.trees import Trees
from usagerank.runtime import (
    prepare_for_short_tasks,
    get_shared_dir,
    maybe_run_driver_gc,
)

Block = Shard | CellShard

# Below this many (row, model) pairs, task startup overhead exceeds the compute time.
MIN_PARTITION_WORK = 15_000
MAX_PARTITION_ROWS = 1_000_000

# Partial sums over sampled users are collected up to this total size to avoid a shuffle.
# Larger ones are reduced and finalized on the executors.
MAX_COLLECTED_BYTES = 8 << 20

# Finished trees are sent with every pass until the pass or pending-route limit is reached, and are
# then applied to the cached state.
PASSES_PER_UPDATE = 24
PENDING_ROUTES_PER_TASK = 250_000
UPDATES_PER_CHECKPOINT = 8


class AggregationRequest(NamedTuple):
    """Tables to aggregate over all rows, with a finalizer for each result.

    A table is an array or a bounded list of rows. Arrays are summed and lists are concatenated.
    """

    tables: Callable[[Block, np.ndarray], Iterable[np.ndarray | list]]
    """Computes partial tables from a block and the model's summed leaf values for its rows."""
    finishers: Sequence[Callable[[Any], Any]]
    numbers: float = math.inf
    """Total element count of the tables. If unknown, they are aggregated on the executors."""
    rows: Sequence[float] = ()
    """Estimated row count of each table, if the tables are lists of rows."""

    def followed_by(self, other: AggregationRequest) -> AggregationRequest:
        """Combine this request with ``other`` so that both run in a single pass."""
        tables = partial(_chain_tables, self.tables, other.tables)
        return AggregationRequest(
            tables, [*self.finishers, *other.finishers], self.numbers + other.numbers
        )


class ModelState(NamedTuple):
    """A model's index into a block's sets of bins (``view``) and its pending trees."""

    view: int
    trees: list[Trees]
    """Finished trees, appended by the learner and removed once applied to the cached state."""


class ShardPasses:
    """Runs aggregation passes over cached shards, with one Spark job per pass.

    Summed leaf values are cached alongside the rows. Lost partitions are recomputed from the last
    checkpoint.
    """

    def __init__(
        self,
        shards: RDD,
        models: Sequence[ModelState],
        rows: int,
        max_collected_bytes: int,
    ):
        self.models = models
        self.collected_bytes = max_collected_bytes
        self.applied: list[Broadcast] = []
        self.waiting_passes = self.updates = 0
        self.partitions = shards.getNumPartitions()
        self.task_rows = rows / self.partitions
        self.state = shards.map(partial(_start, len(models))).persist(SHARD_STORAGE)

    def total(self, requests: Mapping[int, AggregationRequest]) -> dict[int, list]:
        """Run one aggregation pass and return the finalized results, keyed by model index."""
        maybe_run_driver_gc(self.state.context)
        previous_state = self.state
        self._update_if_due()
        compute_tables = partial(_process_requests, dict(requests), self.models)
        tables = self.state.flatMap(compute_tables)
        finalize = partial(_finalize, _get_finalizers(requests))
        estimated_bytes = (
            8 * self.partitions * sum(request.numbers for request in requests.values())
        )
        try:
            if estimated_bytes <= self.collected_bytes:
                partial_sums = (
                    tables.mapPartitions(_sum_by_key).mapValues(_compress).collect()
                )
                sums = _sum_by_key(
                    (key, _decompress(table)) for key, table in partial_sums
                )
                return _group_by_model(map(finalize, sums))
            partition_by_key = _assign_partitions(requests, self.partitions)
            sums = tables.mapValues(_compress).reduceByKey(
                _add, max(partition_by_key.values()) + 1, partition_by_key.get
            )
            results_rdd = sums.mapValues(_decompress).map(finalize)
            results = results_rdd.collect()
            results_rdd.cleanShuffleDependencies()
            return _group_by_model(results)
        finally:
            if previous_state is not self.state:
                previous_state.unpersist()
                if self.state.isCheckpointed():
                    # Keep the last broadcast: the RDD's closure references it and is still
                    # serialized with every pass.
                    self._release_applied(keep=1)

    def close(self) -> None:
        self.state.unpersist()
        self._release_applied(keep=0)

    def _release_applied(self, keep: int) -> None:
        while len(self.applied) > keep:
            self.applied.pop(0).destroy()

    def _update_if_due(self) -> None:
        pending_routes = self.task_rows * sum(len(model.trees) for model in self.models)
        self.waiting_passes += 1
        if (
            self.waiting_passes < PASSES_PER_UPDATE
            and pending_routes < PENDING_ROUTES_PER_TASK
        ):
            return
        # Broadcast the trees. In the closure, they would stay in memory and be resent on every pass.
        self.applied.append(self.state.context.broadcast(self.models))
        self.state = self.state.map(
            partial(_update_state_from_broadcast, self.applied[-1])
        ).persist(SHARD_STORAGE)
        for model in self.models:
            model.trees.clear()
        self.waiting_passes, self.updates = 0, self.updates + 1
        if self.updates % UPDATES_PER_CHECKPOINT == 0:
            self.state.checkpoint()


def open_passes(
    rows: DataFrame,
    binnings: Sequence[Binning],
    models: Sequence[ModelState],
    samples_users: bool,
) -> ShardPasses:
    """Prepare the training rows for boosting.

    Without user sampling, trees cannot distinguish users with the same bins, label and fold. These
    are aggregated into one weighted row, so the cost of a pass scales with the number of distinct
    combinations. Histograms of such rows can be as large as the rows themselves, so they always
    stay on the executors.
    """
    spark = rows.sparkSession
    pack = pack_shards if samples_users else pack_cells
    get_shared_dir(spark)
    training_df = rows if samples_users else count_cells(rows, binnings)
    num_rows = training_df.count()
    max_useful_tasks = math.ceil(num_rows * len(models) / MIN_PARTITION_WORK)
    parallelism = min(spark.sparkContext.defaultParallelism, max_useful_tasks)
    num_partitions = max(2, parallelism, math.ceil(num_rows / MAX_PARTITION_ROWS))
    max_collected_bytes = MAX_COLLECTED_BYTES if samples_users else 0
    return ShardPasses(
        pack(training_df, binnings, num_partitions),
        models,
        num_rows,
        max_collected_bytes,
    )


def _assign_partitions(
    requests: Mapping[int, AggregationRequest], num_partitions: int
) -> dict[tuple[int, int], int]:
    """Assign each (model index, table index) key to the least loaded partition, largest first."""
    sizes = {
        (model_index, table_index): size
        for model_index, request in requests.items()
        for table_index, (_, size) in enumerate(
            zip_longest(request.finishers, request.rows, fillvalue=1)
        )
    }
    num_partitions = max(
        num_partitions, math.ceil(sum(sizes.values()) / MAX_PARTITION_ROWS)
    )
    load_heap = [(0, partition_id) for partition_id in range(num_partitions)]
    partition_by_key = {}
    for key in sorted(sizes, key=sizes.get, reverse=True):
        load, partition_by_key[key] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[key], partition_by_key[key]))
    return partition_by_key


def _chain_tables(
    first: Callable, second: Callable, block: Block, tree_sums: np.ndarray
) -> Iterator:
    yield from first(block, tree_sums)
    yield from second(block, tree_sums)


class _SparseTable(NamedTuple):
    """A table stored as its nonzero columns and a bitmask of their positions."""

    length: int
    mask: np.ndarray
    columns: np.ndarray


def _compress(table: np.ndarray | list) -> _SparseTable | list:
    if isinstance(table, list) or table.ndim < 2:
        return table
    nonzero_mask = table.any(axis=0)
    return _SparseTable(
        len(nonzero_mask),
        np.packbits(nonzero_mask),
        table.compress(nonzero_mask, axis=1),
    )


def _decompress(table: _SparseTable | np.ndarray | list) -> np.ndarray | list:
    if not isinstance(table, _SparseTable):
        return table
    return _add(np.zeros((len(table.columns), table.length)), table)


def _add(first: Any, second: Any) -> np.ndarray | list:
    total = _decompress(first)
    if not isinstance(second, _SparseTable):
        return total + second
    total[:, np.flatnonzero(np.unpackbits(second.mask))] += second.columns
    return total


def _sum_by_key(
    tables: Iterable[tuple[Any, np.ndarray]],
) -> Iterable[tuple[Any, np.ndarray]]:
    sums = defaultdict(int)
    for key, table in tables:
        sums[key] += table
    return sums.items()


def _add_trees(
    block: Block, tree_sums: np.ndarray, model_states: Sequence[ModelState]
) -> np.ndarray:
    return np.stack(
        [
            sum((tree.total(block.bins[view]) for tree in trees), sums)
            for sums, (view, trees) in zip(tree_sums, model_states)
        ]
    )


def _start(models: int, shard: Block) -> tuple[Block, np.ndarray]:
    return shard, np.zeros((models, len(shard.label)))


def _update_state(
    model_states: Sequence[ModelState], state: tuple[Block, np.ndarray]
) -> tuple[Block, np.ndarray]:
    shard, tree_sums = state
    return shard, _add_trees(shard, tree_sums, model_states)


def _update_state_from_broadcast(
    broadcast_models: Broadcast, state: tuple[Block, np.ndarray]
) -> tuple[Block, np.ndarray]:
    return _update_state(broadcast_models.value, state)


def _process_requests(
    requests: Mapping[int, AggregationRequest],
    model_states: Sequence[ModelState],
    state: tuple,
) -> Iterator[tuple]:
    prepare_for_short_tasks()
    return _compute_block_tables(
        requests, model_states, *_update_state(model_states, state)
    )


def _compute_block_tables(
    requests: Mapping[int, AggregationRequest],
    models: Sequence[ModelState],
    block: Block,
    tree_sums: np.ndarray,
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield the partial tables for one block, keyed by (model index, table index)."""
    for model_index, request in requests.items():
        model_block = block._replace(bins=block.bins[models[model_index].view])
        for table_index, table in enumerate(
            request.tables(model_block, tree_sums[model_index])
        ):
            yield (model_index, table_index), table


def _get_finalizers(
    requests: Mapping[int, AggregationRequest],
) -> dict[int, Sequence[Callable]]:
    return {model_index: request.finishers for model_index, request in requests.items()}


def _finalize(finalizers: Mapping[int, Sequence[Callable]], summed: tuple) -> tuple:
    (model_index, table_index), table = summed
    return (model_index, table_index), finalizers[model_index][table_index](table)


def _group_by_model(results: Iterable[tuple[tuple[int, int], Any]]) -> dict[int, list]:
    results_by_model = defaultdict(list)
    for (model_index, _), result in sorted(results, key=lambda entry: entry[0]):
        results_by_model[model_index].append(result)
    return results_by_model

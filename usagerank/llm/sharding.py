"""Sharding by vector bin packing with the dot-product heuristic (Panigrahy et al., 2011).

Each shard's capacity is an equal share of the total bytes, tokens and rows. Groups of rows are
assigned whole, largest first, to the shard that maximises the dot product of demand and remaining
capacity. Bytes take priority: a shard without enough free bytes is chosen only if none has enough.

A single greedy pass would run in one task. Instead, the few large groups are assigned first and the
rest are hashed into bounded-size buckets, each with its own share of every shard's capacity. Within
a bucket, groups are interleaved by dominant dimension so that all three fill at the same rate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from usagerank.operators.ordering import with_position
from usagerank.runtime import materialize
from usagerank.shipping import distribute_package

_DIMENSIONS = ("bytes", "tokens", "rows")
_ASSIGNMENT_SCHEMA = "group binary, shard int"

# A group is large if it exceeds 1/_LARGE_PARTS of a shard's capacity in any dimension, which bounds
# the number of large groups.
_LARGE_PARTS = 256


@dataclass(frozen=True)
class VectorPacking:
    """Packs rows into ``shards`` shards. Each task handles up to roughly ``lane_groups`` groups."""

    shards: int = 24
    lane_groups: int = 50_000

    def __post_init__(self) -> None:
        if min(self.shards, self.lane_groups) < 1:
            raise ValueError("shards and lane_groups must be at least 1")

    def assign(
        self, df: DataFrame, group: str, size: str, tokens: str, order: str
    ) -> DataFrame:
        """Assign each row a ``shard`` and a consecutive zero-based ``slot`` in it, by ``order``.

        Rows with the same ``group`` value, including null, share a shard. An oversized group
        overfills one shard, and the remaining load is balanced across the others. Null sizes and
        token counts are treated as 0. Shard assignment is independent of row order and partitioning;
        rows that tie on ``order`` get adjacent slots. Existing shard and slot columns are replaced
        and all others are preserved. Empty input returns no rows.
        """
        distribute_package(df.sparkSession)
        group_key = coalesce(unhex(md5(col(group).cast("string"))), lit(b""))
        row_stats = materialize(
            df.select(
                struct("*").alias("row"),
                group_key.alias("group"),
                coalesce(col(size).cast("long"), lit(0)).alias("bytes"),
                coalesce(col(tokens).cast("long"), lit(0)).alias("tokens"),
                lit(1).alias("rows"),
                col(order).alias("order"),
            )
        )
        groups = row_stats.groupBy("group").agg(
            *(F.sum(name).alias(name) for name in _DIMENSIONS)
        )
        assigned = materialize(
            row_stats.join(self._place(materialize(groups)), "group").select(
                "row", "shard", "order", monotonically_increasing_id().alias("tie")
            )
        )
        ranked = with_position(assigned, ["order", "tie"], ["shard"])
        passthrough_columns = [
            name for name in df.columns if name.lower() not in ("shard", "slot")
        ]
        return ranked.select(
            *(col("row")[name].alias(name) for name in passthrough_columns),
            "shard",
            (col("position") - 1).alias("slot"),
        )

    def _place(self, groups: DataFrame) -> DataFrame:
        """Compute ``(group, shard)`` assignments from each group's byte, token and row totals."""
        sums = [coalesce(F.sum(name), lit(0)) for name in _DIMENSIONS]
        num_groups, *totals = groups.agg(count("*"), *sums).first()
        capacity = np.maximum(totals, 1) / self.shards
        max_share = greatest(
            *(col(name) / limit for name, limit in zip(_DIMENSIONS, capacity))
        )
        is_large = max_share > 1 / _LARGE_PARTS

        def pack_large(table: pa.Table) -> pa.Table:
            return _pack_groups(
                table,
                capacity,
                np.ones((self.shards, len(_DIMENSIONS))),
                _order_largest_first,
            )

        large = groups.where(is_large)
        large_assignments = materialize(
            large.groupBy(lit("large")).applyInArrow(pack_large, _ASSIGNMENT_SCHEMA)
        )
        free_capacity = np.ones((self.shards, len(_DIMENSIONS)))
        for shard, *load in (
            large.join(large_assignments, "group").groupBy("shard").agg(*sums).collect()
        ):
            free_capacity[shard] -= load / capacity
        shares = np.column_stack(
            [_water_filling_shares(column) for column in free_capacity.T]
        )

        def pack_bucket(table: pa.Table) -> pa.Table:
            return _pack_groups(
                table,
                capacity,
                shares * _normalized_demands(table, capacity).sum(axis=0),
                _interleave_by_dimension,
            )

        bucket = pmod(xxhash64("group"), num_groups // self.lane_groups + 1)
        small_assignments = (
            groups.where(~is_large)
            .groupBy(bucket)
            .applyInArrow(pack_bucket, _ASSIGNMENT_SCHEMA)
        )
        return materialize(large_assignments.union(small_assignments))


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write assigned rows as Parquet, partitioned by shard and sorted by slot.

    A large shard may span multiple tasks and files. The output directory must not already exist.
    """
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _normalized_demands(groups: pa.Table, capacity: np.ndarray) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _DIMENSIONS]) / capacity


def _order_largest_first(demands: np.ndarray) -> np.ndarray:
    return np.argsort(-demands.sum(axis=1), kind="stable")


def _interleave_by_dimension(demands: np.ndarray) -> np.ndarray:
    """Order groups by proportionally interleaving one largest-first queue per dimension.

    Each group is queued under the dimension where its share of the total is largest. A single queue
    would put all short texts last, when the shards that still need rows have no byte capacity left.
    """
    order = _order_largest_first(demands)
    totals = demands.sum(axis=0)
    queues = (demands[order] / np.where(totals > 0, totals, 1)).argmax(axis=1)
    progress = np.zeros(len(order))
    for queue, length in enumerate(np.bincount(queues)):
        progress[queues == queue] = np.arange(1, length + 1) / (length + 1)
    return order[np.argsort(progress, kind="stable")]


def _pack_groups(
    groups: pa.Table,
    capacity: np.ndarray,
    free_capacity: np.ndarray,
    order_fn: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    """Greedily assign groups to shards, updating ``free_capacity`` in place.

    ``free_capacity`` has one row per shard, expressed as fractions of a single shard's capacity.
    """
    groups = groups.sort_by("group")
    demands = _normalized_demands(groups, capacity)
    free_bytes = free_capacity[:, 0]
    shards = np.zeros(len(groups), np.int32)
    for index in order_fn(demands):
        demand = demands[index]
        shard = (free_capacity @ demand).argmax()
        if free_bytes[shard] < demand[0]:
            is_eligible = free_bytes >= min(demand[0], free_bytes.max())
            shard = np.where(is_eligible, free_capacity @ demand, -np.inf).argmax()
        free_capacity[shard] -= demand
        shards[index] = shard
    return pa.table({"group": groups["group"], "shard": shards})


def _water_filling_shares(free_capacity: np.ndarray) -> np.ndarray:
    """Compute each shard's share of the remaining load, balancing shards by water-filling.

    Shards already above the target load get a negligible share.
    """
    sorted_free = np.sort(free_capacity)[::-1]
    slack = (
        (np.cumsum(sorted_free) - free_capacity.sum())
        / np.arange(1, len(free_capacity) + 1)
    ).max()
    allocation = np.maximum(free_capacity - slack, 1e-12)
    return allocation / allocation.sum()

"""An exact decision tree that evaluates every threshold of every feature.

Features are not binned. Rows are rounded and materialized once. At each level, map tasks aggregate
class counts by node, feature and value, and a single shuffle merges these counts into bounded-size
groups, where every threshold is evaluated. Only the best split per node is collected, so the data
sent to the driver is bounded by tree depth, regardless of user count or feature cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    struct,
    transform,
    when,
)

from usagerank.learning.base import NO_FOLD
from usagerank.learning.batches import rebatch, to_matrix
from usagerank.learning.binning import fit_binnings
from usagerank.learning.design import comparable, feature_name
from usagerank.learning.trees import GAIN_TOLERANCE, MIN_GAIN
from usagerank.operators.reshape import create_small_dataframe
from usagerank.runtime import materialize
from usagerank.shipping import distribute_package

# Limits each level to 65,536 splits, since they are collected and broadcast.
MAX_DEPTH = 17

# Target number of users per shuffle group. A group covers one feature, for either several small
# nodes or one value range of a large node.
PART_ROWS = 500_000

# Number of rows a task aggregates at a time.
BLOCK_ROWS = 100_000

ROOT = 1

_COUNTS_SCHEMA = (
    "feature long, bundle long, stretch long, slot array<int>, value array<double>, "
    "users array<int>, positives array<int>, users_below long, positives_below long, above double"
)
_CANDIDATES_SCHEMA = (
    "node long, feature long, threshold double, users long, positives long, drop double"
)


class Node(NamedTuple):
    """A tree node. Node k has left child 2k (value <= threshold) and right child 2k + 1."""

    number: int
    users: int
    positives: int
    feature: int | None = None
    threshold: float | None = None

    @property
    def depth(self) -> int:
        return self.number.bit_length() - 1


@dataclass(frozen=True)
class DecisionTree:
    """A fitted decision tree. It has no nodes if the training set was empty."""

    nodes: tuple[Node, ...]

    def route(self, rows: DataFrame) -> DataFrame:
        """Add a ``node`` column with the leaf each row reaches based on its ``features``."""
        rows = rows.withColumn("node", lit(ROOT).cast("long"))
        for depth in range(max((node.depth for node in self.nodes), default=0)):
            rows = _route_to_children(
                rows, [node for node in self.nodes if node.depth == depth]
            )
        return rows

    def describe(
        self, features: Sequence[str], eval_df: DataFrame, name: str
    ) -> DataFrame:
        """Return each node's split rule and training counts.

        The column given by ``name`` holds the number of ``eval_df`` rows that reach the node.
        """
        nodes_df = create_small_dataframe(
            eval_df.sparkSession,
            [(node.depth, *node) for node in self.nodes],
            "depth int, node long, users long, positives long, feature int, threshold double",
        )
        path = expr(f"transform(sequence(0, {MAX_DEPTH}), up -> shiftright(node, up))")
        leaf_counts_df = self.route(eval_df.select("features")).groupBy("node").count()
        path_counts_df = leaf_counts_df.withColumn("node", explode(path))
        node_counts_df = path_counts_df.groupBy("node").agg(
            F.sum("count").alias("reached")
        )
        return nodes_df.join(node_counts_df, "node", "left").select(
            "node",
            "depth",
            feature_name(features),
            "threshold",
            "users",
            "positives",
            (col("positives") / col("users")).alias("prob"),
            coalesce("reached", lit(0)).alias(name),
        )


@dataclass(frozen=True)
class ExactTree:
    """Exact decision tree trainer. A node with n users and p positives has impurity p(n - p)/n."""

    max_depth: int = 14
    min_leaf_rows: int = 10

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH or self.min_leaf_rows < 1:
            raise ValueError(
                f"max_depth must be 0 to {MAX_DEPTH}, and min_leaf_rows at least 1"
            )

    def grow(self, rows: DataFrame) -> DecisionTree:
        """Fit a tree on ``(features, label)``, greedily maximizing each split's impurity decrease.

        Thresholds are midpoints between adjacent feature values in a node. Ties are broken by
        lowest feature index, then lowest threshold.
        """
        distribute_package(rows.sparkSession)
        label = when(col("label").isin(0, 1), col("label").cast("int")).otherwise(-1)
        rounded_features = transform("features", comparable)
        rows = materialize(
            rows.select(label.alias("label"), rounded_features.alias("features"))
        )
        *root_counts, num_unlabelled = rows.selectExpr(
            "count(*)", "count_if(label = 1)", "count_if(label < 0)"
        ).first()
        root = Node(ROOT, *root_counts)
        num_ranges = math.ceil(root.users / PART_ROWS)
        cuts = (
            fit_binnings(rows, num_ranges, [NO_FOLD])[0].cuts if num_ranges > 1 else []
        )
        finished_nodes, level_nodes = [], [root] if root.users else []
        while open_nodes := [node for node in level_nodes if self._may_split(node)]:
            # Left-child counts exclude unlabelled rows, so they remain in the rightmost node's count.
            if (last_node := open_nodes[-1]).number == (2 << last_node.depth) - 1:
                open_nodes[-1] = last_node._replace(
                    users=last_node.users - num_unlabelled
                )
            search = _SplitSearch(finished_nodes, open_nodes, cuts, self.min_leaf_rows)
            splits = {
                split["node"]: split
                for split in self._best_splits(rows, search).collect()
            }
            parents, level_nodes = level_nodes, []
            for index, node in enumerate(parents):
                if split := splits.get(node.number):
                    _, feature, threshold, left_users, left_positives = split
                    parents[index] = node._replace(feature=feature, threshold=threshold)
                    right_counts = (
                        node.users - left_users,
                        node.positives - left_positives,
                    )
                    level_nodes.append(
                        Node(2 * node.number, left_users, left_positives)
                    )
                    level_nodes.append(Node(2 * node.number + 1, *right_counts))
            finished_nodes += parents
        return DecisionTree((*finished_nodes, *level_nodes))

    def _may_split(self, node: Node) -> bool:
        is_impure = 0 < node.positives < node.users
        return (
            is_impure
            and node.depth < self.max_depth
            and node.users >= 2 * self.min_leaf_rows
        )

    def _best_splits(self, rows: DataFrame, search: _SplitSearch) -> DataFrame:
        """Return the best split per node as ``(node, feature, threshold, users, positives)``.

        The counts refer to the left child.
        """
        candidates_df = (
            rows.mapInArrow(lambda batches: search.counts(batches), _COUNTS_SCHEMA)
            .groupBy("feature", "bundle", "stretch")
            .applyInArrow(lambda group: search.best_in(group), _CANDIDATES_SCHEMA)
        )
        return (
            candidates_df.withColumn(
                "greatest", F.max("drop").over(Window.partitionBy("node"))
            )
            .where(col("drop") >= col("greatest") * (1 - GAIN_TOLERANCE))
            .groupBy("node")
            .agg(
                F.min(struct("feature", "threshold", "users", "positives")).alias(
                    "split"
                )
            )
            .select("node", "split.*")
        )


class _SplitSearch:
    """Executor-side split search for one tree level.

    A slot is the index of an open node, in descending order of size. A bundle is a run of
    consecutive slots that are shuffled together.
    """

    def __init__(
        self,
        finished_nodes: Sequence[Node],
        open_nodes: Sequence[Node],
        cuts: Sequence[np.ndarray],
        min_leaf_rows: int,
    ):
        self.rules = [node for node in finished_nodes if node.feature is not None]
        self.depth = open_nodes[0].depth
        self.cuts = cuts
        self.min_leaf_rows = min_leaf_rows
        sorted_nodes = sorted(open_nodes, key=lambda node: -node.users)
        self.numbers, self.users, self.positives = np.array(
            [node[:3] for node in sorted_nodes]
        ).T
        # Sorting by descending size gives each large node its own bundle.
        bundle_ids = (np.cumsum(self.users) - self.users) // PART_ROWS
        self.first_slots = np.unique(bundle_ids, return_index=True)[1]
        self.is_large = self.users[self.first_slots] > PART_ROWS

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial class counts for each block of rows, with one row per shuffle group."""
        for block in rebatch(batches, BLOCK_ROWS):
            values = to_matrix(block["features"])
            slots = self._slots_of(values)
            active_rows = np.flatnonzero(slots >= 0)
            slots = slots[active_rows]
            labels = block["label"].to_numpy()[active_rows]
            for feature in range(values.shape[1] if len(active_rows) else 0):
                value_counts = _sum_by_slot_and_value(
                    slots, values[active_rows, feature], labels >= 0, labels == 1
                )
                yield pa.RecordBatch.from_pylist(
                    list(self._parts(feature, *value_counts))
                )

    def best_in(self, group: pa.Table) -> pa.Table:
        """Return each node's best valid splits within one shuffle group, including ties."""
        arrays = (
            group[name].combine_chunks()
            for name in ("slot", "value", "users", "positives")
        )
        slot, value, users, positives = _sum_by_slot_and_value(
            *(array.flatten().to_numpy() for array in arrays)
        )
        slot_starts = np.searchsorted(slot, slot)

        def accumulate_counts(counts: np.ndarray, offset_column: str) -> np.ndarray:
            cumulative = np.cumsum(counts)
            return (
                cumulative
                - (cumulative - counts)[slot_starts]
                + group[offset_column].to_numpy().sum()
            )

        left_users = accumulate_counts(users, "users_below")
        left_positives = accumulate_counts(positives, "positives_below")
        right_users = self.users[slot] - left_users
        imbalance = (
            left_positives * right_users
            - (self.positives[slot] - left_positives) * left_users
        )
        gain = (
            imbalance
            * imbalance
            / np.maximum(left_users * right_users * (left_users + right_users), 1)
        )
        gain[np.minimum(left_users, right_users) < self.min_leaf_rows] = 0
        max_gain = np.zeros(len(self.users))
        np.maximum.at(max_gain, slot, gain)
        best_indices = np.flatnonzero(
            (gain > MIN_GAIN) & (gain >= max_gain[slot] * (1 - GAIN_TOLERANCE))
        )

        next_value = np.append(value, np.fmin.reduce(group["above"].to_numpy()))[
            best_indices + 1
        ]
        midpoint = (value[best_indices] + next_value) / 2
        return pa.table(
            {
                "node": self.numbers[slot[best_indices]],
                "feature": np.full(len(best_indices), group["feature"][0].as_py()),
                # The midpoint of adjacent doubles can round up to the right child's value.
                "threshold": np.where(
                    midpoint < next_value, midpoint, value[best_indices]
                ),
                "users": left_users[best_indices].astype(np.int64),
                "positives": left_positives[best_indices].astype(np.int64),
                "drop": gain[best_indices],
            }
        )

    def _slots_of(self, values: np.ndarray) -> np.ndarray:
        """Return the slot of the open node each row reaches, or -1 if there is none."""
        size = 2 << self.depth
        feature = np.zeros(size, np.intp)
        threshold = np.zeros(size)
        slots = np.full(size, -1)
        for node in self.rules:
            feature[node.number], threshold[node.number] = node.feature, node.threshold
        slots[self.numbers] = np.arange(len(self.numbers))
        # Rows that reach a leaf keep descending, but no node below a leaf is open, so they get -1.
        row_indices = np.arange(len(values))
        node_ids = np.full(len(values), ROOT)
        for _ in range(self.depth):
            node_ids = 2 * node_ids + ~(
                values[row_indices, feature[node_ids]] <= threshold[node_ids]
            )
        return slots[node_ids]

    def _parts(
        self, feature: int, slot: np.ndarray, value: np.ndarray, *counts: np.ndarray
    ) -> Iterator[dict]:
        """Split one feature's counts into shuffle groups by bundle and value range (``stretch``).

        Each record also includes the cumulative counts below its range and the next value above it.
        """
        slot, users, positives = (array.astype(np.int32) for array in (slot, *counts))
        cumulative = np.cumulative_sum(
            np.stack([users, positives]), axis=1, include_initial=True
        )
        bundle_bounds = [*np.searchsorted(slot, self.first_slots), len(slot)]
        for bundle_id, (start, end) in enumerate(pairwise(bundle_bounds)):
            cuts = self.cuts[feature] if self.is_large[bundle_id] else []
            range_bounds = [
                start,
                *(start + np.searchsorted(value[start:end], cuts, "right")),
                end,
            ]
            for range_id, (low, high) in enumerate(
                pairwise(range_bounds) if start < end else ()
            ):
                users_below, positives_below = (
                    cumulative[:, low] - cumulative[:, start]
                ).tolist()
                yield {
                    "feature": feature,
                    "bundle": bundle_id,
                    "stretch": range_id,
                    "slot": slot[low:high],
                    "value": value[low:high],
                    "users": users[low:high],
                    "positives": positives[low:high],
                    "users_below": users_below,
                    "positives_below": positives_below,
                    "above": value[high] if high < end else math.nan,
                }


def _sum_by_slot_and_value(
    slots: np.ndarray, values: np.ndarray, *weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (slot, value) pairs in ascending order, with their summed weights."""
    unique_values, ranks = np.unique(values, return_inverse=True)
    packed_keys, key_indices = np.unique(
        slots.astype(np.int64) << 32 | ranks, return_inverse=True
    )
    sums = (np.bincount(key_indices, weight) for weight in weights)
    return packed_keys >> 32, unique_values[packed_keys & 0xFFFFFFFF], *sums


def _route_to_children(rows: DataFrame, level_nodes: Sequence[Node]) -> DataFrame:
    """Route rows in this level's split nodes to their child nodes, leaving other rows unchanged."""
    splits = [
        (n.number, n.feature, n.threshold) for n in level_nodes if n.feature is not None
    ]
    splits_df = create_small_dataframe(
        rows.sparkSession, splits, "node long, _feature int, _threshold double"
    )
    goes_right = comparable(get("features", "_feature")) > col("_threshold")
    child_id = coalesce(2 * col("node") + goes_right.cast("long"), "node")
    routed_df = rows.join(broadcast(splits_df), "node", "left").withColumn(
        "node", child_id
    )
    return routed_df.select(*rows.columns)

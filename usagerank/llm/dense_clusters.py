"""Counting the links within clusters of embeddings, which are too many to list.

A cluster is cut into rings by the angle to one of its members. By the triangle inequality, two
rings near that member are linked throughout, and two rings far from each other not at all. Only the
other pairs of rings are compared, so a tight cluster takes linear work however large it is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    min_by,
)

from usagerank.llm import arrays, components
from usagerank.operators.ordering import with_position
from usagerank.operators.skew import lookup_join
from usagerank.runtime import materialize

_ANGLE_TOLERANCE = 1e-6
_CHUNK_ROWS = 256

# Number of vector elements that count as one row when estimating broadcast size.
_VALUES_PER_ROW = 16


def count_cluster_links(
    members: DataFrame, threshold: float, rows_per_ring: int
) -> DataFrame:
    """Return link summaries for materialized classes with ``vector``, ``cluster`` and ``root``."""
    pivot = min_by("vector", "first_id").alias("pivot")
    pivots = materialize(members.groupBy("cluster").agg(pivot))
    num_values = pivots.agg(F.sum(F.size("pivot") + _VALUES_PER_ROW)).first()[0]
    with_pivots = lookup_join(
        members, pivots, ["cluster"], table_size=num_values // _VALUES_PER_ROW
    )
    angle = arrow_udf(_angles, "double")("vector", "pivot").alias("angle")
    member_columns = ["cluster", "fingerprint", "first_id", "copies", "root"]
    angles = materialize(with_pivots.select(*member_columns, angle))
    ordered = with_position(angles, ["angle", "fingerprint"], ["cluster"])
    ring_members = materialize(
        ordered.selectExpr(
            *member_columns, "angle", f"(position - 1) div {rows_per_ring} ring"
        )
    )
    pairs = _ring_pairs(ring_members, math.acos(threshold))

    fully_linked_totals = (
        pairs.where("whole")
        .groupBy("cluster", "ring")
        .agg(
            F.sum("copies").alias("linked"),
            count_if(col("ring") == col("other")).alias("own"),
        )
    )
    fully_linked_summaries = ring_members.join(
        fully_linked_totals, ["cluster", "ring"]
    ).selectExpr("fingerprint", "first_id", "root", "linked - own * copies AS links")

    def compare_rings(rows: pa.Table) -> pa.Table:
        summary = rows.select(["fingerprint", "first_id", "root"])
        return summary.append_column("links", [_links_between_rings(rows, threshold)])

    candidates = (
        ring_members.join(members.select("fingerprint", "vector"), "fingerprint")
        .join(
            pairs.where("NOT whole").select("cluster", "ring", "other"),
            ["cluster", "ring"],
        )
        .withColumns({"low": least("ring", "other"), "high": greatest("ring", "other")})
    )
    by_ring_pair = candidates.groupBy("cluster", "low", "high")
    return fully_linked_summaries.union(
        by_ring_pair.applyInArrow(compare_rings, components.LINK_SUMMARY_SCHEMA)
    )


def normalize_vectors(list_array: pa.Array) -> np.ndarray:
    """Return L2-normalized float64 vectors, rescaling first to avoid overflow when squaring."""
    vectors = arrays.lists_to_matrix(list_array).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _ring_pairs(ring_members: DataFrame, max_angle: float) -> DataFrame:
    """Return ``(ring, other)`` pairs within ``max_angle``; ``whole`` flags fully linked pairs."""
    rings = materialize(
        ring_members.groupBy("cluster", "ring").agg(
            F.min("angle").alias("inner"),
            F.max("angle").alias("outer"),
            F.sum("copies"),
        )
    )
    other_rings = rings.toDF("cluster", "other", "other_inner", "other_outer", "copies")
    last_rings = rings.groupBy("cluster").agg(F.max("ring").alias("last"))
    gap = greatest(col("inner") - col("other_outer"), col("other_inner") - col("outer"))
    return materialize(
        rings.join(last_rings, "cluster")
        .withColumn("other", explode(expr("sequence(0L, last)")))
        .join(other_rings, ["cluster", "other"])
        .where(gap <= max_angle + _ANGLE_TOLERANCE)
        .withColumn(
            "whole", col("outer") + col("other_outer") <= max_angle - _ANGLE_TOLERANCE
        )
        .select("cluster", "ring", "other", "copies", "whole")
    )


def _angles(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(vectors).to_numpy()
    angles = np.zeros(len(vectors))
    for size in np.unique(sizes):
        unit_vectors, unit_pivots = (
            normalize_vectors(column.filter(sizes == size))
            for column in (vectors, pivots)
        )
        angles[sizes == size] = np.arccos(
            np.clip(np.einsum("ij,ij->i", unit_vectors, unit_pivots), -1, 1)
        )
    return pa.array(angles)


def _links_between_rings(rows: pa.Table, threshold: float) -> np.ndarray:
    unit_vectors = normalize_vectors(rows["vector"])
    copies = rows["copies"].to_numpy()
    ring_ids = rows["ring"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    inner_idx = np.flatnonzero(ring_ids == ring_ids.min())
    outer_idx = np.flatnonzero(ring_ids == ring_ids.max())
    outer_matrix = unit_vectors[outer_idx].T
    for start in range(0, len(inner_idx), _CHUNK_ROWS):
        chunk_idx = inner_idx[start : start + _CHUNK_ROWS]
        is_linked = unit_vectors[chunk_idx] @ outer_matrix >= threshold
        if len(inner_idx) == len(rows):
            is_linked &= chunk_idx[:, None] < outer_idx
        link_counts[chunk_idx] += is_linked @ copies[outer_idx]
        link_counts[outer_idx] += copies[chunk_idx] @ is_linked
    return link_counts

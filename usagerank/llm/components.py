"""Group linked rows into near-duplicate clusters using connected components.

Exact duplicates share a ``fingerprint`` and are compared once, under their smallest id. Instead of
emitting every link it finds, a task emits each row's link count and one edge to the row's
task-local root. Spark then merges those edges into connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from usagerank.runtime import materialize, new_run_dir
from usagerank.sources.tables import materialize_table

FINGERPRINT_TYPE = "struct<high: long, low: long>"
LINK_SUMMARY_SCHEMA = (
    f"fingerprint {FINGERPRINT_TYPE}, first_id long, root long, links long"
)


def store_step(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result of a long join chain as a table in the shared directory.

    A checkpoint would inherit the plan's size estimate. Each join multiplies these estimates until
    they are so large that query planning takes minutes. Writing a table resets the statistics.
    """
    return materialize_table(rows, new_run_dir(rows.sparkSession, "step"))


def local_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``count`` in-memory nodes with the smallest node in its component."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def summarize_links(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Summarize links among ``rows (fingerprint, first_id, copies)`` as ``LINK_SUMMARY_SCHEMA``."""
    copies = rows["copies"].to_numpy()
    ids = rows["first_id"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = local_connected_components(len(rows), left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    summary = {
        "fingerprint": rows["fingerprint"],
        "first_id": ids,
        "root": min_ids[roots],
    }
    return pa.table({**summary, "links": link_counts}).filter(link_counts > 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-root node in a two-column edge list.

    A component is identified by its root, the smallest node. In each iteration, every node takes
    its smallest neighbour as parent and every edge is rewired to its endpoints' parents. This
    halves path lengths, never adds edges, and uses only partial aggregates and joins whose skewed
    keys Spark can split.
    """
    edges = _materialize_canonical_edges(edges)
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        low_parents = parents.select(
            col("high").alias("low"), col("parent").alias("above_low")
        )
        is_parent_edge = col("low") == col("parent")
        rewired_edges = materialize(
            edges.join(parents, "high")
            .join(low_parents, "low", "left")
            .select(
                when(is_parent_edge, col("high")).otherwise(col("parent")).alias("one"),
                coalesce("above_low", "low").alias("other"),
                (is_parent_edge & col("above_low").isNull()).alias("settled"),
            )
        )
        if rewired_edges.where(~col("settled")).count() == 0:
            return edges.toDF("node", "component")
        edges = _materialize_canonical_edges(rewired_edges.drop("settled"))


def assign_components(
    df: DataFrame, exact_groups: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``df (id, fingerprint, ...)``.

    ``exact_groups`` has ``first_id`` and ``copies`` for each fingerprint. Rows with a null
    fingerprint have no links.
    """
    summaries = materialize(summaries)
    components = connected_components(summaries.select("first_id", "root"))
    link_counts = summaries.groupBy("fingerprint").agg(F.sum("links").alias("links"))
    linked_groups = materialize(
        exact_groups.select("fingerprint", "first_id", "copies")
        .join(link_counts, "fingerprint", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "fingerprint",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("component", "first_id").alias("component_id"),
        )
        .where(col("n_links") > 0)
    )
    return (
        df.join(linked_groups, "fingerprint", "left")
        .fillna({"n_links": 0})
        .withColumn("component_id", coalesce("component_id", "id"))
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
    )


def _materialize_canonical_edges(edges: DataFrame) -> DataFrame:
    """Materialize the edges as deduplicated ``(high, low)`` pairs, dropping self-loops."""
    return store_step(
        edges.select(
            greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
        )
        .where(col("high") > col("low"))
        .distinct()
    )

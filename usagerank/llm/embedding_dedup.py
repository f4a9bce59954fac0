"""Detect near-duplicate embeddings with a forest of random-projection spill trees.

Each node splits its vectors at their median along a random direction, and those nearest the median
spill into both children (Liu et al., NIPS 2004). Vectors within a leaf are compared by exact cosine
similarity. Median splits keep the trees balanced even when all vectors have similar directions.

Only the top levels of a tree require a shuffle. A few top-level trees (*trunks*) partition a large
group into *cells* that each fit into one task, which builds the cell's many subtrees in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log,
    percentile,
    pmod,
    struct,
    when,
    xxhash64,
)

from usagerank.llm import arrays, components
from usagerank.llm.dense_clusters import count_cluster_links, normalize_vectors
from usagerank.llm.spill_trees import SpillTrees
from usagerank.llm.vectors import is_finite
from usagerank.operators.skew import HeavyKeys, lookup_join
from usagerank.runtime import materialize
from usagerank.shipping import distribute_package

_ENDPOINT_COLUMNS = ["fingerprint", "first_id", "copies"]
_ENDPOINT_TYPE = (
    f"struct<fingerprint: {components.FINGERPRINT_TYPE}, first_id: long, copies: long>"
)
_CELL_SIZE_COLUMNS = ["cell", "dimensions", "count", "levels"]
_NO_HEAVY_CELLS = HeavyKeys(("cell",), ())


@dataclass(frozen=True)
class ProjectionForest:
    """Links vectors in the same group whose cosine similarity is at least ``threshold``.

    ``spill`` is the fraction of a node's vectors sent to both children. A cell holds up to about
    ``cell_values`` vector elements, and a leaf up to about ``leaf_rows`` vectors. Trunk medians are
    estimated from about ``sample_rows`` vectors per node, then used to route all vectors. Dense
    clusters are compared in tiles of ``tile_rows`` rows.

    The number of trunks is chosen so that a pair exactly at the threshold shares a cell with
    probability ``recall``. The number of trees per cell, at least ``min_trees``, is chosen to find
    the pair in that cell with the same probability. Both probabilities are estimated from the data,
    and both counts are capped at ``max_trees``.
    """

    threshold: float = 0.93
    recall: float = 0.99
    spill: float = 0.04
    min_trees: int = 16
    max_trees: int = 512
    leaf_rows: int = 16
    tile_rows: int = 2048
    cell_values: int = 1 << 22
    sample_rows: int = 2048
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and 0 <= self.spill <= 0.5
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and spill up to 0.5"
            )
        if not 1 <= self.min_trees <= self.max_trees or self.leaf_rows < 2:
            raise ValueError(
                "there must be at least one tree, and room for two rows in a leaf"
            )

    def link(
        self,
        embeddings: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        group: str | None = None,
    ) -> DataFrame:
        """Return the integer id, ``n_links``, ``component_id`` and ``kept`` for every input row.

        ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in the
        connected component, and ``kept`` marks that row. Only vectors with the same length and
        ``group`` are compared. A row has no links if its id, group or vector is null, or if the
        vector is empty, all zeros or contains a null or non-finite value. Duplicate rows count as
        copies of each other. Different vectors with the same id are compared separately, but the
        shared id can merge their components. Other columns are ignored, and empty input returns no
        rows.
        """
        distribute_package(embeddings.sparkSession)
        rows = embeddings.select(
            col(id_column).cast("long").alias("id"),
            (col(group) if group else lit(0)).alias("group"),
            col(vector_column).alias("vector"),
        ).withColumn("fingerprint", _fingerprint())
        classes = materialize(
            rows.dropna(subset="fingerprint")
            .groupBy("fingerprint", "group", "vector")
            .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
            .withColumn("dimensions", F.size("vector"))
            .withColumn("cell", xxhash64("group", "dimensions"))
        )

        def search_cell(cell: pa.Table) -> pa.Table:
            return self._search_cell(cell)

        cells = self._cells(classes).groupBy("group", "dimensions", "cell")
        edges = cells.applyInArrow(
            search_cell, f"one {_ENDPOINT_TYPE}, other {_ENDPOINT_TYPE}, dense boolean"
        )
        summaries = self._count_links(classes, materialize(edges.distinct()))
        labelled = components.assign_components(
            rows.select("id", "fingerprint"), classes, summaries
        )
        return labelled.select(
            col("id").alias(id_column), "n_links", "component_id", "kept"
        )

    @property
    def _trees(self) -> SpillTrees:
        return SpillTrees(self.threshold, self.spill, self.leaf_rows)

    def _cells(self, classes: DataFrame) -> DataFrame:
        """Return one row per duplicate class and assigned ``cell``. Small groups are not split."""
        cell_capacity = greatest(
            self.cell_values / col("dimensions"), lit(self.leaf_rows)
        )
        levels = ceil(log(cell_capacity / count("*")) / math.log(self._trees.shrinkage))
        group_sizes = classes.groupBy("cell", "dimensions").agg(count("*"), levels)
        large_groups = materialize(
            group_sizes.toDF(*_CELL_SIZE_COLUMNS).where("levels > 0")
        )
        num_groups, depth = large_groups.agg(count("*"), F.max("levels")).first()
        if not num_groups:
            return classes

        def plan_trunks(sample: pa.Table) -> pa.Table:
            return sample.select(_CELL_SIZE_COLUMNS)[:1].append_column(
                "trunks", [[self._trunks(sample)]]
            )

        def join_classes(lookup: DataFrame, how: str = "inner") -> DataFrame:
            return lookup_join(
                classes, lookup, ["cell", "dimensions"], how, table_size=num_groups
            )

        samples = (
            join_classes(large_groups)
            .where(self._is_sampled(0))
            .groupBy("cell", "dimensions")
        )
        plans = materialize(
            samples.applyInArrow(
                plan_trunks, f"{large_groups.schema.toDDL()}, trunks long"
            )
        )
        trunk_rows = join_classes(plans).withColumn(
            "trunk", explode(expr("sequence(1L, trunks)"))
        )
        project_udf = arrow_udf(
            lambda *columns: self._project(*columns), "array<double>"
        )
        root_columns = {
            "sides": project_udf("vector", "trunk", "levels"),
            "cell": xxhash64("cell", "trunk"),
        }
        sample = trunk_rows.where(self._is_sampled(col("levels") - 1)).withColumns(
            root_columns
        )
        assignments = self._descend(
            trunk_rows.withColumns(root_columns), sample.drop("vector"), depth
        )
        return join_classes(large_groups, "left_anti").unionByName(
            assignments.select(*classes.columns)
        )

    def _descend(
        self, assignments: DataFrame, sample: DataFrame, depth: int
    ) -> DataFrame:
        """Fit each level's split points on the sample, then route both inputs to the child nodes."""
        quantiles = [1 - self._trees.shrinkage, self._trees.shrinkage]
        for level in range(depth):
            # Add jitter to break ties, or scalar multiples of a vector would all go to the same child.
            projection = (
                get("sides", level) + xxhash64("fingerprint", "cell") * 2.0**-93
            )
            sample = materialize(sample.where(col("levels") > level))
            nodes = sample.where(self._is_sampled(level)).groupBy("cell")
            splits = components.store_step(
                nodes.agg(percentile(projection, quantiles).alias("cuts"))
            )
            children = array(
                when(isnull("cuts"), col("cell")),
                when(projection <= col("cuts")[1], xxhash64("cell", lit(0))),
                when(projection > col("cuts")[0], xxhash64("cell", lit(1))),
            )
            num_splits = splits.count()
            assignments, sample = (
                lookup_join(
                    df, splits, ["cell"], heavy=_NO_HEAVY_CELLS, table_size=num_splits
                )
                .withColumn("cell", explode(array_compact(children)))
                .drop("cuts")
                for df in (assignments, sample)
            )
        return assignments

    def _is_sampled(self, level: Column | int) -> Column:
        node_rows = col("count") * F.pow(self._trees.shrinkage, level)
        return (
            pmod("fingerprint.high", lit(1 << 53)) / 2.0**53 * node_rows
            < self.sample_rows
        )

    def _trunks(self, sample: pa.Table) -> int:
        """Estimate how many trunks a group needs from the probe recall of trees built on a sample."""
        unit_vectors = normalize_vectors(_shuffle_deterministically(sample)["vector"])
        levels = sample["levels"][0].as_py()
        rng = np.random.default_rng(self.seed)
        if not (depth := min(levels, self._trees.depth_for(len(unit_vectors)))):
            return self.min_trees
        probe_recall = np.mean(
            [
                self._trees.grow(unit_vectors, depth, rng)[1]
                for _ in range(self.min_trees)
            ]
        )
        trunk_recall = np.clip(probe_recall ** (levels / depth), 1e-9, self.recall)
        return min(
            math.ceil(math.log1p(-self.recall) / math.log1p(-trunk_recall)),
            self.max_trees,
        )

    def _project(
        self, vectors: pa.Array, trunks: pa.Array, levels: pa.Array
    ) -> pa.Array:
        """Project each vector onto the random direction for each level of its trunk."""
        projection_keys = np.column_stack([pc.list_value_length(vectors), trunks])
        projections = np.zeros((len(vectors), levels.to_numpy().max()))
        for size, trunk in np.unique(projection_keys, axis=0):
            mask = (projection_keys == (size, trunk)).all(axis=1)
            normals = np.random.default_rng([self.seed, trunk]).normal(
                size=(projections.shape[1], size)
            )
            projections[mask] = normalize_vectors(vectors.filter(mask)) @ normals.T
        return arrays.matrix_to_lists(projections)

    def _search_cell(self, cell: pa.Table) -> pa.Table:
        """Return links outside clusters, plus ``dense`` edges from cluster roots to their members."""
        cell, rng = _shuffle_deterministically(cell), np.random.default_rng(self.seed)
        tree_counts = range(self.min_trees, self.max_trees + 1)
        links = self._trees.find_links(
            normalize_vectors(cell["vector"]), self.recall, tree_counts, rng
        )
        members = np.flatnonzero(links.roots != np.arange(len(cell)))
        src, dst = np.hstack([links.pairs, [links.roots[members], members]])
        endpoints = pa.StructArray.from_arrays(
            [cell[name].combine_chunks() for name in _ENDPOINT_COLUMNS],
            _ENDPOINT_COLUMNS,
        )
        is_dense = np.arange(len(src)) >= links.pairs.shape[1]
        return pa.table(
            {
                "one": endpoints.take(src),
                "other": endpoints.take(dst),
                "dense": is_dense,
            }
        )

    def _count_links(self, classes: DataFrame, edges: DataFrame) -> DataFrame:
        """Return link summaries that count each link once, even if several cells found it."""
        dense_edges = edges.where("dense").selectExpr(
            "one.first_id AS one", "other.first_id AS other"
        )
        if dense_edges.isEmpty():
            return _to_link_summaries(edges)
        component_ids = components.connected_components(dense_edges)
        clusters = materialize(
            component_ids.union(
                component_ids.select("component", "component").distinct()
            )
        )
        roots = clusters.toDF("first_id", "root")
        members = lookup_join(
            classes, roots, ["first_id"], "inner", table_size=clusters.count()
        )
        members = members.withColumn("cluster", xxhash64("root", "cell"))
        sparse_edges = edges.where("NOT dense")
        for endpoint in ("one", "other"):
            endpoint_roots = clusters.toDF(f"{endpoint}_id", f"{endpoint}_root")
            sparse_edges = sparse_edges.join(
                endpoint_roots,
                col(f"{endpoint}.first_id") == col(f"{endpoint}_id"),
                "left",
            )
        external_edges = sparse_edges.where("(one_root = other_root) IS NOT TRUE")
        cluster_summaries = count_cluster_links(
            materialize(members), self.threshold, self.tile_rows
        )
        return _to_link_summaries(external_edges).union(cluster_summaries)


def _to_link_summaries(links: DataFrame) -> DataFrame:
    def summarize_endpoint(endpoint: str, neighbour: str) -> Column:
        key_fields = f"{endpoint}.fingerprint, {endpoint}.first_id"
        return expr(
            f"struct({key_fields}, {neighbour}.first_id AS root, {neighbour}.copies AS links)"
        )

    return links.select(
        inline(
            array(
                summarize_endpoint("one", "other"), summarize_endpoint("other", "one")
            )
        )
    )


def _shuffle_deterministically(classes: pa.Table) -> pa.Table:
    """Sort by fingerprint for a pseudo-random order that is stable across cells and retries."""
    return classes.take(pc.sort_indices(pc.struct_field(classes["fingerprint"], "low")))


def _fingerprint() -> Column:
    """Return a 128-bit hash of the group and vector, or null for a row that cannot be linked."""
    is_valid_vector = is_finite("vector") & exists("vector", lambda value: value != 0)
    halves = (
        xxhash64(lit(half), "group", "vector").alias(half) for half in ("high", "low")
    )
    has_keys = col("id").isNotNull() & col("group").isNotNull()
    return when(
        has_keys & is_valid_vector, struct(*halves).cast(components.FINGERPRINT_TYPE)
    )

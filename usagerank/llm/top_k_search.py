"""Exact top-k inner-product search using norm buckets (Teflioudi et al., SIGMOD 2015).

Candidates are partitioned by descending norm into pages of bounded size, and queries are
hash-partitioned into blocks of bounded size. Every block first searches the highest-norm page,
which gives each query a score threshold. A query is then joined only to the pages whose norms are
large enough to reach that threshold, and pages that no query needs are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from usagerank.llm import arrays
from usagerank.llm.norm_buckets import (
    MIN_SQUARED_NORM,
    TOLERANCE,
    TopKScores,
    Vectors,
    lowest_score,
    search_page,
)
from usagerank.operators.skew import lookup_join
from usagerank.runtime import materialize
from usagerank.shipping import distribute_package

# Cells per doubling in the log-scale norm histogram, which has under 70,000 cells in total.
_GRID_CELLS = 64
_QUERY_KEYS = ["query_id", "variant"]
_BLOCK_KEYS = ["dimensions", "page", "block"]


@dataclass(frozen=True)
class NormBucketSearch:
    """Finds the top ``k`` inner products for each query.

    Each task holds about ``task_values`` numeric values for candidates, and as many again for
    queries and their results. It searches its candidates in buckets of ``bucket_rows`` rows.
    """

    k: int = 20
    bucket_rows: int = 1024
    task_values: int = 1 << 22

    def __post_init__(self) -> None:
        if min(self.k, self.bucket_rows, self.task_values) < 1:
            raise ValueError("k, bucket_rows and task_values must be at least 1")

    def search(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        skip_own: bool = True,
    ) -> DataFrame:
        """Return ``query_id``, a 1-based ``rank``, the candidate's integer id and its ``score``.

        Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all.
        ``skip_own`` excludes candidates with the query's id. If both sides are integer vectors,
        scores are exact longs that saturate on overflow; otherwise they are doubles.

        Only vectors of the same dimension are compared. Zero and empty vectors score 0. A row is
        dropped if its id, its vector or any component is null, or if its squared norm is not
        finite. Duplicate candidates are ranked separately. Duplicate queries are deduplicated, but
        different vectors that share an id are searched independently. Other columns are ignored,
        and the result is empty if either input is empty.
        """
        distribute_package(candidates.sparkSession)
        dtypes = (
            df.schema[vector].dataType.elementType for df in (queries, candidates)
        )
        score_type = (
            "long"
            if all(isinstance(dtype, IntegralType) for dtype in dtypes)
            else "double"
        )
        paged_candidates, pages = self._pages(
            _vectors_with_norms(candidates, id_column, vector)
        )
        query_blocks = self._blocks(
            _vectors_with_norms(queries, id_column, vector), pages
        )

        null_threshold = {
            "bar": lit(None).cast(score_type),
            "bar_id": lit(None).cast("long"),
        }
        initial_probes = query_blocks.withColumns(
            {"page": lit(0).cast("long"), **null_threshold}
        )
        initial_top_k = materialize(
            self._ranked(self._meet(initial_probes, paged_candidates, skip_own))
        )
        thresholds = initial_top_k.where(col("rank") == self.k).selectExpr(
            *_QUERY_KEYS, "score bar", "id bar_id"
        )
        remaining_probes = _join_candidate_pages(
            materialize(query_blocks.join(thresholds, _QUERY_KEYS, "left")), pages
        )
        matches = initial_top_k.drop("rank").union(
            self._meet(remaining_probes, paged_candidates, skip_own)
        )
        return self._ranked(matches).select(
            "query_id", "rank", col("id").alias(id_column), "score"
        )

    def _pages(self, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the candidates with their ``page``, and each page's upper norm bound ``longest``.

        Page boundaries come from a histogram of norms, which avoids shuffling vectors to sort them.
        Rows within a cell are distributed by id hash, even when many share the same norm.
        """
        binned = candidates.withColumn("cell", floor(log2("length") * _GRID_CELLS))
        dimension_window = Window.partitionBy("dimensions")
        num_tasks = 2 * candidates.sparkSession.sparkContext.defaultParallelism
        target_rows = greatest(
            ceil(F.sum("count").over(dimension_window) / num_tasks),
            lit(self.bucket_rows),
        )
        cells = materialize(
            binned.groupBy("dimensions", "cell")
            .agg(count("*").alias("count"), F.max("length").alias("longest"))
            .withColumn(
                "stop", F.sum("count").over(dimension_window.orderBy(desc("cell")))
            )
            .withColumn("page_rows", least(target_rows, self._rows_per_task(lit(1))))
        )
        page_range = expr(
            "sequence((stop - count) div page_rows, (stop - 1) div page_rows)"
        )
        pages = (
            cells.withColumn("page", explode(page_range))
            .groupBy("dimensions", "page")
            .agg(F.max("longest").alias("longest"))
        )
        joined = lookup_join(
            binned, cells, ["dimensions", "cell"], table_size=cells.count()
        )
        page_expr = "(stop - 1 - pmod(xxhash64(id), count)) div page_rows AS page"
        return joined.selectExpr("id", "vector", "dimensions", page_expr), materialize(
            pages
        )

    def _blocks(self, queries: DataFrame, pages: DataFrame) -> DataFrame:
        """Return the distinct queries that have candidates, with ``block`` and ``last_page``."""
        distinct_queries = materialize(
            queries.withColumnRenamed("id", "query_id").distinct()
        )
        layout = materialize(
            distinct_queries.groupBy("dimensions")
            .agg(
                ceil(count("*") / self._rows_per_task(lit(2 * self.k))).alias("blocks")
            )
            .join(
                pages.groupBy("dimensions").agg(F.max("page").alias("last_page")),
                "dimensions",
            )
        )
        joined = lookup_join(
            distinct_queries, layout, ["dimensions"], "inner", table_size=layout.count()
        )
        return joined.withColumns(
            {
                "variant": xxhash64("vector"),
                "block": pmod(xxhash64("query_id"), "blocks"),
            }
        )

    def _rows_per_task(self, extra_values: Column) -> Column:
        return ceil(self.task_values / (col("dimensions") + extra_values))

    def _meet(
        self, probes: DataFrame, paged_candidates: DataFrame, skip_own: bool
    ) -> DataFrame:
        """For each query and ``page``, return the top scores above the query's threshold ``bar``."""
        block_keys = materialize(probes.select(*_BLOCK_KEYS).distinct())
        blocks_by_page = block_keys.groupBy("dimensions", "page").agg(
            collect_list("block").alias("block")
        )
        candidates = lookup_join(
            paged_candidates,
            blocks_by_page,
            _BLOCK_KEYS[:2],
            "inner",
            table_size=block_keys.count(),
        )

        def search_cogroup(block: pa.Table, page: pa.Table) -> pa.Table:
            dtype = np.dtype(block["bar"].type.to_pandas_dtype())
            thresholds = block["bar"].fill_null(lowest_score(dtype)).to_numpy()
            threshold_ids = block["bar_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            top_k = TopKScores(self.k, thresholds, threshold_ids)
            if len(page):
                vectors = _to_vectors(block, "query_id", dtype), _to_vectors(
                    page, "id", dtype
                )
                search_page(*vectors, top_k, self.bucket_rows, skip_own)
            row_indices, scores, ids = top_k.won()
            query_keys = {name: block[name].take(row_indices) for name in _QUERY_KEYS}
            return pa.table({**query_keys, "id": ids, "score": scores})

        score_type = dict(probes.dtypes)["bar"]
        return (
            probes.select(*_BLOCK_KEYS, *_QUERY_KEYS, "vector", "bar", "bar_id")
            .groupBy(*_BLOCK_KEYS)
            .cogroup(
                candidates.withColumn("block", explode("block")).groupBy(*_BLOCK_KEYS)
            )
            .applyInArrow(
                search_cogroup,
                f"query_id long, variant long, id long, score {score_type}",
            )
        )

    def _ranked(self, matches: DataFrame) -> DataFrame:
        """Return each query's top ``k`` matches. Spark also limits each task before the shuffle."""
        rank_window = Window.partitionBy(*_QUERY_KEYS).orderBy(desc("score"), "id")
        ranked = matches.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= self.k)


def _vectors_with_norms(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Return ``(id, vector, dimensions, length)`` for rows with a non-null id and a finite norm."""
    squared_norm = aggregate(
        "vector", lit(MIN_SQUARED_NORM), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(col(id_column).cast("long").alias("id"), col(vector).alias("vector"))
        .withColumns({"dimensions": size("vector"), "length": sqrt(squared_norm)})
        .where(col("id").isNotNull() & (col("length") < math.inf))
    )


def _join_candidate_pages(queries: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each query to every page after the first whose score bound reaches its threshold."""
    query_pages = queries.where(col("last_page") > 0).withColumn(
        "page", explode(sequence(lit(1).cast("long"), "last_page"))
    )
    upper_bound = col("length") * col("longest") * (1 + TOLERANCE)
    joined = lookup_join(
        query_pages, pages, ["dimensions", "page"], "inner", table_size=pages.count()
    )
    return joined.where(col("bar").isNull() | (upper_bound >= col("bar")))


def _to_vectors(table: pa.Table, id_column: str, dtype: np.dtype) -> Vectors:
    values = arrays.lists_to_matrix(table["vector"]).astype(dtype, copy=False)
    return Vectors.of(table[id_column].to_numpy(), values)

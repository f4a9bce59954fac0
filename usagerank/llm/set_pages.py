"""Paged set similarity search within each neighbourhood, using count-vector R-trees.

Sets of sizes a and b match if they differ in at most ``(a + b)(100 - percent)/(100 + percent)``
tokens. Sets may be delta-encoded against a reference set shared by their neighbourhood, which
preserves pairwise distances. With ``length`` stored tokens, the match condition is::

    2(100 + percent) * shared tokens >= excess(A) + excess(B)
    where excess = (100 + percent) * length - (100 - percent) * size

A set's *capacity* is the largest excess a matching set can have if all shareable tokens overlap.
Each page's minimum excess and maximum capacity are used as bounds to prune page pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from usagerank.llm import arrays, components
from usagerank.llm.count_tree import CountTree, count_vectors
from usagerank.operators.ordering import running_totals
from usagerank.runtime import materialize

_INCIDENCE_CELLS = 1 << 22


@dataclass(frozen=True)
class PagedSetSearch:
    """Finds similar sets by comparing pages of bounded size.

    A page holds at most ``page_rows`` sets and, excluding its first set, ``page_tokens`` tokens.
    """

    percent: int
    page_rows: int
    page_tokens: int

    @property
    def worth(self) -> int:
        """The weight of one shared token in the match condition."""
        return 2 * (100 + self.percent)

    def seats(self, members: DataFrame, length: Column) -> DataFrame:
        """Add the columns :meth:`pages` requires, using each set's ``size`` and stored length."""
        excess = (100 + self.percent) * length - (100 - self.percent) * col("size")
        return members.withColumns(
            {
                "excess": excess,
                "capacity": self.worth * length - excess,
                "volume": greatest(length, lit(-(-self.page_tokens // self.page_rows))),
                "group": lit(None).cast("long"),
            }
        )

    def pages(self, members: DataFrame) -> DataFrame:
        """Assign each row a ``page`` in its ``neighbourhood``, ordered by ``group`` and excess."""
        sort_keys = ["group", "excess", desc("capacity"), "fingerprint"]
        totals = running_totals(
            materialize(members), ["neighbourhood"], sort_keys, ["volume"]
        )
        page = expr(f"(running_volume - 1) div {self.page_tokens}").alias("page")
        return components.store_step(totals.select(*members.columns, page))

    def search(
        self, sets: DataFrame, paged: DataFrame, nearby: bool = False
    ) -> DataFrame:
        """Compare ``sets (fingerprint, shingles)`` by page pair and return the link summaries.

        With ``nearby``, each page is compared only with the first page and the previous page.
        """
        candidates = paged.join(
            self._meetings(paged, nearby), ["neighbourhood", "page"]
        )

        def search_page_pair(table: pa.Table) -> pa.Table:
            return components.summarize_links(table, *self._links_between_pages(table))

        return (
            sets.select("fingerprint", "shingles")
            .join(candidates, "fingerprint")
            .groupBy("neighbourhood", "indexed", "probing")
            .applyInArrow(search_page_pair, components.LINK_SUMMARY_SCHEMA)
        )

    def _meetings(self, paged: DataFrame, nearby: bool) -> DataFrame:
        """Return one row per ``page`` of each ``(indexed, probing)`` pair that could match.

        A page containing a single known group is compared only with pages that precede the first
        such page for that group.
        """
        is_single_group = (count("group") == count("*")) & (
            F.min("group") == F.max("group")
        )
        first_in_group = F.min("page").over(
            Window.partitionBy("neighbourhood", "group")
        )
        last_candidate = when(isnull("group"), col("page")).otherwise(
            first_in_group - 1
        )
        bounds = materialize(
            paged.groupBy("neighbourhood", "page")
            .agg(
                F.min("excess").alias("excess"),
                F.max("capacity").alias("capacity"),
                when(is_single_group, F.min("group")).alias("group"),
            )
            .withColumn("last", last_candidate)
        )
        indexed = bounds.selectExpr(
            "neighbourhood", "page indexed", "excess low", "capacity high"
        )
        candidates_sql = (
            "array_distinct(array(0, page - 1))" if nearby else "sequence(0L, last)"
        )
        return (
            bounds.where(col("last") >= 0)
            .withColumn("indexed", explode(expr(candidates_sql)))
            .join(indexed, ["neighbourhood", "indexed"])
            .where("capacity >= low AND high >= excess")
            .select("neighbourhood", "indexed", col("page").alias("probing"))
            .withColumn("page", explode(array_distinct(array("indexed", "probing"))))
        )

    def _links_between_pages(self, table: pa.Table) -> np.ndarray:
        offsets, shingles = arrays.flatten(table["shingles"])
        sets = np.split(shingles, offsets[1:-1])
        excess = table["excess"].to_numpy()
        page, indexed, probing = (
            table[name].to_numpy() for name in ("page", "indexed", "probing")
        )

        tree = CountTree.load(
            count_vectors(sets), excess, np.flatnonzero(page == indexed)
        )
        candidates = tree.search(np.flatnonzero(page == probing), self.worth)
        pairs = np.concatenate([np.zeros((2, 0), np.int64), *candidates], axis=1)
        if indexed[0] == probing[0]:
            pairs = pairs[:, pairs[0] < pairs[1]]
        return pairs[
            :,
            self.worth * _intersection_sizes(sets, pairs) >= excess[pairs].sum(axis=0),
        ]


def _intersection_sizes(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's exact intersection size with a matrix product per connected component."""
    overlaps = np.zeros(pairs.shape[1], np.int64)
    roots = components.local_connected_components(len(sets), *pairs)
    pair_roots = roots[pairs[0]]
    for root in np.flatnonzero(np.bincount(roots) > 1):
        members, in_component = np.flatnonzero(roots == root), pair_roots == root
        matrix = _intersection_matrix([sets[member] for member in members])
        overlaps[in_component] = matrix[
            tuple(np.searchsorted(members, pairs[:, in_component]))
        ]
    return overlaps


def _intersection_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes, processing the incidence matrix in bounded blocks.

    Only off-diagonal entries are valid.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_repeat = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_previous | equals_next
    rows = rows[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    matrix = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    block_width = _INCIDENCE_CELLS // len(sets)
    for start in range(0, num_columns, block_width):
        cells = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence = np.zeros(
            (len(sets), min(block_width, num_columns - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        matrix += (incidence @ incidence.T).astype(np.int64)
    return matrix

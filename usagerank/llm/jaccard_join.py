"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Candidate pairs come from count-vector R-trees and are verified on their shingles. A single tree
would have to be probed with every document, so the corpus is first partitioned, losing no matches:

1. Matching documents differ in few shingles, so most of their shingle hash buckets are identical.
   Documents that share a rare bucket signature form a *candidate group* (the ``neighbourhood``
   column). Most documents belong to none.
2. Each candidate group is sorted by set size and split into *pages* of bounded size.
3. A task loads one page into an R-tree and probes it with the documents of another page whose
   set sizes allow a match.

Candidate groups with many pages are split further by :mod:`usagerank.llm.crowds`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    row_number,
    when,
)

from usagerank.functions.hashing import splitmix64
from usagerank.llm import arrays, components
from usagerank.llm.crowds import search_large_groups
from usagerank.llm.set_pages import PagedSetSearch
from usagerank.llm.texts import hash_strings, select_keyed_texts, map_texts, split_words
from usagerank.operators.skew import HeavyKeys, lookup_join
from usagerank.runtime import materialize

_SKETCH_TYPE = (
    f"struct<size: long, fingerprint: {components.FINGERPRINT_TYPE},"
    " scales: array<struct<scale: int, spare: int, seals: array<long>>>>"
)

# Candidate groups with more pages than this use the large-group search.
_FEW_PAGES = 3


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have Jaccard similarity >= ``percent``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text of fewer than ``width``
    words is one shingle. Shingles are compared by 64-bit hashes. A page holds at most
    ``page_rows`` documents and ``page_shingles`` shingles, excluding those of its first document.
    """

    width: int = 5
    percent: int = 80
    page_rows: int = 1024
    page_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def link(
        self, documents: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's integer id, ``n_shingles``, ``component_id``, ``n_links`` and ``kept``.

        ``n_links`` counts the other rows that match directly, ``component_id`` is the smallest id
        in the connected component, and ``kept`` flags the row with that id. Rows with a null id, a
        null text or no words match nothing and are kept. Duplicate rows match each other. Texts are
        never truncated, other columns are ignored, and empty input returns no rows. Different texts
        with the same id are compared separately, but that id can connect their components.
        """
        return self._label(documents, id_column, text, all_links=True)

    def group(
        self, documents: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Like :meth:`link`, but omit ``n_links``, whose cost is quadratic in the group size."""
        return self._label(documents, id_column, text, all_links=False).drop("n_links")

    def deduplicate(
        self, documents: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep the row with the smallest id in each group of near duplicates, with all columns.

        Edge cases follow :meth:`link`. Different texts with one id are kept or dropped together.
        """
        labelled = self._label(documents, id_column, text, all_links=False)
        keep_flags = (
            labelled.where(col("n_links") > 0)
            .groupBy(id_column)
            .agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
        )
        # Kept ids with multiple rows are also anti-joined out, then deduplicated and added back.
        excluded = materialize(keep_flags.where(~col("kept") | (col("rows") > 1)))
        n_excluded, n_restored = excluded.agg(count("*"), count_if("kept")).first()
        ids = col(id_column).cast(documents.schema[id_column].dataType)
        keys = [id_column]
        result = lookup_join(
            documents, excluded.select(ids), keys, "left_anti", table_size=n_excluded
        )
        if n_restored:
            restored_ids = excluded.where("kept").select(ids)
            duplicates = lookup_join(
                documents, restored_ids, keys, "left_semi", table_size=n_restored
            )
            result = result.union(duplicates.dropDuplicates([id_column, text]))
        return result.to(documents.schema)

    def _label(
        self, documents: DataFrame, id_column: str, text: str, all_links: bool
    ) -> DataFrame:
        """Implement :meth:`link`. Without ``all_links``, ``n_links`` only signals if any exist."""
        keyed_texts = select_keyed_texts(documents, id_column, text)
        sketches = materialize(
            keyed_texts.select(
                "key", map_texts(self._sketches, "text", _SKETCH_TYPE).alias("sketch")
            )
            .select("key", col("key.id").cast("long").alias("id"), "sketch.*")
            .withColumn("usable", col("id").isNotNull() & (col("size") > 0))
        )
        distinct_sets = materialize(
            sketches.where("usable")
            .groupBy("fingerprint", "size")
            .agg(F.min("key").alias("key"), count("*").alias("copies"))
            .withColumn("first_id", col("key.id").cast("long"))
        )
        candidates = distinct_sets.join(
            _find_neighbourhoods(sketches.where("usable"), distinct_sets), "first_id"
        )
        summaries = self._search(keyed_texts, candidates, all_links)
        members = sketches.select(
            "id", "size", when(col("usable"), col("fingerprint")).alias("fingerprint")
        )
        return components.assign_components(members, distinct_sets, summaries).select(
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            "component_id",
            "n_links",
            "kept",
        )

    def _search(
        self, keyed_texts: DataFrame, candidates: DataFrame, all_links: bool
    ) -> DataFrame:
        search = PagedSetSearch(self.percent, self.page_rows, self.page_shingles)
        paged = search.pages(search.seats(candidates, col("size")))
        overflow = paged.where(col("page") >= _FEW_PAGES).select("neighbourhood")
        large_group_ids = materialize(overflow.distinct())
        if not (n_large_groups := large_group_ids.count()):
            return search.search(self._with_shingles(keyed_texts, paged), paged)
        small_groups, large_groups = (
            lookup_join(
                paged,
                large_group_ids,
                ["neighbourhood"],
                how,
                table_size=n_large_groups,
            )
            for how in ("left_anti", "left_semi")
        )
        summaries = search.search(
            self._with_shingles(keyed_texts, small_groups), small_groups
        )
        return summaries.union(
            search_large_groups(
                search, self._with_shingles(keyed_texts, large_groups), all_links
            )
        )

    def _with_shingles(
        self, keyed_texts: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        texts = lookup_join(
            keyed_texts, candidates, ["key"], "inner", table_size=candidates.count()
        ).distinct()
        shingles = map_texts(self._shingle_lists, "text", "array<long>")
        return texts.select(*candidates.columns, shingles.alias("shingles"))

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.distinct)[words.codes]
        counts = np.diff(words.offsets)
        remaining = np.repeat(words.offsets[1:], counts) - np.arange(len(hashes))
        shingles = hashes
        for step in range(1, self.width):
            extended = splitmix64(shingles) + np.roll(hashes, -step)
            shingles = np.where(remaining > step, extended, shingles)
        shingles = splitmix64(shingles)
        stops = words.offsets[:-1] + np.maximum(counts - self.width + 1, counts > 0)
        return [
            _sorted_distinct(shingles[start:stop])
            for start, stop in zip(words.offsets, stops)
        ]

    def _shingle_lists(self, texts: pa.Array) -> pa.Array:
        return _to_long_lists(self._shingle_sets(texts))

    def _sketches(self, texts: pa.Array) -> pa.Array:
        """Compute each text's set size, 128-bit set fingerprint and signatures at each scale."""
        sets = self._shingle_sets(texts)
        sums = np.array(
            [(hashes.sum(), splitmix64(hashes).sum()) for hashes in sets]
        ).view(np.int64)
        scales = [self._scales(len(hashes)) for hashes in sets]
        set_scale_pairs = [
            (hashes, scale)
            for hashes, set_scales in zip(sets, scales)
            for scale in set_scales
        ]
        signatures = pa.StructArray.from_arrays(
            [
                pa.array([scale for _, scale in set_scale_pairs], pa.int32()),
                pa.array(
                    [self._spare(scale) for _, scale in set_scale_pairs], pa.int32()
                ),
                _to_long_lists(
                    [self._seals(hashes, scale) for hashes, scale in set_scale_pairs]
                ),
            ],
            ["scale", "spare", "seals"],
        )
        fields = (
            pa.array(map(len, sets), pa.int64()),
            pa.StructArray.from_arrays([sums[:, 0], sums[:, 1]], ["high", "low"]),
            arrays.to_lists(
                arrays.lengths_to_offsets(list(map(len, scales))), signatures
            ),
        )
        return pa.StructArray.from_arrays(fields, ["size", "fingerprint", "scales"])

    def _scales(self, size: int) -> range:
        """Return a set's possible scales. A pair's scale is the bit length of its smaller size."""
        min_match_size = -(-size * self.percent // 100)
        return range(max(1, min_match_size.bit_length()), size.bit_length() + 1)

    def _tolerance(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a match."""
        return size * (100 - self.percent) // self.percent

    def _spare(self, scale: int) -> int:
        return 8 + self._tolerance(2**scale - 1) // 8

    def _seals(self, shingles: np.ndarray, scale: int) -> np.ndarray:
        """Hash the largest buckets into signatures. Matching sets share more than ``spare``.

        This is prefix filtering: all sets order their buckets by (count descending, signature), and
        at most ``tolerance`` differing buckets precede any shared one. So the first ``spare + 1``
        shared buckets are among the first ``tolerance + spare + 1`` of both sets.
        """
        min_overlap = self._spare(scale) + 1
        n_buckets = self._tolerance(2**scale - 1) + min_overlap
        bucket_ids = (shingles % np.uint64(n_buckets)).astype(np.int64)
        signatures = np.arange(n_buckets, dtype=np.uint64) + np.uint64(scale << 48)
        np.add.at(signatures, bucket_ids, shingles)
        order = np.lexsort((signatures, -np.bincount(bucket_ids, minlength=n_buckets)))
        return signatures[order[: self._tolerance(len(shingles)) + min_overlap]]


def _find_neighbourhoods(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return ``(first_id, neighbourhood)`` for the distinct sets that share a rare signature.

    Matching sets share more than ``spare`` signatures, so each can drop its ``spare`` most frequent
    and still retain the rarest shared one. This stops boilerplate from connecting unrelated texts.
    """
    postings = sketches.select("id", inline("scales")).select(
        "id", "scale", "spare", explode("seals").alias("seal")
    )
    frequency_window = Window.partitionBy("id", "scale").orderBy(
        desc("holders"), "seal"
    )
    edges = (
        _with_signature_frequencies(postings)
        .where(col("holders") > 1)
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") > col("spare"))
        .select(col("id").alias("first_id"), "first_holder")
        .distinct()
        .join(distinct_sets, "first_id", "left_semi")
    )
    assignments = components.connected_components(edges)
    roots = assignments.select("component", "component").distinct()
    return assignments.union(roots).toDF("first_id", "neighbourhood")


def _with_signature_frequencies(postings: DataFrame) -> DataFrame:
    """Add each signature's frequency (``holders``) and smallest document id (``first_holder``).

    Non-skewed signatures are shuffled once. Skewed ones are pre-aggregated before the shuffle and
    joined back.
    """
    aggs = {"holders": count("*"), "first_holder": F.min("id")}
    heavy_keys = HeavyKeys.find(postings, ["seal"])
    regular, skewed = (
        heavy_keys.split(postings)
        if heavy_keys.complete
        else (postings.limit(0), postings)
    )
    signature_window = Window.partitionBy("seal")
    counted = regular.withColumns(
        {name: agg.over(signature_window) for name, agg in aggs.items()}
    )
    if not heavy_keys.hashes:
        return counted
    lookup = materialize(
        skewed.groupBy("seal").agg(*(aggs[name].alias(name) for name in aggs))
    )
    return counted.unionByName(
        lookup_join(skewed, lookup, ["seal"], "inner", heavy_keys, lookup.count())
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _to_long_lists(lists: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.uint64), *lists]).view(np.int64)
    return arrays.to_lists(arrays.lengths_to_offsets(list(map(len, lists))), values)

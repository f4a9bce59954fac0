"""Detect benchmark passages in documents with a prefix-filtered set join in pure Spark SQL.

A window of words from a benchmark item is a set of positional shingles, all of which must occur in
a matching document. With shingles ordered rarest first, the prefix filter needs only the first one,
so each window is joined only to the occurrences of its rarest shingle. The shingle's offset gives
the candidate start position, length and position filters discard windows that cannot fit, and the
remaining candidates are verified word by word.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from usagerank.llm.texts import document_key, select_keyed_texts
from usagerank.operators.skew import lookup_join
from usagerank.runtime import materialize

# Benchmarks with more distinct shingles than this (one 64-bit hash each) use a shuffle join.
MAX_BROADCAST_SHINGLES = 8_000_000

# Every ASCII character except digits and a-z is a word separator. Java matches an explicit list of
# characters several times faster than the equivalent ranges.
_SEPARATORS = sorted(
    set(range(128)) - set(map(ord, string.digits + string.ascii_lowercase))
)
_WORD = "[^" + "".join(f"\\x{code:02X}" for code in _SEPARATORS) + "]+"
_WORD_IN_ANY_CASE = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def tokenize_words(text: str) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, lower-casing only A-Z."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(lowered, lit("")), lit(_WORD), 0)


@dataclass(frozen=True)
class Decontamination:
    """Finds every occurrence of ``window`` consecutive words from a benchmark item.

    A shorter item forms a single window, and an item with no words is skipped. ``shingle`` is the
    number of words per join token; it affects performance only.
    """

    window: int = 10
    shingle: int = 5
    item_id: str = "item_id"
    item_text: str = "text"

    def __post_init__(self) -> None:
        if min(self.window, self.shingle) < 1:
            raise ValueError("windows and shingles need at least one word")

    def report(
        self,
        documents: DataFrame,
        items: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return the id, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` of every document row.

        ``n_hit`` counts the words covered by any match, and ``spans`` lists their maximal runs as
        zero-based ``(start, stop)`` word positions. ``item_ids`` holds the sorted distinct ids of the
        matched items; an item with a null id counts towards hits but is not listed. A null text has
        no words. Texts are never truncated, and rows with null or duplicate ids are each evaluated
        on their own text. Other columns are ignored. An empty ``items`` table produces no hits.
        """
        keyed_texts = select_keyed_texts(documents, id_column, text)
        windows = self._windows(items)
        matches = self._occurrences(keyed_texts, windows)
        covered_positions = sequence("start", col("start") + col("length") - 1)
        hit_positions = array_sort(
            array_distinct(flatten(collect_set(covered_positions)))
        )
        hits = (
            matches.groupBy("key")
            .agg(hit_positions.alias("hit"))
            .select(
                "key",
                size("hit").alias("n_hit"),
                _consecutive_ranges(col("hit")).alias("spans"),
            )
        )
        matched_items = (
            matches.select("key", "phrase")
            .distinct()
            .join(windows.select("phrase", "item_id"), "phrase")
            .groupBy("key")
            .agg(array_sort(collect_set("item_id")).alias("item_ids"))
        )
        n_words = regexp_count("text", lit(_WORD_IN_ANY_CASE))
        return (
            keyed_texts.select("key", n_words.alias("n_words"))
            .join(materialize(hits.join(matched_items, "key")), "key", "left")
            .select(
                col("key.id").alias(id_column),
                *(
                    coalesce(name, lit(0)).cast("long").alias(name)
                    for name in ("n_words", "n_hit")
                ),
                *(
                    coalesce(name, array()).alias(name)
                    for name in ("spans", "item_ids")
                ),
            )
        )

    def remove(
        self,
        documents: DataFrame,
        items: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Drop documents that contain any benchmark window, preserving all columns."""
        matches = self._occurrences(
            select_keyed_texts(documents, id_column, text), self._windows(items)
        )
        contaminated_keys = materialize(matches.select("key").distinct())
        keyed_rows = documents.select(document_key(id_column, text), struct("*")).toDF(
            "key", "row"
        )
        clean_rows = lookup_join(
            keyed_rows,
            contaminated_keys,
            ["key"],
            "left_anti",
            table_size=contaminated_keys.count(),
        )
        return clean_rows.select("row.*")

    def _windows(self, items: DataFrame) -> DataFrame:
        """Return ``(item_id, phrase, length)`` for each distinct window of each item."""
        length = least(size("words"), lit(self.window))
        phrase = array_join(F.slice("words", col("first"), length), " ")
        return materialize(
            items.select(self.item_id, tokenize_words(self.item_text))
            .toDF("item_id", "words")
            .where(size("words") > 0)
            .withColumn("first", explode(sequence(lit(1), size("words") - length + 1)))
            .select("item_id", phrase.alias("phrase"), length.alias("length"))
            .distinct()
        )

    def _occurrences(self, keyed_texts: DataFrame, windows: DataFrame) -> DataFrame:
        """Return ``(key, phrase, length, start)`` for each occurrence of a window in a document."""
        tokens = materialize(
            _explode_shingles(
                windows.select("phrase", "length")
                .distinct()
                .withColumn("words", split("phrase", " "))
                .withColumn("width", least("length", lit(self.shingle)))
            ).select(
                "phrase", "length", "width", "token", col("position").alias("offset")
            )
        )
        postings = _build_postings(keyed_texts, tokens)
        frequencies = materialize(postings.groupBy("token").count())
        rarest = F.min(
            struct(coalesce("count", lit(0)).alias("count"), "token", "offset")
        )
        prefixes = (
            tokens.join(frequencies, "token", "left")
            .groupBy("phrase", "length")
            .agg(rarest.alias("rarest"))
            .where(col("rarest.count") > 0)
            .select("phrase", "length", "rarest.token", "rarest.offset")
        )
        candidates = materialize(
            postings.join(prefixes, "token")
            .withColumn("start", col("position") - col("offset"))
            .where(col("start").between(0, col("n_words") - col("length")))
            .select("key", "phrase", "length", "start")
            .distinct()
        )
        return materialize(_verify_candidates(keyed_texts, candidates))


def _explode_shingles(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into ``width``-word shingles with a ``position`` and hashed ``token``."""
    last_start = size("words") - col("width")
    # An inner explode would make Catalyst add a filter that tokenizes every text a second time.
    positions = explode_outer(when(last_start >= 0, sequence(lit(0), last_start)))
    return (
        rows.withColumn("position", positions)
        .where(col("position").isNotNull())
        .withColumn(
            "token", xxhash64(F.slice("words", col("position") + 1, col("width")))
        )
    )


def _build_postings(keyed_texts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return ``(key, n_words, position, token)`` for each occurrence of a benchmark shingle."""
    vocabulary = materialize(
        tokens.groupBy("token").agg(collect_set("width").alias("widths"))
    )
    vocabulary_size, widths = vocabulary.agg(
        count("*"), flatten(collect_set("widths"))
    ).first()
    document_shingles = _explode_shingles(
        keyed_texts.select("key", tokenize_words("text").alias("words")).withColumn(
            "width", explode(lit(sorted(set(widths))).cast("array<int>"))
        )
    ).select("key", size("words").alias("n_words"), "position", "token")
    benchmark_tokens = vocabulary.select("token")
    if vocabulary_size <= MAX_BROADCAST_SHINGLES:
        benchmark_tokens = broadcast(benchmark_tokens)
    return materialize(document_shingles.join(benchmark_tokens, "token", "left_semi"))


def _verify_candidates(keyed_texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep candidates whose document matches the window's words exactly at ``start``."""
    candidate_keys = materialize(candidates.select("key").distinct())
    texts = lookup_join(
        keyed_texts,
        candidate_keys,
        ["key"],
        "left_semi",
        table_size=candidate_keys.count(),
    )
    actual_phrase = array_join(F.slice("words", col("start") + 1, col("length")), " ")
    return (
        texts.distinct()
        .select("key", tokenize_words("text").alias("words"))
        .join(candidates, "key")
        .where(actual_phrase == col("phrase"))
        .drop("words")
    )


def _consecutive_ranges(positions: Column) -> Column:
    """Return a half-open ``(start, stop)`` range per run of consecutive values in a sorted array."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    def make_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("stop"))

    return zip_with(find_boundaries(-1), find_boundaries(1), make_span)

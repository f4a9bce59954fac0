"""Map rare spelling variants to their common forms using Gram matrices of character counts.

One edit changes a word's length by at most one, and moves its character count vector by a squared
distance of at most two. Words are therefore blocked by adjacent lengths, a matrix product gives all
squared distances in a block, and the few candidate pairs within two are verified exactly.

Each block emits only the pairs whose first mismatch lies in its position range ``[start, stop)``.
Such words share the prefix and suffix outside that range. An oversized block can thus be split,
without losing or duplicating pairs, by halving its range and re-blocking on each half's prefix and
suffix.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from usagerank.llm.texts import to_utf8_buffers
from usagerank.operators.reshape import union_all
from usagerank.operators.skew import lookup_join
from usagerank.runtime import materialize
from usagerank.shipping import distribute_package

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_BLOCK_LETTERS = 1 << 16
_STRIP_WORDS = 128
_PADDING = -1

# Larger alphabets share count buckets. Collisions can only reduce a distance, so no pair is missed.
_COUNTERS = 128


def extract_words(
    documents: DataFrame,
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z is lowercased. Texts are never truncated, null texts produce no rows, and duplicate
    rows are not deduplicated.
    """
    matches = regexp_extract_all(text, lit(f"[{letters}]{{{min_length},}}"), 0)
    word = col("word")
    lowered = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    # For ASCII words, lower() is equivalent to translate() and many times faster.
    lowered = when(octet_length(word) == F.length(word), lower(word)).otherwise(lowered)
    return documents.select(id_column, explode(matches).alias("word")).withColumn(
        "word", lowered
    )


@dataclass(frozen=True)
class SpellingVariants:
    """Groups variants among words of at least ``min_length`` code points and ``min_count`` uses.

    A word's form must be at least ``min_ratio`` times as frequent as the word. Blocks larger than
    ``block_words`` are split, and each task compares about ``task_letters`` characters in total.
    """

    min_length: int = 7
    min_count: int = 2
    min_ratio: float = 10
    block_words: int = 1024
    task_letters: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            self.min_ratio <= 1
            or min(self.min_length, self.block_words, self.task_letters) < 1
        ):
            raise ValueError(
                "min_ratio must exceed 1, and all sizes must be at least 1"
            )

    def group(self, occurrences: DataFrame, word: str = "word") -> DataFrame:
        """Return ``(word, form, root, n, n_near, form_n)`` per word, given one row per occurrence.

        Two words are neighbors if they differ by one inserted, deleted or substituted code point.
        ``form`` is the most frequent neighbor if it meets ``min_ratio``, otherwise null; ties are
        broken in code-point order. ``root`` is the end of the chain of forms. Null and empty words
        are ignored, as are other columns, and empty input returns no rows.
        """
        word_counts = materialize(
            occurrences.select(make_valid_utf8(word).alias("word"))
            .where(F.length("word") >= self.min_length)
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            .where(col("n") >= self.min_count)
        )
        most_frequent = F.min(struct((-col("near_n")).alias("rank"), "near"))
        neighbors = (
            self._near_words(word_counts)
            .groupBy("word")
            .agg(
                F.sum("n_near").alias("n_near"),
                most_frequent["near"].alias("near"),
                F.max("near_n").alias("near_n"),
            )
        )
        meets_ratio = col("near_n") >= self.min_ratio * col("n")
        word_forms = materialize(
            word_counts.join(neighbors, "word", "left").select(
                "word",
                when(meets_ratio, col("near")).alias("form"),
                "n",
                coalesce("n_near", lit(0)).alias("n_near"),
                when(meets_ratio, col("near_n")).alias("form_n"),
            )
        )
        return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    def _near_words(self, words: DataFrame) -> DataFrame:
        """Return each word's neighbor count and most frequent neighbor within each block."""
        distribute_package(words.sparkSession)
        total_chars = words.agg(F.sum(F.length("word"))).first()[0] or 0
        bucket = pmod("block", lit(total_chars // self.task_letters + 1)).alias("lane")
        blocked_words = self._blocks(words).select("*", bucket)
        schema = "word string, n_near long, near string, near_n long"
        return blocked_words.groupBy("length", "lane").applyInArrow(
            _summarize_blocks, schema
        )

    def _blocks(self, words: DataFrame) -> DataFrame:
        """Return one row per word and block. A block holds words of ``length`` or ``length + 1``."""
        word_length = F.length("word")
        blocked_words = _with_blocking_key(
            words.withColumn("length", explode(array(word_length - 1, word_length)))
            .where(col("length") >= self.min_length)
            .withColumns({"start": lit(0), "stop": col("length") + 1})
        )
        max_block_size = least(
            lit(self.block_words), 2 + _BLOCK_LETTERS / col("length")
        )
        midpoint = expr("int((start + stop) div 2)")
        halves = array(
            struct("start", midpoint.alias("stop")),
            struct(midpoint.alias("start"), "stop"),
        )
        finalized = []
        while True:
            # Single-position blocks are bounded by the alphabet: their words vary in two characters.
            sizes = (
                blocked_words.where("stop - start > 1")
                .groupBy("block", "length")
                .count()
            )
            oversized = materialize(
                sizes.where(col("count") > max_block_size).select("block")
            )
            if not (count := oversized.count()):
                return union_all([*finalized, blocked_words])
            finalized.append(
                lookup_join(
                    blocked_words, oversized, ["block"], "left_anti", table_size=count
                )
            )
            to_split = lookup_join(
                blocked_words, oversized, ["block"], "left_semi", table_size=count
            )
            to_split = materialize(to_split.drop("block"))
            blocked_words = _with_blocking_key(
                to_split.select("word", "n", "length", inline(halves))
            )


def _with_blocking_key(df: DataFrame) -> DataFrame:
    affixes = F.left("word", "start"), F.right("word", col("length") - col("stop"))
    return df.withColumn("block", xxhash64("length", "start", "stop", *affixes))


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word that has a form, using pointer doubling."""
    roots = word_forms.selectExpr("word", "form AS root").dropna()
    while True:
        next_hops = materialize(
            roots.join(roots.toDF("root", "further"), "root", "left")
        )
        if next_hops.dropna().isEmpty():
            return roots
        roots = next_hops.select("word", coalesce("further", "root").alias("root"))


def _summarize_blocks(table: pa.Table) -> pa.Table:
    shares_block = pd.Index(table["block"].to_numpy()).duplicated(keep=False)
    sort_keys = [("block", "ascending"), ("n", "descending"), ("word", "ascending")]
    table = table.filter(shares_block).sort_by(sort_keys)
    counts = np.zeros(len(table), np.int64)
    top_neighbor_rows = np.full(len(table), len(table))
    for pairs in _find_similar_pairs(table) if len(table) else ():
        np.add.at(counts, pairs.ravel(), 1)
        np.minimum.at(top_neighbor_rows, pairs.ravel(), pairs[::-1].ravel())
    matched = np.flatnonzero(counts)
    neighbors = table.take(top_neighbor_rows[matched])
    columns = (
        table["word"].take(matched),
        counts[matched],
        neighbors["word"],
        neighbors["n"],
    )
    return pa.table(list(columns), ["word", "n_near", "near", "near_n"])


def _find_similar_pairs(table: pa.Table) -> Iterator[np.ndarray]:
    """Yield ``[left_rows, right_rows]`` batches of neighbors from sorted blocks of one length."""
    block, start, stop = (table[name].to_numpy() for name in ("block", "start", "stop"))
    length = table["length"][0].as_py()
    encoded = _encode_words(table["word"].combine_chunks(), length + 2)
    is_longer = encoded[:, length] != _PADDING
    num_buckets = min(encoded.max() + 1, _COUNTERS)
    shorter_rows = np.flatnonzero(~is_longer)
    for batch_start in range(0, len(shorter_rows), _STRIP_WORDS):
        batch = shorter_rows[batch_start : batch_start + _STRIP_WORDS]
        low = block.searchsorted(block[batch[0]])
        high = block.searchsorted(block[batch[-1]], "right")
        candidates = low + np.flatnonzero(np.isin(block[low:high], block[batch]))
        counts = _letter_counts(encoded[candidates], num_buckets)
        sq_norms = np.einsum("ij,ij->i", counts, counts)
        batch_idx = candidates.searchsorted(batch)
        rows, columns = np.nonzero(
            sq_norms[batch_idx, None] + sq_norms - 2 * counts[batch_idx] @ counts.T <= 2
        )

        left, right = batch[rows], candidates[columns]
        is_unique_pair = (block[left] == block[right]) & (
            is_longer[right] | (left < right)
        )
        left = left[is_unique_pair]
        right = right[is_unique_pair]
        edit_pos, is_match = _check_single_edits(
            encoded[left], encoded[right], is_longer[right]
        )
        yield np.stack([left, right])[
            :, is_match & (start[left] <= edit_pos) & (edit_pos < stop[left])
        ]


def _encode_words(words: pa.Array, width: int) -> np.ndarray:
    """Encode each word as a padded row of dense, zero-based character ids."""
    code_points = np.frombuffer(
        to_utf8_buffers(words)[1].tobytes().decode().encode("utf-32-le"), np.int32
    )
    rows = np.full((len(words), width), _PADDING, np.int32)
    rows[np.arange(width) < pc.utf8_length(words).to_numpy()[:, None]] = pd.factorize(
        code_points
    )[0]
    return rows


def _letter_counts(encoded: np.ndarray, num_buckets: int) -> np.ndarray:
    bins = np.arange(len(encoded))[:, None] * num_buckets + encoded % num_buckets
    counts = np.bincount(
        bins.ravel(), (encoded != _PADDING).ravel(), len(encoded) * num_buckets
    )
    return counts.reshape(len(encoded), num_buckets)


def _check_single_edits(
    left: np.ndarray, right: np.ndarray, is_longer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's first mismatch position and whether the rest matches after one edit."""
    edit_pos = (left != right).argmax(axis=1)
    in_prefix = np.arange(left.shape[1] - 1) < edit_pos[:, None]
    aligned = np.where(is_longer[:, None], left[:, :-1], left[:, 1:])
    return edit_pos, (in_prefix | (aligned == right[:, 1:])).all(axis=1)

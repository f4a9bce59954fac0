"""Vectorized text utilities for Arrow batches that avoid creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from usagerank.llm.arrays import flatten, lengths_to_offsets, to_lists
from usagerank.shipping import distribute_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray
    """The index into ``distinct`` of each word occurrence, in text order."""
    offsets: np.ndarray
    """The start offset of each text in ``codes``."""

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def expand(self, lists: pa.Array) -> pa.Array:
        """Given one list per distinct word, concatenate the lists of each text's words."""
        offsets, values = flatten(lists.take(self.codes))
        return to_lists(offsets[self.offsets], values)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, tab, LF, FF, VT and CR), dropping empty words."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words.filter(non_empty), lengths_to_offsets(non_empty)[lists.offsets.to_numpy()]
    )


def split_at_boundaries(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts before each byte flagged by ``boundary_fn``. No bytes are dropped."""
    offsets, data = to_utf8_buffers(texts)
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        from_utf8_buffers(word_offsets, data), np.searchsorted(word_offsets, offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False))
    return np.fromiter(hashes, np.uint64, len(strings))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes. The strings must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_utf8_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. A larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured. Called by jobs.

    Spark's default suits narrow rows. Several copies of each text batch and its results are held
    off-heap, in the executor and in its Python workers.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to full texts, in chunks of about ``SLICE_BYTES``.

    Working memory scales with the chunk size or the longest text, regardless of Spark's batch size.
    """

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = slices_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    distribute_package(SparkSession.active())
    return apply_in_chunks(sanitize_text(text))


def document_key(id_column: str, text: str) -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return struct(col(id_column).alias("id"), xxhash64(text).alias("text_hash"))


def select_keyed_texts(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    return documents.select(
        document_key(id_column, text).alias("key"), col(text).alias("text")
    )

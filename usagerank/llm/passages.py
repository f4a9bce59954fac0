"""Split texts into passages and extract a fixed-length feature vector from each."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from usagerank.functions.hashing import splitmix64
from usagerank.llm import arrays
from usagerank.llm.texts import split_at_boundaries, hash_strings, to_utf8_buffers

WORD_BUCKETS = 64
MAX_WORD_LENGTH = 16

# Character classes for the byte histogram. All other bytes share one extra bin.
_BYTE_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_KIND_OF_BYTE = np.array(
    [
        next(
            (
                bin_id
                for bin_id, chars in enumerate(_BYTE_KINDS, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
NUM_FEATURES = len(_BYTE_KINDS) + 1 + MAX_WORD_LENGTH + 1 + WORD_BUCKETS + 4


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's passage offset and a row of ``NUM_FEATURES`` features per passage.

    Each whole text is split evenly into passages of at most ``passage_words`` words. An empty text
    yields one empty passage. The features are histograms of character classes, word lengths and
    hashed words, repetition rates within the passage and the text so far, and the passage length.
    """
    words = split_at_boundaries(texts, _word_starts)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(1, -(-word_counts // passage_words))
    offsets = arrays.lengths_to_offsets(passage_counts)
    n_passages = offsets[-1]

    text_ids = arrays.offsets_to_segment_ids(words.offsets)
    positions = np.arange(len(text_ids)) - words.offsets[text_ids]
    passage_ids = (
        offsets[text_ids]
        + positions * passage_counts[text_ids] // word_counts[text_ids]
    )
    passage_lengths = np.bincount(passage_ids, minlength=n_passages)

    def compute_sqrt_frequencies(
        row_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * n_bins + bin_ids, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    def compute_repetition_rate(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        is_duplicate = pd.Index(keys + splitmix64(group_ids)).duplicated()
        return np.bincount(
            passage_ids[is_duplicate], minlength=n_passages
        ) / np.maximum(1, passage_lengths)

    trimmed_words = pc.ascii_trim_whitespace(words.distinct)
    hashes = hash_strings(trimmed_words)[words.codes]
    trigrams = hashes
    for lag in (1, 2):
        trigrams = splitmix64(trigrams) + np.roll(hashes, lag) * (positions >= lag)
    word_lengths = np.minimum(
        pc.utf8_length(trimmed_words).to_numpy(), MAX_WORD_LENGTH
    )[words.codes]
    byte_passage_ids = np.repeat(
        passage_ids, pc.binary_length(words.distinct).to_numpy()[words.codes]
    )

    features = [
        compute_sqrt_frequencies(
            byte_passage_ids,
            _KIND_OF_BYTE[to_utf8_buffers(texts)[1]],
            len(_BYTE_KINDS) + 1,
        ),
        compute_sqrt_frequencies(passage_ids, word_lengths, MAX_WORD_LENGTH + 1),
        compute_sqrt_frequencies(
            passage_ids,
            (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
            WORD_BUCKETS,
        ),
        compute_repetition_rate(hashes, passage_ids),
        compute_repetition_rate(trigrams, passage_ids),
        compute_repetition_rate(trigrams, text_ids),
        np.log1p(passage_lengths) / np.log1p(passage_words),
    ]
    return offsets, np.column_stack(features).astype(np.float32)


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_word_byte = data > ord(" ")
    return is_word_byte & ~np.roll(is_word_byte, 1)

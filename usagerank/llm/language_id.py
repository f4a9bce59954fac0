"""Language identification by kernel ridge regression with a string kernel.

The blended-spectrum presence kernel of two texts is the number of character n-grams they share,
over every length up to a limit, normalized so that self-similarity is 1. The Nystroem method
restricts the regression to the kernel values against a few landmark texts, and each language is
fitted one-vs-rest.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from usagerank.llm import arrays
from usagerank.llm.texts import from_utf8_buffers, map_texts, to_utf8_buffers
from usagerank.llm.training import sample_labelled_documents

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_BATCH_ROWS = 32
_PASSAGE_BYTES = 8192
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLANK_ASCII_NON_LETTERS = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class NgramSpectrum:
    """Extracts lower-cased n-grams of 1 to ``longest`` characters, hashed to ``bits`` bits."""

    longest: int = 4
    bits: int = 20

    def grams(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted distinct n-gram hashes of each full text."""
        offsets, data = to_utf8_buffers(pc.utf8_lower(texts))
        ngram_sets = []
        for text in from_utf8_buffers(
            offsets, _BLANK_ASCII_NON_LETTERS[data]
        ).to_pylist():
            code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
            by_length = [np.ones(len(code_points) + 1, np.uint32)]
            for length in range(self.longest):
                by_length.append(
                    (by_length[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER
                )
            hashes = np.sort(np.concatenate(by_length[1:]) >> np.uint32(32 - self.bits))
            ngram_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        return ngram_sets

    def project(
        self,
        vocab: np.ndarray,
        get_weights: Callable[[np.ndarray], np.ndarray],
        texts: pa.Array,
    ) -> np.ndarray:
        """Multiply each text's L2-normalized presence vector by a weight matrix.

        ``get_weights`` returns the matrix rows for the given ``vocab`` indices. Out-of-vocabulary
        n-grams have zero weight. Each batch takes one matrix product, over the n-grams it contains.
        """
        vocab_index = np.zeros(1 << self.bits, np.int32)
        vocab_index[vocab] = np.arange(1, len(vocab) + 1)
        products = []
        for start in range(0, len(texts), _BATCH_ROWS):
            batch_indices = [
                vocab_index[ngrams]
                for ngrams in self.grams(texts[start : start + _BATCH_ROWS])
            ]
            in_batch = np.zeros(len(vocab) + 1, bool)
            in_batch[np.concatenate([[0], *batch_indices])] = True
            columns = np.cumsum(in_batch) - 1
            weights = get_weights(np.flatnonzero(in_batch[1:]))
            presence = np.zeros((len(batch_indices), len(weights) + 1), weights.dtype)
            for row, indices in zip(presence, batch_indices):
                row[columns[indices]] = 1
            products.append(
                presence[:, 1:]
                @ weights
                / np.sqrt([[len(indices)] for indices in batch_indices])
            )
        return np.concatenate(products)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose ``weights`` have a row per n-gram and a column per language.

    A text's outputs are its kernel values against the landmarks times their coefficients. The
    product of the landmarks and the coefficients is precomputed, which gives the same outputs from
    one matrix product per batch of texts.
    """

    spectrum: NgramSpectrum
    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang`` and ``score``, its share of positive outputs.

        Presence features ignore n-gram frequency, so one foreign quotation would weigh as much as
        the rest of a book. Long texts are therefore scored per passage, weighted by letter count.

        Returns ``und`` and 0 for a null text, a text with no letters or a model with no languages.
        Ties go to the first language in sort order. The result depends only on the full text, so
        duplicate rows get the same prediction and other columns have no effect.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return map_texts(self._predictions, text, "struct<lang: string, score: double>")

    def accepts(
        self, text: str, min_score: float, wanted: Collection[str] | None = None
    ) -> Column:
        """Check that a text is in a ``wanted`` language (default: any) with at least ``min_score``.

        Texts with no letters are always rejected. A model with no languages cannot classify the
        remaining texts, so it accepts them.
        """
        if not self.languages:
            return coalesce(col(text).rlike(_LETTER), lit(False))
        prediction = self.predict(text)
        languages = self.languages if wanted is None else wanted
        return prediction["lang"].isin(*languages) & (prediction["score"] >= min_score)

    def _predictions(self, texts: pa.Array) -> pa.Array:
        starts, passages, letter_counts = _split_passages(texts)
        outputs = self.spectrum.project(
            self.grams, partial(self.weights.take, axis=0), passages
        )
        outputs = np.add.reduceat(letter_counts[:, None] * outputs, starts)
        positive = np.maximum(outputs, 0)
        scores = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-12)
        labels = pa.array(self.languages).take(outputs.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, _LETTER)
        fields = pc.if_else(has_letter, labels, UNDETERMINED), pc.if_else(
            has_letter, scores, 0.0
        )
        return pa.StructArray.from_arrays(fields, ["lang", "score"])


@dataclass(frozen=True)
class StringKernelRidge:
    """Estimator that fits a ``LanguageModel``.

    Samples at most ``max_training_rows`` documents, balanced by language, and uses ``landmarks``
    of them as the basis. Executors compute the rows-by-landmarks kernel matrix, which is collected
    to the driver with the landmarks' n-gram hashes. Allow about 20 landmarks per language.
    """

    spectrum: NgramSpectrum = NgramSpectrum()
    max_training_rows: int = 6000
    landmarks: int = 384
    ridge: float = 0.01

    def fit(
        self,
        documents: DataFrame,
        label: str = "lang",
        id_column: str = "doc_id",
        text: str = "text",
    ) -> LanguageModel:
        """Fit a model on the documents that have an id, a language and at least one letter."""
        language = col(label).cast("string")
        sample = sample_labelled_documents(
            documents,
            documents,
            language,
            self.max_training_rows,
            id_column,
            text,
            balanced=True,
        ).where(col("text").rlike(_LETTER))

        sample_keys = [
            row["draw"]
            for row in sample.select("draw").orderBy("draw").head(self.landmarks)
        ]
        if not sample_keys:
            return LanguageModel(self.spectrum, (), np.zeros(0, int), np.zeros((0, 0)))
        ngrams = map_texts(self._gram_lists, "text", "array<int>").alias("grams")
        landmark_rows = (
            sample.where(col("draw") <= sample_keys[-1])
            .select("draw", ngrams)
            .toArrow()
        )
        landmarks = _Landmarks.of(
            *arrays.flatten(landmark_rows.sort_by("draw")["grams"])
        )

        row = map_texts(partial(self._kernel_rows, landmarks), "text", "array<double>")
        kernel = sample.select("draw", "label", row.alias("row"))
        languages, coefficients = self._solve(kernel.toArrow(), len(landmarks.lengths))
        pa.default_memory_pool().release_unused()

        scaled = coefficients / landmarks.lengths[:, None]
        batches = np.array_split(
            np.arange(len(landmarks.grams)), 1 + len(landmarks.grams) // 512
        )
        weights = np.concatenate(
            [landmarks.presence(batch) @ scaled for batch in batches]
        )
        # Quantize to multiples of 2**-32 so sums are exact and outputs do not depend on batching.
        weights = np.ldexp(np.rint(np.ldexp(weights, 32)), -32)
        return LanguageModel(self.spectrum, tuple(languages), landmarks.grams, weights)

    def _solve(
        self, kernel: pa.Table, n_landmarks: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the languages and their coefficients. The first rows by ``draw`` are landmarks."""
        cutoff = np.sort(kernel["draw"].to_numpy())[n_landmarks - 1]
        landmark_rows = kernel.filter(pc.less_equal(kernel["draw"], cutoff)).sort_by(
            "draw"
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            arrays.lists_to_matrix(landmark_rows["row"])
        )
        # Duplicate landmarks produce near-zero eigenvalues, which carry no information.
        nonzero = eigenvalues > 1e-8 * eigenvalues[-1]
        whitening = eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])

        languages = np.unique(kernel["label"].to_numpy())
        normal_matrix = self.ridge * np.eye(nonzero.sum())
        rhs = np.zeros((nonzero.sum(), len(languages)))
        for batch in filter(len, kernel.to_batches(256)):
            features = arrays.lists_to_matrix(batch["row"]) @ whitening
            normal_matrix += features.T @ features
            rhs += features.T @ (np.asarray(batch["label"])[:, None] == languages)
        return languages, whitening @ np.linalg.solve(normal_matrix, rhs)

    def _gram_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [ngrams.astype(np.int32) for ngrams in self.spectrum.grams(texts)]
        )

    def _kernel_rows(self, landmarks: _Landmarks, texts: pa.Array) -> pa.Array:
        overlaps = self.spectrum.project(landmarks.grams, landmarks.presence, texts)
        return arrays.matrix_to_lists(overlaps / landmarks.lengths)


class _Landmarks(NamedTuple):
    grams: np.ndarray
    holders: np.ndarray
    """Packed presence bitmap with one row per n-gram and one bit per landmark."""
    lengths: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, hashes: np.ndarray) -> _Landmarks:
        vocab = np.unique(hashes)
        n_landmarks = len(offsets) - 1
        bitmap = np.zeros((len(vocab), -(-n_landmarks // 8)), np.uint8)
        for landmark, ngrams in enumerate(np.split(hashes, offsets[1:-1])):
            bitmap[vocab.searchsorted(ngrams), landmark // 8] |= 128 >> landmark % 8
        return cls(vocab, bitmap, np.sqrt(np.diff(offsets)))

    def presence(self, indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.holders[indices], 1, len(self.lengths)).astype(
            np.float32
        )


def _split_passages(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split whole texts into passages.

    Returns each text's first passage index, the passages, and their letter byte counts.
    """
    offsets, data = to_utf8_buffers(texts)
    counts = 1 + np.diff(offsets) // _PASSAGE_BYTES
    starts = arrays.lengths_to_offsets(counts)
    text_ids = arrays.offsets_to_segment_ids(starts)
    positions = np.arange(len(text_ids)) - starts[text_ids]
    boundaries = (
        offsets[text_ids] + np.diff(offsets)[text_ids] * positions // counts[text_ids]
    )
    for _ in range(3):
        boundaries[positions > 0] += data[boundaries[positions > 0]] & 0xC0 == 0x80
    boundaries, is_letter = np.append(boundaries, len(data)), _BLANK_ASCII_NON_LETTERS[
        data
    ] != ord(" ")
    letter_counts = [
        np.count_nonzero(part) for part in np.split(is_letter, boundaries[1:-1])
    ]
    return starts[:-1], from_utf8_buffers(boundaries, data), np.array(letter_counts)

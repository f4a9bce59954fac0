"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a weight and a low-dimensional factor vector. Each pair of terms in a text adds the
dot product of their vectors to its log odds. An insult that co-occurs with a mention of a group can
therefore score high even if each is non-toxic alone, which a linear model cannot express.

Weights and factors are non-negative, and an L1 penalty makes them sparse. A text therefore scores
at least as high as any of its passages, and benign words neither dilute nor inflate the score.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length

from usagerank.llm import arrays, training
from usagerank.llm.terms import TermIndex
from usagerank.llm.texts import map_texts, slices_by_size, sanitize_text
from usagerank.shipping import distribute_package

_BLOCK_BYTES = 4 << 20

# Larger arrays are reduced on the executors, in chunks of this many values.
_CHUNK_VALUES = 1 << 17

_WEIGHT_RATE = 0.2
_FACTOR_RATE = 0.05
_BIAS_RATE = 0.5
_MOMENTUM = 0.7
_MAX_LOG_RATIO = 4.0

# Pruning thresholds: values below the first cannot recover during training, and values below the
# second have no effect on the fitted model.
_VANISHED, _NEGLIGIBLE = 1e-6, 0.01

# Factor initialization keeps entries above this fraction of the largest, scaled to this sum.
_SEED_SHARE, _SEED_SUM = 0.4, 5.0


class SparseTable(NamedTuple):
    """A sparse matrix with one column of ``values`` per sorted slot. All other slots are zero."""

    slots: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> SparseTable:
        return SparseTable(self.slots[mask], self.values[:, mask])


class ExampleBlock(NamedTuple):
    """A block of labelled texts, cached on an executor."""

    terms: TermIndex
    labels: np.ndarray


_EMPTY_TABLE = SparseTable(np.zeros(0, np.int32), np.zeros((1, 0)))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine, bounded in size by the hash space and usually far smaller."""

    bias: float
    weights: SparseTable = _EMPTY_TABLE
    factors: SparseTable = _EMPTY_TABLE

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is toxic.

        Null and empty texts get the minimum score, as do texts with no known terms. The score
        depends only on the text's terms, so duplicates score the same and other columns are ignored.
        """
        return map_texts(self._probabilities, text, "double")

    def log_odds(self, terms: TermIndex) -> np.ndarray:
        return self._forward(terms)[0]

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        terms = TermIndex.of(texts, np.append(self.weights.slots, self.factors.slots))
        return pa.array(training.sigmoid(self.log_odds(terms)))

    def _forward(self, terms: TermIndex) -> tuple:
        """Return the log odds, per-text factor sums, and matching weight and factor entries."""
        weight_entries = terms.entries(self.weights.slots)
        factor_entries = terms.entries(self.factors.slots)
        factors = self.factors.values
        (linear,) = _scatter_add(*weight_entries, self.weights.values, terms.texts)
        (sum_squares,) = _scatter_add(
            *factor_entries, (factors**2).sum(axis=0, keepdims=True), terms.texts
        )
        factor_sums = _scatter_add(*factor_entries, factors, terms.texts)
        logits = self.bias + linear + 0.5 * ((factor_sums**2).sum(axis=0) - sum_squares)
        return logits, factor_sums, weight_entries, factor_entries

    def pulls(self, block: ExampleBlock) -> list[np.ndarray]:
        """Return the per-class gradient magnitudes for the bias, weights and factors.

        The last axis holds the non-toxic part, which decreases a parameter, and the toxic part,
        which increases it. Their difference is the gradient of the log loss.
        """
        logits, factor_sums, weight_entries, factor_entries = self._forward(block.terms)
        errors = np.abs(block.labels - training.sigmoid(logits))[None]

        def sum_by_class(
            entries: tuple, values: np.ndarray, table: SparseTable
        ) -> np.ndarray:
            (text_indices, slot_indices), num_slots = entries, len(table.slots)
            sums = _scatter_add(
                2 * slot_indices + block.labels[text_indices],
                text_indices,
                values,
                2 * num_slots,
            )
            return sums.reshape(len(values), num_slots, 2)

        self_interactions = self.factors.values[..., None] * sum_by_class(
            factor_entries, errors, self.factors
        )
        return [
            np.bincount(block.labels, errors[0], 2),
            sum_by_class(weight_entries, errors, self.weights),
            np.maximum(
                sum_by_class(factor_entries, errors * factor_sums, self.factors)
                - self_interactions,
                0,
            ),
        ]


@dataclass(frozen=True)
class FactorizationMachine:
    """Trains a ``ToxicityModel``.

    The terms of at most ``max_training_rows`` labelled documents are cached on the executors. Each
    step is one Spark job that computes a full-batch gradient, so only per-slot sums are collected.
    """

    max_training_rows: int = 25_000
    rank: int = 8
    penalty: float = 0.1
    factor_penalty: float = 0.5
    steps: int = 45
    seed: int = 7

    def fit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        id_column: str = "doc_id",
        text: str = "text",
    ) -> ToxicityModel:
        """Fit a model on the full text of the documents labelled 0 or 1 in ``labels``.

        If either class is missing, the model predicts a constant score, which is below 0.5 unless
        all examples are toxic.
        """
        label_expr = training.binary_label(label)
        sample = training.sample_labelled_documents(
            documents, labels, label_expr, self.max_training_rows, id_column, text
        )
        aggregates = (
            count("*"),
            count_if(col("label") == 1),
            F.sum(octet_length("text")),
        )
        num_rows, num_toxic, total_bytes = sample.agg(*aggregates).first()
        prior = math.log((num_toxic + 0.5) / (num_rows - num_toxic + 1))
        if num_toxic in (0, num_rows) or not total_bytes:
            return ToxicityModel(prior)

        distribute_package(documents.sparkSession)
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(2, min(parallelism, total_bytes // _BLOCK_BYTES))
        texts = sample.select(sanitize_text("text"), "label").coalesce(num_partitions)
        blocks = texts.mapInArrow(_pack_examples, "block binary").rdd.map(
            lambda row: pickle.loads(row[0])
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._fit_blocks(blocks, prior, num_toxic)
        finally:
            blocks.unpersist()

    def _fit_blocks(self, blocks: RDD, prior: float, num_toxic: int) -> ToxicityModel:
        """Fit a linear model, initialize the factors from its residuals, then fit both jointly.

        The factors are pretrained so that rare-term weights do not memorize a pair's examples.
        """
        # Slots absent from all toxic texts never get a positive update, so they end up zero anyway.
        toxic_counts = blocks.map(_count_toxic_documents).treeReduce(_merge_counts)
        if not len(toxic_counts.slots):
            return ToxicityModel(prior)
        uniform_weights = np.full(
            toxic_counts.values.shape, num_toxic / toxic_counts.values.sum(), np.float32
        )
        initial_model = ToxicityModel(
            prior - 1, SparseTable(toxic_counts.slots, uniform_weights)
        )
        linear_model = self._descend(blocks, initial_model, self.steps // 3)
        factors = self._first_factors(
            blocks, linear_model, toxic_counts.where(toxic_counts.values[0] > 1)
        )
        pairwise_model = self._descend(
            blocks, ToxicityModel(prior - 1, factors=factors), self.steps // 3
        )
        fitted = self._descend(
            blocks, replace(pairwise_model, weights=initial_model.weights), self.steps
        )
        tables = fitted.weights, fitted.factors
        return ToxicityModel(
            fitted.bias, *(t.where(t.values.max(0) > _NEGLIGIBLE) for t in tables)
        )

    def _descend(self, blocks: RDD, model: ToxicityModel, steps: int) -> ToxicityModel:
        """Train the model using multiplicative updates with momentum.

        Each weight and factor is multiplied by a power of the ratio of its toxic to its non-toxic
        gradient, with the penalty added to the latter. Unlike additive updates, these work for
        both rare and frequent terms, so a few dozen steps are enough.
        """
        weight_velocity = factor_velocity = bias_velocity = 0.0
        for step in range(steps):
            shapes = [
                (*table.values.shape, 2) for table in (model.weights, model.factors)
            ]
            bias_grads, weight_grads, factor_grads = _sum_over_blocks(
                blocks, model.pulls, (2,), *shapes
            )
            step_size = min(1, 4 * (1 - step / steps))
            bias_velocity = bias_velocity / 2 + _BIAS_RATE * _clipped_log_ratio(
                bias_grads + 1e-3, 0
            )
            weight_velocity = (
                _MOMENTUM * weight_velocity
                + _WEIGHT_RATE * _clipped_log_ratio(weight_grads, self.penalty)
            )
            factor_log_ratio = _clipped_log_ratio(factor_grads, self.factor_penalty)
            factor_velocity = (
                _MOMENTUM * factor_velocity + _FACTOR_RATE * factor_log_ratio
            )
            # Interactions are quadratic in the factors, so large factors need smaller steps.
            max_velocity = 1 / (1 + 30 * model.factors.values)
            factor_velocity = np.clip(factor_velocity, -max_velocity, max_velocity)
            weights, weight_velocity = _apply_update_step(
                model.weights, weight_velocity, step_size
            )
            factors, factor_velocity = _apply_update_step(
                model.factors, factor_velocity, step_size
            )
            model = ToxicityModel(
                model.bias + step_size * float(bias_velocity), weights, factors
            )
        return model

    def _first_factors(
        self, blocks: RDD, linear_model: ToxicityModel, counts: SparseTable
    ) -> SparseTable:
        """Initialize factors along the directions in which interactions reduce the loss fastest.

        These are the leading eigenvectors of the term co-occurrence matrix, weighted by the
        residuals of ``linear_model`` (Blondel et al., ECML 2015). They are computed by subspace
        iteration, and each yields one factor for its positive entries and one for its negative ones.
        """
        if len(counts.slots) < 2:
            return _EMPTY_TABLE
        shape = min(self.rank, len(counts.slots)), len(counts.slots)
        subspace = np.random.default_rng(self.seed).standard_normal(shape, np.float32)
        subspace *= counts.values
        for _ in range(self.steps // 4 + 1):
            basis = _orthonormalize(subspace).astype(np.float16)
            compute_product = partial(
                _co_occurrence_product, linear_model, SparseTable(counts.slots, basis)
            )
            (subspace,) = _sum_over_blocks(blocks, compute_product, basis.shape)
        eigenvectors = np.linalg.eigh(basis @ subspace.T)[1][:, ::-1].T @ subspace
        eigenvectors /= np.abs(eigenvectors).max(axis=1, keepdims=True, initial=1e-30)
        pruned = SparseTable(counts.slots, eigenvectors).where(
            (np.abs(eigenvectors) > _SEED_SHARE).any(axis=0)
        )
        factors = np.array([sign * row for row in pruned.values for sign in (1, -1)])[
            : self.rank
        ]
        factors = np.where(factors > _SEED_SHARE, factors, 0)
        factors *= _SEED_SUM / np.maximum(factors.sum(axis=1, keepdims=True), 1)
        return SparseTable(pruned.slots, factors).where(factors.any(axis=0))


def _pack_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, labels in (batch.columns for batch in batches):
        for row_slice in slices_by_size(
            pc.binary_length(texts).to_numpy(), _BLOCK_BYTES
        ):
            block = ExampleBlock(
                TermIndex.of(texts[row_slice]), labels[row_slice].to_numpy()
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})


def _sum_over_blocks(
    blocks: RDD, compute: Callable[[ExampleBlock], list], *shapes: tuple
) -> list[np.ndarray]:
    """Sum the arrays returned by ``compute`` over all blocks, in a deterministic order."""
    offsets = arrays.lengths_to_offsets([math.prod(shape) for shape in shapes])
    broadcast_compute = blocks.context.broadcast(compute)
    num_chunks = math.ceil(offsets[-1] / _CHUNK_VALUES)

    def sum_partition(
        partition_id: int, partition: Iterator[ExampleBlock]
    ) -> list[tuple]:
        total = np.zeros(offsets[-1], np.float32)
        for block in partition:
            total += np.concatenate(broadcast_compute.value(block), axis=None)
        return [
            (chunk_id, (partition_id, chunk))
            for chunk_id, chunk in enumerate(np.array_split(total, num_chunks))
        ]

    partial_sums = blocks.mapPartitionsWithIndex(sum_partition)
    try:
        if num_chunks == 1:
            total = sum(_sort_by_index(partial_sums.values().collect()))
        else:
            sums = partial_sums.groupByKey(num_chunks).mapValues(
                lambda chunks: sum(_sort_by_index(chunks))
            )
            total = np.concatenate(_sort_by_index(sums.collect()))
            sums.cleanShuffleDependencies(blocking=True)
    finally:
        broadcast_compute.destroy()
    return [
        part.reshape(shape) for part, shape in zip(np.split(total, offsets[1:]), shapes)
    ]


def _sort_by_index(
    indexed_arrays: Iterable[tuple[int, np.ndarray]],
) -> list[np.ndarray]:
    return [values for _, values in sorted(indexed_arrays)]


def _count_toxic_documents(block: ExampleBlock) -> SparseTable:
    slots = block.terms.slots
    text_indices, slot_indices = block.terms.entries(slots)
    counts = _scatter_add(slot_indices, text_indices, block.labels[None], len(slots))
    return SparseTable(slots, counts).where(counts[0] > 0)


def _merge_counts(one: SparseTable, other: SparseTable) -> SparseTable:
    slots, slot_indices = np.unique(
        np.append(one.slots, other.slots), return_inverse=True
    )
    counts = np.bincount(slot_indices, np.append(one.values, other.values))
    return SparseTable(slots, counts.astype(np.int32)[None])


def _co_occurrence_product(
    model: ToxicityModel, basis: SparseTable, block: ExampleBlock
) -> list[np.ndarray]:
    """Multiply ``basis`` by the block's residual-weighted term co-occurrence matrix.

    Each residual is divided by the text's term count so that long texts do not dominate.
    """
    (text_indices, slot_indices), num_slots = block.terms.entries(basis.slots), len(
        basis.slots
    )
    residuals = block.labels - training.sigmoid(model.log_odds(block.terms))
    residuals = residuals[None] / np.maximum(
        np.bincount(text_indices, minlength=len(residuals)), 1
    )
    vectors = basis.values.astype(np.float64)
    vector_sums = _scatter_add(text_indices, slot_indices, vectors, block.terms.texts)
    self_interactions = vectors * _scatter_add(
        slot_indices, text_indices, residuals, num_slots
    )
    return [
        _scatter_add(slot_indices, text_indices, residuals * vector_sums, num_slots)
        - self_interactions
    ]


def _scatter_add(
    targets: np.ndarray, sources: np.ndarray, rows: np.ndarray, size: int
) -> np.ndarray:
    """For each row, gather the entries at ``sources`` and sum them into the indices ``targets``."""
    return np.stack([np.bincount(targets, row.take(sources), size) for row in rows])


def _orthonormalize(rows: np.ndarray) -> np.ndarray:
    """Apply Gram-Schmidt in place to avoid copying the large rows."""
    for i, row in enumerate(rows):
        for previous_row in rows[:i]:
            row -= (previous_row @ row) * previous_row
        row /= max(np.linalg.norm(row), 1e-15)
    return rows


def _clipped_log_ratio(class_grads: np.ndarray, penalty: float) -> np.ndarray:
    ratio = (class_grads[..., 1] + 1e-12) / (class_grads[..., 0] + penalty + 1e-12)
    return np.clip(np.log(ratio), -_MAX_LOG_RATIO, _MAX_LOG_RATIO)


def _apply_update_step(
    table: SparseTable, velocity: np.ndarray, step_size: float
) -> tuple[SparseTable, np.ndarray]:
    """Apply one update, capped at 2x, and prune near-zero slots from the table and velocity."""
    updated = SparseTable(
        table.slots,
        table.values * np.exp(step_size * np.minimum(velocity, math.log(2))),
    )
    is_active = updated.values.max(axis=0) > _VANISHED * min(
        1, updated.values.max(initial=0)
    )
    return updated.where(is_active), velocity[:, is_active]

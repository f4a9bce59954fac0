"""Shared classifier utilities: holdout splits, bounded sampling and a gradient optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    lit,
    pmod,
    when,
    xxhash64,
)

from usagerank.runtime import materialize

_SAMPLE_PARTITIONS = 12
_DRAW_RANGE = 1 << 53


def is_held_out(id_column: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``."""
    return crc32(col(id_column).cast("string")) % num_folds == fold


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: Column,
    max_rows: int,
    id_column: str,
    text: str,
    balanced: bool = False,
) -> DataFrame:
    """Materialize ``(draw, text, label)`` for at most ``max_rows`` labelled documents.

    Rows are sampled by id hash, so the sample and its order by ``draw`` are independent of
    partitioning and retries. With ``balanced``, each class contributes about the same number of
    rows, or all of its rows if it has fewer. Null ids, null labels and ids with conflicting labels
    are dropped. Documents are deduplicated by id, keeping the first text in sort order.
    """
    valid_labels = (
        labels.select(col(id_column).alias("id"), label.alias("label"))
        .dropna()
        .join(documents.select(col(id_column).alias("id")), "id", "left_semi")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
    )
    valid_labels = materialize(valid_labels)
    stratum = col("label") if balanced else lit(0)
    counts = (
        valid_labels.groupBy(stratum.alias("stratum"))
        .count()
        .limit(max_rows + 1)
        .collect()
    )
    if len(counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every class")

    # Scaling by the stratum size makes ``draw`` the row's expected rank within its stratum.
    stratum_size = (
        create_map(*(lit(value) for row in counts for value in row))[stratum]
        if counts
        else 0
    )
    sampled_labels = (
        valid_labels.withColumn(
            "draw", pmod(xxhash64("id"), _DRAW_RANGE) / _DRAW_RANGE * stratum_size
        )
        .where(col("draw") < max_rows)
        .orderBy("draw", "id")
        .limit(max_rows)
    )
    return materialize(
        documents.select(col(id_column).alias("id"), col(text).alias("text"))
        .join(broadcast(sampled_labels), "id")
        .repartition(_SAMPLE_PARTITIONS, "id")
        .groupBy("id", "draw", "label")
        .agg(F.min("text").alias("text"))
        .select("draw", "text", "label")
    )


def binary_label(column: str) -> Column:
    """Return the label as an int if it is 0 or 1, otherwise null."""
    value = col(column).try_cast("double")
    return when(value.isin(0, 1), value.cast("int"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log odds of the positive class, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def minimize(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place using Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for gradient, parameter, m, v in zip(
            compute_gradients(), parameters, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)

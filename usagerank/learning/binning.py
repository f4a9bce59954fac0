"""Candidate split thresholds for trees, computed per model from its training rows only."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnan, least, lit, posexplode, when

from usagerank.shipping import distribute_package

# Values are rounded to this many significant bits before computing quantiles. Counts on this fixed
# grid can be merged in any order, and their number per feature is bounded regardless of row count.
GRID_BITS = 16

# The last digits of a mean or standard deviation depend on the order of the log rows. Placing each
# cut just above its quantile keeps this floating-point noise from moving a user into another bin.
CUT_MARGIN = 1e-9

# Up to this many cuts, a linear scan is faster than a binary search.
MAX_COMPARED_CUTS = 64

_COMPARED_ROWS = 2048
_MAX_QUANTIZED_VALUE = 1e290
_MAX_DOUBLE = np.finfo(np.float64).max


class Binning:
    """Ascending cut points per column. A value's bin index is the number of cuts below it.

    Without a ``missing`` sentinel, each feature maps to one column. With a sentinel, all features
    appear twice: first with missing values sorted lowest, then with them sorted highest. A split's
    choice of column therefore also determines the direction of missing values.
    """

    def __init__(self, cuts: Sequence[Sequence[float]], missing: float | None = None):
        self.cuts = [np.unique(np.asarray(values, dtype=float)) for values in cuts]
        self.missing = missing
        self.columns_per_feature = 1 if missing is None else 2
        self.features = len(self.cuts) // self.columns_per_feature
        self.width = 1 + max(map(len, self.cuts), default=0)
        self.bin_type = np.min_scalar_type(self.width - 1)

    @classmethod
    def of_features(
        cls, cuts: Sequence[Sequence[float]], missing: float | None
    ) -> Binning:
        if missing is None:
            return cls(cuts)
        bounds = -_MAX_DOUBLE, _MAX_DOUBLE
        return cls([[*values, bound] for bound in bounds for values in cuts], missing)

    def columns_of(self, features: np.ndarray) -> np.ndarray:
        return np.add.outer(
            np.arange(self.columns_per_feature) * self.features, features
        ).ravel()

    def by_feature(self, column_values: np.ndarray) -> np.ndarray:
        """Sum per-column values into per-feature totals along the last axis."""
        return sum(
            np.split(np.asarray(column_values), self.columns_per_feature, axis=-1)
        )

    def apply(self, features: pa.Array) -> np.ndarray:
        """Return the matrix of bin indices for an Arrow column of feature arrays."""
        values = features.flatten().to_numpy(zero_copy_only=False)
        return self.bins_of(values.reshape(len(features), -1))

    def bins_of(self, values: np.ndarray) -> np.ndarray:
        if self.missing is not None:
            is_missing = np.isnan(values) | (values == self.missing)
            values = np.hstack(
                [np.where(is_missing, fill, values) for fill in (-np.inf, np.inf)]
            )
        bins = np.empty((len(values), len(self.cuts)), self.bin_type)
        for start in range(0, len(values), _COMPARED_ROWS):
            chunk = slice(start, start + _COMPARED_ROWS)
            for index, cuts in enumerate(self.cuts):
                bins[chunk, index] = _count_cuts_below(
                    cuts, values[chunk, index].astype(float)
                )
        return bins


def fit_binnings(
    df: DataFrame,
    max_bins: int | None,
    held_out: Sequence[int],
    missing: float | None = None,
) -> list[Binning]:
    """Fit a quantile binning for each held-out fold on the remaining folds, in a single pass.

    With ``max_bins=None``, every distinct value is a cut. This is intended for counts and codes,
    whose cardinality stays low: k distinct counts require at least k(k-1)/2 log rows. If a
    ``missing`` sentinel is set, the sentinel, null and NaN are all excluded from the quantiles.
    """

    def compute_cuts(value_counts: pa.Table) -> pa.Table:
        ordered = value_counts.drop_null().sort_by("value")
        value, fold, count = (
            ordered[name].to_numpy() for name in ("value", "fold", "count")
        )
        cuts = [
            _quantile_cuts(value[fold != k], count[fold != k], max_bins)
            for k in held_out
        ]
        cuts_array = pa.array([cuts], pa.list_(pa.list_(pa.float64())))
        return pa.table({"feature": value_counts["feature"][:1], "cuts": cuts_array})

    distribute_package(df.sparkSession)
    value = col("value") if max_bins is None else _quantize(col("value"))
    if missing is not None:
        value = when(~isnan("value") & (col("value") != missing), value)
    feature_cuts = sorted(
        with_fold(df)
        .select("fold", posexplode("features").alias("feature", "value"))
        .groupBy("feature", "fold", value.alias("value"))
        .count()
        .groupBy("feature")
        .applyInArrow(compute_cuts, "feature int, cuts array<array<double>>")
        .collect()
    )
    cuts_by_model = (
        [row.cuts[index] for row in feature_cuts] for index in range(len(held_out))
    )
    return [Binning.of_features(cuts, missing) for cuts in cuts_by_model]


def with_fold(df: DataFrame) -> DataFrame:
    return df if "fold" in df.columns else df.withColumn("fold", lit(0))


def _count_cuts_below(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the sorted cuts strictly below each value. NaN sorts above all numbers."""
    if not 0 < len(cuts) <= MAX_COMPARED_CUTS or math.isnan(cuts[-1]):
        return np.searchsorted(cuts, values)
    at_or_above = (cuts[:, np.newaxis] >= values).view(np.uint8)
    return len(cuts) - at_or_above.sum(axis=0, dtype=np.uint8)


def _quantize(value: Column) -> Column:
    """Round to ``GRID_BITS`` significant bits using Veltkamp splitting."""
    clamped = greatest(
        least(value, lit(_MAX_QUANTIZED_VALUE)), lit(-_MAX_QUANTIZED_VALUE)
    )
    scaled = clamped * (2.0 ** (53 - GRID_BITS) + 1)
    return scaled - (scaled - clamped)


def _quantile_cuts(
    values: np.ndarray, counts: np.ndarray, max_bins: int | None
) -> np.ndarray:
    """Return the upper edge of each quantile's grid cell, given sorted values and their counts."""
    if max_bins is None or not len(values):
        return np.unique(values)
    ranks = np.arange(1, max_bins) * counts.sum()
    centres = values[np.searchsorted(np.cumsum(counts) * max_bins, ranks)]
    half_width = np.ldexp(abs(np.sign(centres)), np.frexp(centres)[1] - GRID_BITS - 1)
    return np.unique(centres + half_width + CUT_MARGIN * abs(centres))

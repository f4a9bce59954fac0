"""Embedding whitening using shifted CholeskyQR (Fukaya et al., SIAM J. Sci. Comput. 2020).

Forming a covariance matrix squares the condition number, so low-variance directions are lost to
rounding error. This module computes a QR factorisation of the centred data matrix A instead. Each
pass accumulates the Gram matrix of the partially orthogonalised rows and computes its Cholesky
factor, with a diagonal shift where the factorisation could break down. The product of the factors
is R, which has the same singular values and right singular vectors as A.

Q is never materialized: each pass recomputes it with triangular solves. Input rows are never
shuffled, and a failed task only needs to reread its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, greatest, least, when

from usagerank.errors import InvalidInput
from usagerank.llm import arrays
from usagerank.llm.vectors import is_finite
from usagerank.runtime import materialize
from usagerank.shipping import distribute_package
from usagerank.sources import files
from usagerank.sources.tables import materialize_table

_MACHINE_EPSILON = np.finfo(np.float64).eps

# Once the Gram matrix is this close to the identity, one more factorisation makes Q orthonormal.
_ORTHONORMALITY_TOLERANCE = 0.5


@dataclass(frozen=True)
class WhiteningModel:
    """Principal components of ``count`` vectors, sorted by descending population variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    """One unit row per direction of nonzero variance. Its largest-magnitude entry is positive."""
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def fits(self, vector_col: str) -> Column:
        """Return whether a vector is finite and matches the model's input dimension."""
        return is_finite(vector_col) & (F.size(vector_col) == len(self.mean))

    def transform(self, vector_col: str, n_components: int | None = None) -> Column:
        """Centre a vector, project it onto the top ``n_components`` and scale to unit variance.

        Vectors that fail :meth:`fits` map to null. The output is shorter if the model has fewer
        components than requested. Only ``vector_col`` is read, so other columns cannot interfere.
        """
        mean = self.mean
        scaled = (self.components.T / np.sqrt(self.variances))[:, :n_components]
        return _map_vectors(lambda rows: (rows - mean) @ scaled, vector_col, len(mean))

    def restore(self, whitened_col: str, n_components: int | None = None) -> Column:
        """Invert :meth:`transform` for the same ``n_components``. Dropped components are lost.

        Vectors that are non-finite or have the wrong dimension map to null.
        """
        mean = self.mean
        scaled = (self.components * np.sqrt(self.variances)[:, None])[:n_components]
        return _map_vectors(
            lambda rows: rows @ scaled + mean, whitened_col, len(scaled)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so later vectors and queries use the same basis."""
        axes = arrays.matrix_to_lists(self.components)
        components_df = spark.createDataFrame(
            pa.table({"at": np.arange(len(axes)), "axis": axes})
        )
        materialize_table(components_df, files.join(path, "components"))
        moments = {"mean": self.mean.tolist(), "variances": self.variances.tolist()}
        files.commit(spark, path, {"count": self.count, **moments})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        if not files.is_committed(spark, path):
            raise InvalidInput(f"{path} holds no complete model")
        record = files.read_commit_record(spark, path)
        mean = np.array(record["mean"])
        variances = np.array(record["variances"])
        axes = (
            spark.read.parquet(files.join(path, "components")).toArrow().sort_by("at")
        )
        components = arrays.flatten(axes["axis"])[1].reshape(len(variances), len(mean))
        return cls(record["count"], mean, components, variances)


@dataclass(frozen=True)
class CholeskyWhitening:
    """Estimator that fits a ``WhiteningModel`` with shifted CholeskyQR.

    Fitting takes one pass for the mean and up to ``max_passes`` more (two for well-conditioned
    data). Matrices collected to the driver or sent to tasks are at most ``max_dimensions`` by
    ``max_dimensions``. Higher-dimensional vectors are rejected.
    """

    max_passes: int = 4
    max_dimensions: int = 4096

    def __post_init__(self) -> None:
        if self.max_passes < 1:
            raise ValueError("max_passes must be at least 1")

    def fit(self, df: DataFrame, vector_col: str = "embedding") -> WhiteningModel:
        """Fit on all finite vectors of the most common dimension, choosing the smallest on a tie.

        Null vectors, empty vectors and vectors with null or non-finite elements are skipped. Rows
        are not deduplicated, and other columns are ignored. Zero-variance directions are dropped,
        so empty or constant input yields no components. Components with equal variance form an
        arbitrary orthonormal basis of their subspace.
        """
        vectors_df, count, mean = self._centre(df, vector_col)
        empty_model = WhiteningModel(count, mean, np.zeros((0, len(mean))), np.zeros(0))
        if count < 2 or not (gram := _gram(vectors_df, mean, ())).any():
            return empty_model

        factors, identity = [], np.eye(len(mean))
        while len(factors) + 1 < self.max_passes:
            factors.append(_shifted_cholesky(gram, count))
            gram = _gram(vectors_df, mean, factors)
            if np.linalg.norm(gram - identity) < _ORTHONORMALITY_TOLERANCE:
                break
        r_factor = reduce(np.matmul, [_unshifted_factor(gram), *reversed(factors)])
        _, singular_values, axes = np.linalg.svd(r_factor)

        stddev = singular_values / np.sqrt(count)
        # A standard deviation below this threshold may be rounding error from the mean or factors.
        retained = stddev > 4 * len(mean) * _MACHINE_EPSILON * (
            stddev[0] + np.linalg.norm(mean)
        )
        signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
        return WhiteningModel(
            count, mean, (signs[:, None] * axes)[retained], stddev[retained] ** 2
        )

    def identity_error(self, whitened_df: DataFrame, vector_col: str) -> float:
        """Return the largest absolute entry of ``covariance - identity``, or 0 with no vectors."""
        vectors_df, count, mean = self._centre(whitened_df, vector_col)
        if not count:
            return 0.0
        return float(
            np.abs(_gram(vectors_df, mean, ()) / count - np.eye(len(mean))).max()
        )

    def _centre(
        self, df: DataFrame, vector_col: str
    ) -> tuple[DataFrame, int, np.ndarray]:
        """Return the training vectors, their count and their mean."""
        vectors_df = df.select(col(vector_col).alias("vector"))
        distribute_package(vectors_df.sparkSession)
        schema = "size long, at long, rows long, total double, low double, high double"
        mean = F.sum("total") / F.sum("rows")
        stats_df = materialize(
            vectors_df.mapInArrow(_entry_sums, schema)
            .groupBy("size", "at")
            # Clamp to [min, max] so the mean of a constant dimension is exact despite rounding.
            .agg(F.sum("rows"), greatest(F.min("low"), least(mean, F.max("high"))))
            .toDF("size", "at", "count", "mean")
        )
        most_common = stats_df.orderBy(desc("count"), "size").first()
        if most_common is None:
            return vectors_df, 0, np.zeros(0)
        size = most_common["size"]
        count = most_common["count"]
        if size > self.max_dimensions:
            raise InvalidInput(
                f"the vectors have {size} entries, more than {self.max_dimensions}"
            )
        means = sorted(
            stats_df.where(col("size") == size).select("at", "mean").collect()
        )
        return (
            vectors_df.where(F.size("vector") == size),
            count,
            np.array([r[1] for r in means]),
        )


def _finite_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each batch's finite, non-empty vectors as one matrix per vector size."""
    for batch in batches:
        sizes = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
        for size in np.unique(sizes[sizes > 0]):
            matrix = arrays.lists_to_matrix(batch["vector"].filter(sizes == size))
            if (finite_mask := np.isfinite(matrix).all(axis=1)).any():
                yield matrix[finite_mask].astype(np.float64, copy=False)


def _entry_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for matrix in _finite_matrices(batches):
        count, size = matrix.shape
        keys = {
            "size": np.full(size, size),
            "at": np.arange(size),
            "rows": np.full(size, count),
        }
        stats = {
            "total": matrix.sum(axis=0),
            "low": matrix.min(axis=0),
            "high": matrix.max(axis=0),
        }
        yield pa.record_batch(keys | stats)


def _map_vectors(
    func: Callable[[np.ndarray], np.ndarray], vector_col: str, size: int
) -> Column:
    """Apply a matrix function to finite vectors of length ``size``. Other vectors map to null."""

    @arrow_udf("array<double>")
    def transform_batch(vectors: pa.Array) -> pa.Array:
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False, writable=True)
        matrix = arrays.flatten(vectors)[1].reshape(valid_mask.sum(), size)
        valid_mask[np.flatnonzero(valid_mask)] = finite_mask = np.isfinite(matrix).all(
            axis=1
        )
        indices = pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask)
        return arrays.matrix_to_lists(func(matrix[finite_mask])).take(indices)

    distribute_package(SparkSession.active())
    return transform_batch(when(F.size(vector_col) == size, col(vector_col)))


def _gram(
    rows: DataFrame, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the centred rows after applying each factor's inverse in order."""
    size = len(mean)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for matrix in _finite_matrices(batches):
            columns = np.ascontiguousarray((matrix - mean).T)
            for factor in factors:
                _solve_in_place(factor.T, columns)
            gram += columns @ columns.T
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "value": gram.ravel()[flat_indices]}
        )

    distribute_package(rows.sparkSession)
    partials_df = rows.mapInArrow(compute_partial_gram, "cell long, value double")
    flat_indices, sums = partials_df.groupBy("cell").sum("value").toArrow().columns
    upper = np.zeros((size, size))
    upper.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return upper + np.triu(upper, 1).T


def _solve_in_place(lower: np.ndarray, columns: np.ndarray) -> None:
    """Solve by recursive block forward substitution, so most work is matrix multiplication."""
    mid = len(lower) // 2
    if not mid:
        columns /= lower
        return
    _solve_in_place(lower[:mid, :mid], columns[:mid])
    columns[mid:] -= lower[mid:, :mid] @ columns[:mid]
    _solve_in_place(lower[mid:, mid:], columns[mid:])


def _shifted_cholesky(gram: np.ndarray, count: int) -> np.ndarray:
    """Return the upper Cholesky factor, using a shift larger than any eigenvalue's rounding error.

    Assumes the error of summing ``count`` rows grows with the square root of ``count``.
    """
    size = len(gram)
    shift = 11 * (np.sqrt(count) + size + 1) * _MACHINE_EPSILON * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(size), upper=True)


def _unshifted_factor(gram: np.ndarray) -> np.ndarray:
    """Factor without a shift, using eigendecomposition instead of Cholesky if nearly singular."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    if eigenvalues[0] > np.sqrt(_MACHINE_EPSILON) * eigenvalues[-1]:
        return np.linalg.cholesky(gram, upper=True)
    return np.sqrt(np.maximum(eigenvalues, 0))[:, None] * eigenvectors.T

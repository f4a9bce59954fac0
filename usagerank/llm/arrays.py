"""Utilities for ragged arrays, stored as flat NumPy arrays with offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return flatten(lists)[1].reshape(len(lists), -1)

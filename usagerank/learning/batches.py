"""Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``rows``, for work that has a high cost per batch."""
    waiting, size = [], 0
    for batch in filter(len, batches):
        waiting.append(batch)
        size += len(batch)
        if size >= rows:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, size = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def to_matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long lists as one row each."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)

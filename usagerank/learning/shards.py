"""Binned training rows, distributed across the cluster as shards of NumPy arrays."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from usagerank.learning.binning import Binning, with_fold
from usagerank.runtime import materialize

# Flush a shard when it reaches either limit. It is copied several times when loaded into a task.
SHARD_ROWS = 250_000
SHARD_BYTES = 8 << 20

# Rows are read once per tree level. This storage level avoids decompressing them on every pass.
SHARD_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


class Shard(NamedTuple):
    """A block of training rows."""

    bins: Sequence[np.ndarray]
    """Bin indices of the rows, with one array per model's binning."""
    label: np.ndarray
    fold: np.ndarray
    key: np.ndarray
    """Hash of each uid. It seeds random draws, keeping them deterministic across task retries."""

    @property
    def users(self) -> np.ndarray:
        return np.ones(len(self.key))

    def uniform(self, salts: np.ndarray, bits: int) -> np.ndarray:
        """Draw an integer below ``2**bits`` per salt (from :func:`generate_salts`) and row."""
        draws = np.multiply.outer(salts, self.key)
        draws >>= np.uint64(64 - bits)
        return draws.view(np.int64)


class CellShard(NamedTuple):
    """A block of weighted rows. ``users`` counts the users with the same bins, label and fold."""

    bins: Sequence[np.ndarray]
    label: np.ndarray
    fold: np.ndarray
    users: np.ndarray


def generate_salts(seed: int, count: int) -> np.ndarray:
    """Generate odd 64-bit multipliers, each of which maps the row keys to a new random draw."""
    return np.random.default_rng(seed).integers(
        2**64, size=count, dtype=np.uint64
    ) | np.uint64(1)


def pack_shards(
    rows: DataFrame, binnings: Sequence[Binning], num_partitions: int
) -> RDD:
    """Build an RDD of :class:`Shard`, hash-partitioned by uid.

    Tree learners scan the shards once per tree level with a different function each time. Using an
    RDD avoids query planning on every pass.
    """

    def extract_fields(batch: pa.RecordBatch) -> list[np.ndarray]:
        label, fold, key = (column.to_numpy() for column in batch.columns[1:])
        bins = (binning.apply(batch["features"]) for binning in binnings)
        return [*bins, label, fold, key.view(np.uint64)]

    partitioned = with_fold(rows).repartition(num_partitions, "uid")
    fields = partitioned.selectExpr(
        "features", "tinyint(label)", "smallint(fold)", "xxhash64(uid)"
    )
    return _pack_shards(fields, Shard, extract_fields)


def count_cells(rows: DataFrame, binnings: Sequence[Binning]) -> DataFrame:
    """Materialize ``(bins, label, fold, count)``, where ``bins`` packs the bins of all binnings.

    Identical rows are aggregated before the shuffle, so frequent combinations do not cause skew.
    """
    record_dtype = _record_type(binnings)

    def encode_bins(features: pa.Array) -> pa.Array:
        records = np.empty(len(features), record_dtype)
        for name, binning in zip(record_dtype.names, binnings):
            records[name] = binning.apply(features)
        arrow_type = pa.binary(record_dtype.itemsize)
        buffer = pa.py_buffer(records.tobytes())
        return pa.Array.from_buffers(arrow_type, len(records), [None, buffer]).cast(
            pa.binary()
        )

    bins = arrow_udf(encode_bins, "binary")("features").alias("bins")
    cells = with_fold(rows).select(bins, "label", "fold")
    return materialize(cells.groupBy(*cells.columns).count())


def pack_cells(
    cells: DataFrame, binnings: Sequence[Binning], num_partitions: int
) -> RDD:
    """Build an RDD of :class:`CellShard`, sorted so that retried tasks sum in the same order."""
    record_dtype = _record_type(binnings)

    def extract_fields(batch: pa.RecordBatch) -> list[np.ndarray]:
        records = np.frombuffer(b"".join(batch["bins"].to_pylist()), record_dtype)
        scalars = (column.to_numpy() for column in batch.columns[1:])
        return [*(records[name] for name in record_dtype.names), *scalars]

    partitioned = cells.repartition(num_partitions, "bins").sortWithinPartitions(
        *cells.columns
    )
    return _pack_shards(partitioned, CellShard, extract_fields)


def _record_type(binnings: Sequence[Binning]) -> np.dtype:
    return np.dtype(
        [("", binning.bin_type, (len(binning.cuts),)) for binning in binnings]
    )


def _pack_shards(
    rows: DataFrame,
    kind: type[Shard | CellShard],
    extract_fields: Callable[[pa.RecordBatch], list[np.ndarray]],
) -> RDD:
    max_rows, max_bytes = SHARD_ROWS, SHARD_BYTES

    def serialize_shard(chunks: list[list[np.ndarray]]) -> pa.RecordBatch:
        fields = [np.concatenate(field) for field in zip(*chunks)]
        return pa.record_batch(
            {"shard": [pickle.dumps(kind(fields[:-3], *fields[-3:]))]}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, num_rows = [], 0
        for batch in batches:
            chunks.append(extract_fields(batch))
            num_rows += len(batch)
            num_bytes = sum(field.nbytes for chunk in chunks for field in chunk)
            if num_rows >= max_rows or num_bytes >= max_bytes:
                yield serialize_shard(chunks)
                chunks, num_rows = [], 0
        if chunks:
            yield serialize_shard(chunks)

    return rows.mapInArrow(pack_partition, "shard binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )

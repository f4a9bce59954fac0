"""Parquet storage for trees. Tasks read large models directly from the shared directory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from usagerank.learning.trees import Trees
from usagerank.runtime import new_run_dir

FOREST_SCHEMA = (
    "group int, size int, depth int, feature array<int>, last_bin array<int>, left array<int>, "
    "value array<float>"
)

# During boosting or loading, a model with more nodes than this spills to the shared directory.
MAX_HELD_NODES = 100_000

_INDEX_FIELDS = ("feature", "last_bin", "left")
_GROUPS_PER_READ = 8


class TreeFile(NamedTuple):
    """A reference to the tree groups in one file of the table in ``folder``."""

    folder: str
    uri: str
    size: int
    root_total: float

    @property
    def nbytes(self) -> int:
        """Approximate number of bytes this reference adds to a serialized task."""
        return len(self.folder) + len(self.uri)

    def read(self) -> Iterator[Trees]:
        # Hadoop uses the s3a scheme, while PyArrow expects s3.
        filesystem, path = fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        with filesystem.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(
                _GROUPS_PER_READ, use_threads=False
            ):
                yield from from_table(batch)


class FinishedTrees:
    """Buffers a model's completed tree groups during training, spilling older ones to Parquet."""

    def __init__(self, spark: SparkSession):
        self.spark, self.count = spark, 0
        self.held: list[Trees] = []
        self.folder: str | None = None

    def append(self, trees: Trees) -> None:
        self.held.append(trees)
        self.count += 1
        if sum(len(group.left) for group in self.held) > MAX_HELD_NODES:
            self._write_held()

    def groups(self) -> list[Trees] | list[TreeFile]:
        """Return all groups. If any have spilled, flush the rest and return file references."""
        if not self.folder:
            return list(self.held)
        if self.held:
            self._write_held()
        return list_tree_files(self.spark, self.folder)

    def _write_held(self) -> None:
        self.folder = self.folder or new_run_dir(self.spark, "trees")
        df = self.spark.createDataFrame(
            to_table(self.held, self.count - len(self.held))
        )
        df.coalesce(1).write.mode("append").parquet(self.folder)
        self.held = []


def iter_tree_groups(groups: Iterable[Trees | TreeFile]) -> Iterator[Trees]:
    """Yield all groups in order, reading files in small batches to limit memory use."""
    for group in groups:
        yield from group.read() if isinstance(group, TreeFile) else [group]


def list_tree_files(spark: SparkSession, path: str) -> list[TreeFile]:
    """List a table's files in group order. Each file must hold a contiguous range of groups."""
    root_total = expr(
        "aggregate(slice(value, 1, size), 0D, (total, root) -> total + root)"
    )
    file_stats = (
        spark.read.parquet(path)
        .groupBy(col("_metadata.file_path").alias("uri"))
        .agg(F.sum("size"), F.sum(root_total), F.min("group").alias("first"))
        .collect()
    )
    return [
        TreeFile(path, *row[:3])
        for row in sorted(file_stats, key=lambda row: row["first"])
    ]


def required_file_count(spark: SparkSession, path: str) -> int:
    """Return the number of files needed for a stored tree table, or 0 if it fits in memory."""
    num_nodes = spark.read.parquet(path).agg(F.sum(F.size("last_bin"))).first()[0] or 0
    return math.ceil(num_nodes / MAX_HELD_NODES) if num_nodes > MAX_HELD_NODES else 0


def read_range_partitioned(
    spark: SparkSession, path: str, num_partitions: int
) -> DataFrame:
    """Read a tree table, range-partitioned and sorted by group."""
    df = spark.read.parquet(path)
    return df.repartitionByRange(num_partitions, "group").sortWithinPartitions("group")


def to_table(groups: Sequence[Trees], start: int = 0) -> pa.Table:
    """Build one row per tree group, numbered from ``start``, with an array per node field."""
    types = {
        "size": pa.int32(),
        "depth": pa.int32(),
        **dict.fromkeys(_INDEX_FIELDS, pa.list_(pa.int32())),
        "value": pa.list_(
            pa.from_numpy_dtype(groups[0].value.dtype if groups else float)
        ),
    }
    fields = {
        name: pa.array([getattr(g, name) for g in groups], types[name])
        for name in types
    }
    return pa.table(
        {"group": pa.array(range(start, start + len(groups)), pa.int32()), **fields}
    )


def from_table(table: pa.Table | pa.RecordBatch) -> Iterator[Trees]:
    for size, depth, *arrays in zip(*(table[name] for name in Trees._fields)):
        trees = Trees(
            size.as_py(), depth.as_py(), *(array.values.to_numpy() for array in arrays)
        )
        yield trees.compact(trees.value.dtype)

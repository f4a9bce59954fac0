"""Versioned Parquet tables written in numbered batches, for idempotent jobs.

Each batch is a plain Parquet directory ``batch=N``, visible only once it has a commit marker. An
interrupted write leaves the table unchanged, and rewriting a committed batch is a no-op.
Each table assumes a single writer, and data is never deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from usagerank.operators.reshape import union_all
from usagerank.operators.skew import HeavyKeys, lookup_join
from usagerank.runtime import materialize
from usagerank.sources import files
from usagerank.sources.tables import write_table

BUCKET_ROWS_CONFIG_KEY = "spark.usagerank.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000


class KeyFilter:
    """A filter built from the distinct non-null values of a key column."""

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        self.values = materialize(rows.select(column).dropna().distinct())
        self.size = self.values.count()

    def narrow(self, rows: DataFrame, heavy: HeavyKeys | None = None) -> DataFrame:
        """Semi-join ``rows`` against the filter keys. Pass ``heavy`` to skip skew detection."""
        matched_df = lookup_join(
            rows, self.values, [self.column], "left_semi", heavy, self.size
        )
        return matched_df.select(*rows.columns)

    def in_buckets(self, count: int) -> Column:
        """Return a partition filter for the hash buckets, out of ``count``, containing the keys."""
        bucket_ids = (
            self.values.select(_hash_bucket(self.column, count)).distinct().collect()
        )
        return expr(
            f"bucket IN ({', '.join(str(row[0]) for row in bucket_ids) or 'NULL'})"
        )


@dataclass(eq=False)
class AppendTable:
    """An append-only table that reads as the union of its committed batches.

    After ``snapshot_every`` batches, one Spark job compacts the table into ``snapshot=N``, where
    later reads start. With ``cluster_by``, each directory is hash-bucketed on that column. The
    bucket count scales with the row count, so key lookups cost the same as the table grows.
    """

    spark: SparkSession
    folder: str
    cluster_by: str | None = None
    snapshot_every: int | None = None

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
        notes: Any = None,
        size: int | None = None,
    ) -> None:
        """Append a batch. ``notes`` is any JSON-serializable metadata to commit with it.

        For a clustered table, pass the row count as ``size`` to avoid a checkpoint and count.
        """
        if self.has(batch_id):
            return
        snapshot_id = next(self._committed("snapshot"), None)
        self._require_after(snapshot_id, batch_id)
        if self.cluster_by and size is None:
            rows = materialize(rows)
            size = rows.count()
        self._write(rows, size or 0, self._path(batch_id), partition_by, notes)
        if (
            self.snapshot_every
            and len(recent_ids := self.batches(snapshot_id)) >= self.snapshot_every
        ):
            size = self.read().count() if self.cluster_by else 0
            self._write(
                self.read(), size, self._path(recent_ids[-1], "snapshot"), partition_by
            )

    def read(self, only: KeyFilter | None = None) -> DataFrame:
        """Read the table, filtered by ``only`` if given. Added columns are null in older rows."""
        if only is None and self.snapshot_every is None:
            return self._current(self.read_batches(self.batches(), "batch")).drop(
                "batch"
            )
        batch_dfs = self._parts(only)
        df = only.narrow(union_all(batch_dfs)) if only else union_all(batch_dfs)
        return (self._current(df) if len(batch_dfs) > 1 else df).drop("batch")

    def read_buckets(self, key_filter: KeyFilter) -> DataFrame:
        """Read all stored rows, unmerged, from the buckets containing the filter's keys."""
        return union_all(self._parts(key_filter)).drop("batch")

    def read_batches(
        self, batch_ids: Sequence[int], batch_col: str | None = None
    ) -> DataFrame:
        """Read batches that share a schema, optionally adding the batch ID as ``batch_col``."""
        if not batch_ids:
            raise FileNotFoundError(f"{self.folder} holds no committed batch")
        df = self._scan(
            self.folder, [self._path(batch_id) for batch_id in batch_ids]
        ).drop("bucket")
        return (
            df.withColumnRenamed("batch", batch_col) if batch_col else df.drop("batch")
        )

    def batches(self, after: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, skipping IDs <= ``after`` unchecked."""
        return sorted(self._committed("batch", after))

    def last_batch(self) -> int | None:
        return next(self._committed("batch"), None)

    def has(self, batch_id: int) -> bool:
        return files.is_committed(self.spark, self._path(batch_id))

    def notes(self, batch_id: int) -> Any:
        return files.read_commit_record(self.spark, self._path(batch_id))["notes"]

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return versions_df

    def _require_after(self, last_id: int | None, batch_id: int) -> None:
        if last_id is not None and batch_id < last_id:
            raise ValueError(
                f"batch {batch_id} comes before batch {last_id} of {self.folder}"
            )

    def _path(self, number: int, kind: str = "batch") -> str:
        return files.join(self.folder, f"{kind}={number}")

    def _committed(self, kind: str, after: int | None = None) -> Iterator[int]:
        """Iterate over the IDs of committed batches or snapshots, newest first."""
        name_parts = (
            name.partition("=") for name in files.list_dir(self.spark, self.folder)
        )
        ids = sorted(
            (int(number) for prefix, _, number in name_parts if prefix == kind),
            reverse=True,
        )
        candidate_ids = (number for number in ids if after is None or number > after)
        return (
            n
            for n in candidate_ids
            if files.is_committed(self.spark, self._path(n, kind))
        )

    def _live(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and subsequent batches by ID, newest first."""
        snapshot_id = next(self._committed("snapshot"), None)
        paths = {
            batch_id: self._path(batch_id)
            for batch_id in self._committed("batch", snapshot_id)
        }
        return (
            paths
            if snapshot_id is None
            else paths | {snapshot_id: self._path(snapshot_id, "snapshot")}
        )

    def _parts(self, only: KeyFilter | None) -> list[DataFrame]:
        batch_dfs = [
            self._open(path, number, only) for number, path in self._live().items()
        ]
        if not batch_dfs:
            raise FileNotFoundError(f"{self.folder} holds no committed batch")
        return batch_dfs

    def _write(
        self,
        rows: DataFrame,
        size: int,
        path: str,
        partition_by: Sequence[str],
        notes: Any = None,
    ) -> None:
        rows_per_bucket = int(
            self.spark.conf.get(BUCKET_ROWS_CONFIG_KEY, str(DEFAULT_BUCKET_ROWS))
        )
        num_buckets = 1 + size // rows_per_bucket
        schema = rows.schema.jsonValue()
        if self.cluster_by:
            partition_by = [*partition_by, "bucket"]
            rows = (
                rows.withColumn("bucket", _hash_bucket(self.cluster_by, num_buckets))
                .hint("rebalance", *partition_by)
                .sortWithinPartitions(*partition_by, self.cluster_by)
            )
        write_table(rows, path, partition_by)
        files.commit(
            self.spark, path, {"schema": schema, "buckets": num_buckets, "notes": notes}
        )

    def _scan(self, base: str, paths: Sequence[str]) -> DataFrame:
        """Read with the committed schema plus ``batch`` and ``bucket``, even for empty batches."""
        stored_schema = StructType.fromJson(
            files.read_commit_record(self.spark, paths[-1])["schema"]
        )
        schema = stored_schema.add("batch", "long").add("bucket", "integer")
        df = self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
        return df.select(*schema.names)

    def _open(self, path: str, number: int, only: KeyFilter | None) -> DataFrame:
        df = self._scan(path, [path]).withColumn("batch", lit(number))
        num_buckets = files.read_commit_record(self.spark, path).get("buckets", 1)
        if only and only.column == self.cluster_by and num_buckets > 1:
            df = df.where(only.in_buckets(num_buckets))
        return df.drop("bucket")


class UpsertTable(AppendTable):
    """A table with one row per key, taken from the latest batch containing that key."""

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        keys: Sequence[str],
        snapshot_every: int = 8,
        cluster_by: str | None = None,
    ):
        super().__init__(spark, directory, cluster_by, snapshot_every)
        self.keys = list(keys)

    def upsert(self, changes_df: DataFrame, batch_id: int, notes: Any = None) -> None:
        """Insert or replace rows. Only the changes are written."""
        if not self.has(batch_id):
            self._require_after(self.last_batch(), batch_id)
            self.append(changes_df, batch_id, notes=notes)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("batch"))
        ranked_df = versions_df.withColumn("_age", row_number().over(newest_first))
        return ranked_df.where(col("_age") == 1).drop("_age")


class AggregateTable(AppendTable):
    """A table of per-batch partial aggregates, which ``merge`` combines by key on read."""

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 8,
        cluster_by: str | None = None,
    ):
        super().__init__(spark, directory, cluster_by, snapshot_every)
        self.merge = merge

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return self.merge(versions_df)


def _hash_bucket(column: str, count: int) -> Column:
    return pmod(xxhash64(column), lit(count)).cast("int")

"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from usagerank.sources import files
from usagerank.sources.inputs import Inputs
from usagerank.sources.schemas import STORED_SCHEMAS
from usagerank.sources.tables import table_path
from usagerank.sources.versioned import UpsertTable

# State never expires, so keep it off-heap in RocksDB unless the session config overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each input partition is a file split of bounded size, regardless of the micro-batch size.
SHUFFLE_PARTITIONS_PER_SPLIT = 2


def read_input_streams(
    spark: SparkSession, input_dir: str, max_bytes_per_trigger: int = 256 << 30
) -> Inputs:
    """Stream the Parquet files that arrive under ``input_dir/DELIVERY/TABLE.parquet``.

    A backlog is processed in micro-batches of about ``max_bytes_per_trigger`` per table.
    """

    def read_stream(table_name: str) -> DataFrame:
        path_glob = table_path(files.join(input_dir, "*"), table_name)
        reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_trigger)
        return reader.schema(STORED_SCHEMAS[table_name]).parquet(path_glob)

    return Inputs(read_stream)


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in one folder.

    Spark reprocesses the last micro-batch on restart. The tables skip batches they have already
    committed, which makes writes idempotent and gives exactly-once semantics.
    """

    reads: ClassVar[tuple[str, ...]]
    """Names of the tables that the job reads as streams."""

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, streams: Inputs, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is forwarded to ``DataStreamWriter.trigger``."""
        for key, default in STATE_STORE_DEFAULTS.items():
            self.spark.conf.set(key, self.spark.conf.get(key, default))
        writer = (
            self.transform(streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self.write_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    @abstractmethod
    def transform(self, streams: Inputs) -> DataFrame:
        """Build the job's streaming DataFrame from the input streams."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the :meth:`transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""


@contextmanager
def shuffles_sized_for(batch_df: DataFrame) -> Iterator[None]:
    """Temporarily scale up shuffle partitions with batch size. Each stream has its own session."""
    conf = batch_df.sparkSession.conf
    key = "spark.sql.shuffle.partitions"
    original_partitions = int(conf.get(key))
    required_partitions = SHUFFLE_PARTITIONS_PER_SPLIT * batch_df.rdd.getNumPartitions()
    conf.set(key, max(original_partitions, required_partitions))
    try:
        yield
    finally:
        conf.set(key, original_partitions)


def upsert_state_changes(
    table: UpsertTable, changes_df: DataFrame, batch_id: int
) -> None:
    """Upsert a micro-batch from a stateful query.

    An already committed batch is written to the noop sink, because Spark only commits its state
    store when the batch is fully evaluated.
    """
    if table.has(batch_id):
        changes_df.write.format("noop").mode("overwrite").save()
    else:
        table.upsert(changes_df, batch_id)

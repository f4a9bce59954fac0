"""Backfill a streaming job from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit

from usagerank.operators.reshape import union_all
from usagerank.runtime import map_concurrently
from usagerank.sources import files
from usagerank.sources.inputs import Inputs
from usagerank.sources.tables import table_path
from usagerank.streaming.job import StreamJob, read_input_streams

POLL_INTERVAL = "200 milliseconds"


def replay(
    job: StreamJob,
    inputs: Inputs,
    order: str = "load_day",
    deliveries: int = 3,
    restart_after: int = 2,
) -> DataFrame:
    """Replay stored tables through a new job in arrival order and return its result.

    Rows are split into ``deliveries`` equal-width ranges of the integer column ``order``, which are
    moved into the job's input directory one at a time. The job is stopped after ``restart_after``
    deliveries and resumed from its checkpoint, so a backfill also tests recovery before go-live.
    """
    spark, input_dir = job.spark, job.path("inbox")
    staging_dirs = _write_replay_deliveries(job, inputs, order, deliveries)

    def publish_delivery(delivery_id: int) -> None:
        files.rename(
            spark, staging_dirs[delivery_id], files.join(input_dir, str(delivery_id))
        )

    delivery_ids = range(deliveries)
    for first_id, *remaining_ids in filter(
        None, (delivery_ids[:restart_after], delivery_ids[restart_after:])
    ):
        publish_delivery(first_id)
        query = job.start(
            read_input_streams(spark, input_dir), processingTime=POLL_INTERVAL
        )
        try:
            query.processAllAvailable()
            for delivery_id in remaining_ids:
                publish_delivery(delivery_id)
                # The first call may return based on a file listing started before the delivery.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()


def _write_replay_deliveries(
    job: StreamJob, inputs: Inputs, order: str, deliveries: int
) -> list[str]:
    """Stage each delivery as a directory of tables, writing each input table in a single pass."""
    spark = job.spark
    order_df = union_all(
        inputs.table(table_name).select(order) for table_name in job.reads
    )
    min_order, max_order = (
        bound or 0 for bound in order_df.agg(F.min(order), F.max(order)).first()
    )
    fraction = (col(order).cast("double") - float(min_order)) / float(
        max_order - min_order + 1
    )
    delivery_col = least(floor(fraction * deliveries), lit(deliveries - 1))
    staging_dirs = [
        job.path(f"waiting/{delivery_id}") for delivery_id in range(deliveries)
    ]

    def stage_table(table_name: str) -> None:
        df = inputs.table(table_name)
        table_dir = job.path(f"waiting/{table_name}")
        df.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
            table_dir
        )
        for delivery_id, staging_dir in enumerate(staging_dirs):
            partition_dir = files.join(table_dir, f"delivery={delivery_id}")
            if not files.exists(spark, partition_dir):
                spark.createDataFrame([], df.schema).coalesce(1).write.parquet(
                    partition_dir
                )
            files.rename(spark, partition_dir, table_path(staging_dir, table_name))

    map_concurrently(spark, stage_table, job.reads)
    return staging_dirs

"""Daily activity counts over all logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from usagerank.operators.reshape import union_tagged
from usagerank.plans.telecom import ROW_COUNT_NAMES, event_day
from usagerank.runtime import run_concurrently, repartition_by_size
from usagerank.sources.inputs import Inputs
from usagerank.sources.schemas import LOG_TABLES
from usagerank.sources.versioned import AppendTable
from usagerank.streaming.job import StreamJob, shuffles_sized_for

UNKNOWN_DAY = -1
ALLOWED_LATENESS_DELIVERIES = 2


class DailyActivityStream(StreamJob):
    """Count rows per user, day and channel, allowing data to arrive up to two deliveries late.

    Rows that arrive later or have no parsable event day are written in full to a side table.
    Lateness is based on each row's ``load_day`` rather than a watermark, so results do not depend
    on micro-batch boundaries and the job is stateless: each batch appends its own counts,
    partitioned by day.
    """

    reads = LOG_TABLES

    def __init__(self, spark: SparkSession, directory: str):
        super().__init__(spark, directory)
        self.counts = AppendTable(spark, self.path("daily_counts"))
        self.set_aside = AppendTable(spark, self.path("set_aside"))

    def transform(self, streams: Inputs) -> DataFrame:
        logs_with_day = {
            channel: df.withColumn(
                "day_index", coalesce(event_day(channel), lit(UNKNOWN_DAY))
            )
            for channel, df in streams.user_logs().items()
        }
        return union_tagged("channel", logs_with_day)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        day = col("day_index")
        channel = col("channel")
        is_late = (day == UNKNOWN_DAY) | (
            col("load_day") > day + ALLOWED_LATENESS_DELIVERIES
        )
        counts_df = batch_df.groupBy("uid", "day_index").agg(
            *(
                count_if(~is_late & (channel == channel_name)).alias(count_col)
                for channel_name, count_col in ROW_COUNT_NAMES.items()
            ),
            count_if(is_late).alias("set_aside"),
        )
        partitioned_df = counts_df.repartitionByRange(day, "uid")
        with shuffles_sized_for(batch_df):
            run_concurrently(
                self.spark,
                lambda: self.counts.append(partitioned_df, batch_id, ["day_index"]),
                lambda: self.set_aside.append(batch_df.where(is_late), batch_id),
            )

    def result(self) -> DataFrame:
        """Return one row per user and day. Filters on ``day_index`` use partition pruning."""
        totals = (
            F.sum(name).alias(name) for name in (*ROW_COUNT_NAMES.values(), "set_aside")
        )
        # Each key has at most one row per batch, so map-side aggregation would save nothing.
        counts_df = self.counts.read()
        keys = ("uid", "day_index")
        return (
            repartition_by_size(counts_df, counts_df.count(), *keys)
            .groupBy(*keys)
            .agg(*totals)
        )

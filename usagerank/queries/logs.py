"""Queries on the raw logs: unions, timestamp parsing, data quality and user coverage."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from usagerank.functions import packed_time
from usagerank.operators.aggregates import drop_nulls
from usagerank.operators.reshape import union_all, union_tagged
from usagerank.plans.telecom import event_day
from usagerank.runtime import map_concurrently, resolve_output_dir
from usagerank.sources.csv_files import read_csv, write_csv
from usagerank.sources.inputs import Inputs
from usagerank.sources.schemas import (
    CHANNELS,
    CONTACT_CHANNELS,
    LOG_SCHEMAS,
    LOG_TABLES,
    PARTNER_COLUMNS,
    DATASET_SPLITS,
    TABLE_SCHEMAS,
    USAGE_COUNTERS,
)
from usagerank.sources.tables import table_path, write_by_load_day

_TIME_COLUMNS = {
    "voice": ("start_time", "end_time"),
    "sms": ("start_time",),
    "wa": ("date",),
}


def union_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each log's two splits as one table partitioned by load day, and return all rows."""
    inputs = Inputs.from_checked_tables(spark, data_dir, LOG_TABLES)
    output_path = resolve_output_dir(spark, output_dir, "pooled")

    def materialize_log(channel: str) -> DataFrame:
        log = inputs.log(channel)
        path = table_path(output_path, channel)
        write_by_load_day(log, path)
        return spark.read.schema(log.schema).parquet(path)

    logs = union_tagged(
        "channel",
        dict(zip(CHANNELS, map_concurrently(spark, materialize_log, CHANNELS))),
    )
    return logs.select(
        *(name for name in logs.columns if name != "load_day"), "load_day"
    )


def scoring_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scoring users to CSV and read them back."""
    path = resolve_output_dir(spark, output_dir, "scoring-roster")
    write_csv(Inputs.from_tables(spark, data_dir).scoring_roster(), path)
    return read_csv(spark, path)


def decode_packed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all call and message timestamps into day index, hour, minute and second."""
    inputs = Inputs.from_tables(spark, data_dir)

    def unpivot_timestamps(channel: str) -> DataFrame:
        fields = [
            col(name).alias(f"{channel}_{name.removesuffix('_time')}")
            for name in _TIME_COLUMNS[channel]
        ]
        return inputs.log(channel).unpivot("uid", fields, "field", "packed")

    decoded_columns = packed_time.decode_packed_time("packed")._asdict()
    timestamps = union_all(map(unpivot_timestamps, CONTACT_CHANNELS))
    return timestamps.select("field", "uid", "packed").withColumns(decoded_columns)


def call_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with its duration in seconds."""
    calls = (
        Inputs.from_tables(spark, data_dir)
        .log("voice")
        .select("uid", "start_time", "end_time")
    )
    return calls.withColumn(
        "duration", packed_time.call_duration("start_time", "end_time")
    )


def night_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each call and message as day (0) or night (1) based on its start time."""
    inputs = Inputs.from_tables(spark, data_dir)
    start_times = {
        name: inputs.log(name).select("uid", "start_time") for name in CONTACT_CHANNELS
    }
    return union_tagged("channel", start_times).withColumn(
        "night", packed_time.night_flag("start_time")
    )


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null keys, malformed times, negative measures or duplicates per log table."""
    inputs = Inputs.from_tables(spark, data_dir)
    reports = {
        f"{channel}_{split}": _count_quality_issues(
            inputs.table(f"{channel}_{split}"), channel
        )
        for channel in CHANNELS
        for split in DATASET_SPLITS
    }
    return union_tagged("log_name", reports)


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's rows per log table and report which matrices include the user.

    ``status`` is 'train', 'score', 'both' or 'lost' (in neither matrix).
    """
    inputs = Inputs.from_tables(spark, data_dir)
    combined_df = union_tagged(
        "table", {name: inputs.table(name) for name in TABLE_SCHEMAS}
    )
    counts = (
        count_if(col("table") == name).alias(f"{name}_rows") for name in LOG_TABLES
    )
    users = (
        drop_nulls(combined_df, "uid")
        .groupBy("uid")
        .agg(F.max("label").alias("label"), *counts)
    )
    is_labelled = col("label").isNotNull()
    is_scored = col("wa_score_rows") > 0
    status = (
        when(is_labelled & is_scored, "both")
        .when(is_labelled, "train")
        .when(is_scored, "score")
    )
    return users.withColumn("status", status.otherwise("lost"))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's rows by arrival delay (load day minus event day), skipping undated rows.

    ``share_arrived`` is the cumulative share of rows, which shows how long to wait for late data.
    """
    delays = {
        channel: log.select((col("load_day") - event_day(channel)).alias("delay_days"))
        for channel, log in Inputs.from_tables(spark, data_dir).user_logs().items()
    }
    row_total = F.sum("row_count")
    channel_window = Window.partitionBy("channel")
    cumulative_share = row_total.over(
        channel_window.orderBy("delay_days")
    ) / row_total.over(channel_window)
    return (
        drop_nulls(union_tagged("channel", delays), "delay_days")
        .groupBy("channel", "delay_days")
        .agg(count("*").alias("row_count"))
        .withColumn("share_arrived", cumulative_share)
    )


def _count_quality_issues(table: DataFrame, channel: str) -> DataFrame:
    """Count the data quality issues in a log table.

    Identical rows are grouped first, so one pass finds duplicates and checks each distinct row once.
    """
    measures = {
        "voice": [packed_time.call_duration("start_time", "end_time")],
        "sms": [],
        "wa": [col(name) for name in USAGE_COUNTERS],
    }[channel]
    has_valid_times = reduce(
        operator.and_, map(packed_time.is_digits, _TIME_COLUMNS[channel])
    )
    occurrences = col("count")
    metrics = {
        "row_count": occurrences,
        "null_uid": when(isnull("uid"), occurrences),
        "null_partner": when(isnull(PARTNER_COLUMNS[channel]), occurrences),
        "bad_time": when(has_valid_times, 0).otherwise(occurrences),
        "negative_rows": when(array_min(array(lit(0), *measures)) < 0, occurrences),
        "repeated_rows": occurrences - 1,
    }
    distinct_df = table.groupBy(*LOG_SCHEMAS[channel].names).count()
    return distinct_df.agg(
        *(coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in metrics.items())
    )

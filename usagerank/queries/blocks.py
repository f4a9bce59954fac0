"""Queries that compute feature blocks over the unioned logs, by block type or by channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnotnull, lit, struct

from usagerank.operators.aggregates import top_partner, partner_totals
from usagerank.operators.blocks import (
    STATISTICS,
    Block,
    Cardinality,
    FeatureSpec,
    Summary,
)
from usagerank.operators.reshape import melt, union_all, union_tagged
from usagerank.plans.telecom import SPECS, with_time_columns
from usagerank.runtime import map_concurrently, materialize, resolve_output_dir
from usagerank.sources.inputs import Inputs
from usagerank.sources.schemas import (
    CHANNELS,
    CONTACT_CHANNELS,
    PARTNER_COLUMNS,
    USAGE_COUNTERS,
)
from usagerank.sources.tables import materialize_table, table_path

# Feature spec that applies the same operators to a product event log.
EVENT_FEATURES = {
    "key": "user_id",
    "blocks": [
        {"operator": "cardinality", "name": "props", "column": "props"},
        {"operator": "pivot", "name": "rows", "column": "event_type"},
        {
            "operator": "pivot",
            "name": "total",
            "column": "event_type",
            "summed": "value",
        },
        {"operator": "summary", "name": "value", "column": "value"},
        {
            "operator": "top_partner_sum",
            "name": "max_num",
            "column": "props",
            "summed": "value",
        },
    ],
}


def cardinality_profile(
    spark: SparkSession, data_dir: str, estimate: bool = False
) -> DataFrame:
    """Count each user's distinct and non-null partners, number prefixes and sites.

    Null counts as one distinct value.
    """
    inputs = Inputs.from_tables(spark, data_dir)

    def profile_channel(channel: str) -> DataFrame:
        blocks = tuple(
            Cardinality(block.name, block.column, estimate=estimate)
            for block in SPECS[channel].blocks
            if isinstance(block, Cardinality)
        )
        wide_df = FeatureSpec("uid", blocks).compute(inputs.log(channel))
        return _unpivot_blocks(
            wide_df, blocks, "field", ["unique_count", "value_count"]
        )

    profiles = union_all(map_concurrently(spark, profile_channel, CHANNELS))
    return profiles.select("field", "uid", "unique_count", "value_count")


def count_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's calls and messages by number length, call type and direction.

    Each block is written as a wide table with one column per category.
    """
    inputs = Inputs.from_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "pivots")
    block_names = {
        "voice": ("voice_opp_len", "voice_call_type", "voice_in_out"),
        "sms": ("sms_opp_len", "sms_in_out"),
    }
    long_dfs = map_concurrently(
        spark,
        lambda channel: _store_pivots(
            inputs, channel, block_names[channel], output_path
        ),
        block_names,
    )
    return union_all(long_dfs).withColumnRenamed("total", "row_count")


def sum_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum each user's visits by usage type and write a wide table with one column per type."""
    inputs = Inputs.from_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "pivots")
    long_df = _store_pivots(inputs, "wa", ["wa_type"], output_path)
    return long_df.selectExpr("uid", "category AS wa_type", "total AS visits")


def day_night_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's daytime and nighttime calls and messages."""
    inputs = Inputs.from_tables(spark, data_dir)
    logs = {
        channel: with_time_columns(inputs.user_log(channel))
        for channel in CONTACT_CHANNELS
    }
    night_count = F.sum("night")
    return (
        union_tagged("channel", logs)
        .groupBy("channel", "uid")
        .agg(
            (count("*") - night_count).alias("day_count"),
            night_count.alias("night_count"),
        )
    )


def call_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six summary statistics of call duration per user."""
    calls = with_time_columns(Inputs.from_tables(spark, data_dir).log("voice"))
    return SPECS["voice"].only("voice_dura").compute(calls)


def usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six summary statistics per user and measure (visits, duration, upload, download)."""
    spec = FeatureSpec(
        "uid", tuple(Summary(counter, counter) for counter in USAGE_COUNTERS)
    )
    wide_df = spec.compute(Inputs.from_tables(spark, data_dir).log("wa"))
    return _unpivot_blocks(
        wide_df, spec.blocks, "measure", [f"value_{name}" for name in STATISTICS]
    )


def top_partner_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's calls and messages with their most frequent partner in each channel."""
    totals = _partner_weights(Inputs.from_tables(spark, data_dir), CONTACT_CHANNELS)
    return totals.groupBy("channel", "uid").agg(F.max("weight").alias("max_num"))


def top_partner_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's visits to their most visited site or app."""
    totals = _partner_weights(Inputs.from_tables(spark, data_dir), ["wa"])
    return totals.groupBy("uid").agg(F.max("weight").alias("wa_max_num"))


def top1_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top partner per channel, its weight and the total over all partners."""
    totals = _partner_weights(Inputs.from_tables(spark, data_dir), CHANNELS)
    return top_partner(totals, ["channel", "uid"]).drop("partners")


def voice_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eight call feature blocks as one wide table and return it in long format."""
    return _compute_log_features(spark, data_dir, "voice", output_dir)


def sms_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six message feature blocks as one wide table and return it in long format."""
    return _compute_log_features(spark, data_dir, "sms", output_dir)


def wa_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven web/app feature blocks as one wide table and return it in long format."""
    return _compute_log_features(spark, data_dir, "wa", output_dir)


def entity_features_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features defined in ``EVENT_FEATURES`` for each user in the ``events`` table."""
    spec = FeatureSpec.from_dict(EVENT_FEATURES)
    long_df = spec.cells(spark.read.parquet(table_path(data_dir, "events")))
    return long_df.withColumnRenamed("value", "feature_value")


def _compute_log_features(
    spark: SparkSession, data_dir: str, channel: str, output_dir: str | None = None
) -> DataFrame:
    log = with_time_columns(Inputs.from_tables(spark, data_dir).log(channel))
    output_path = resolve_output_dir(spark, output_dir, f"{channel}-features")
    return melt(materialize_table(SPECS[channel].compute(log), output_path), ["uid"])


def _unpivot_blocks(
    wide_df: DataFrame,
    blocks: Sequence[Block],
    tag_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Unpivot blocks of the same type into ``(uid, tag_column, *value_columns)`` rows."""

    def to_struct(block: Block) -> Column:
        features = (
            col(feature).alias(name)
            for feature, name in zip(block.features({}), value_columns)
        )
        return struct(lit(block.name).alias(tag_column), *features)

    return wide_df.select("uid", inline(array(*map(to_struct, blocks))))


def _store_pivots(
    inputs: Inputs, channel: str, block_names: Sequence[str], output_path: str
) -> DataFrame:
    """Compute the named pivots together, write a table for each and return them in long format."""
    spec = SPECS[channel].only(*block_names)
    log = inputs.log(channel)
    categories = spec.find_categories(log)
    wide_df = spec.compute(log, categories)
    if len(spec.pivots) > 1:
        wide_df = materialize(wide_df)
    tables = map_concurrently(
        log.sparkSession,
        lambda p: materialize_table(
            p.own_table(wide_df, "uid", categories), table_path(output_path, p.name)
        ),
        spec.pivots,
    )
    long_dfs = {
        p.name: p.long_form(df, "uid", categories) for p, df in zip(spec.pivots, tables)
    }
    return union_tagged("block", long_dfs)


def _partner_weights(inputs: Inputs, channels: Sequence[str]) -> DataFrame:
    """Weight sites by total visits and phone numbers by the count of rows with a non-null prefix."""

    def compute_totals(channel: str) -> DataFrame:
        weight = (
            col("visit_cnt") if channel == "wa" else isnotnull("opp_head").cast("int")
        )
        return partner_totals(
            inputs.log(channel), ["uid"], PARTNER_COLUMNS[channel], weight
        )

    return union_tagged(
        "channel", {channel: compute_totals(channel) for channel in channels}
    )

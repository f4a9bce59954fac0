"""Approximations of expensive aggregations that trade accuracy for bounded memory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
)

from usagerank.functions.packed_time import week_of_day
from usagerank.learning.design import explode_features, feature_name
from usagerank.operators import quantiles, sketches
from usagerank.operators.aggregates import drop_nulls
from usagerank.operators.metrics import CLASS_COUNTS
from usagerank.operators.reshape import union_tagged
from usagerank.plans.telecom import with_time_columns
from usagerank.queries.blocks import cardinality_profile
from usagerank.queries.matrices import build_training_design
from usagerank.runtime import resolve_output_dir
from usagerank.sources.inputs import Inputs
from usagerank.sources.schemas import CONTACT_CHANNELS, USAGE_COUNTERS
from usagerank.sources.tables import materialize_table


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's distinct partners, number prefixes and sites with HyperLogLog."""
    profile = cardinality_profile(spark, data_dir, estimate=True)
    return profile.selectExpr(
        "field", "uid", "value_count", "unique_count AS unique_estimate"
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's median call duration and usage counters with quantile sketches."""

    def estimate_medians(
        log: DataFrame, columns_by_measure: Mapping[str, str]
    ) -> DataFrame:
        measures = [
            struct(
                lit(name).alias("measure"),
                count(column).alias("value_count"),
                sketches.estimate_median(column).alias("median_estimate"),
            )
            for name, column in columns_by_measure.items()
        ]
        return log.groupBy("uid").agg(inline(array(*measures)))

    inputs = Inputs.from_tables(spark, data_dir)
    call_medians = estimate_medians(
        with_time_columns(inputs.user_log("voice")), {"voice_dura": "duration"}
    )
    usage_medians = estimate_medians(
        inputs.user_log("wa"), {name: name for name in USAGE_COUNTERS}
    )
    return call_medians.unionByName(usage_medians)


def approx_top_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's most frequent call and message partners with a frequent-items sketch."""
    inputs = Inputs.from_tables(spark, data_dir)
    logs = union_tagged(
        "channel", {channel: inputs.log(channel) for channel in CONTACT_CHANNELS}
    )
    contacts = drop_nulls(logs, "uid", "opp_num", "opp_head")
    return sketches.estimate_top_partner(contacts, ["channel", "uid"], "opp_num")


def approx_site_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each site's distinct users per load week and overall from stored daily sketches."""
    log = drop_nulls(Inputs.from_tables(spark, data_dir).log("wa"), "uid", "wa_name")
    daily_sketches = log.groupBy("wa_name", "load_day").agg(
        count("*").alias("row_count"), sketches.distinct_sketch("uid").alias("users")
    )
    week = concat(lit("week_"), week_of_day(col("load_day")))
    return (
        materialize_table(
            daily_sketches, resolve_output_dir(spark, output_dir, "daily-reach")
        )
        .withColumn("period", explode(array(lit("all"), week)))
        .groupBy("wa_name", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            sketches.estimate_from_sketches("users").alias("users_estimate"),
        )
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's ROC AUC over all labelled users to within 0.0025, without a sort."""
    design = build_training_design(spark, data_dir, with_folds=False)
    aucs = design.for_every_feature(
        quantiles.estimate_roc_auc(explode_features(design.rows, "label"))
    )
    return aucs.fillna(0, list(CLASS_COUNTS)).withColumnRenamed("auc", "auc_estimate")


def quantile_bins(spark: SparkSession, data_dir: str, bins: int = 32) -> DataFrame:
    """Compute each feature's quantile cut points, counting users and positives at or below each."""
    design_df, features = build_training_design(spark, data_dir, with_folds=False)
    cut_points = quantiles.class_counts_at_cuts(
        explode_features(design_df, "label"), bins
    )
    return cut_points.withColumn("feature", feature_name(features))

"""Activity profiles by label, week, external number and site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from usagerank.functions.packed_time import week_of_day
from usagerank.operators.aggregates import (
    DistinctCount,
    Median,
    MergeableAggregate,
    aggregate,
    drop_nulls,
)
from usagerank.operators.folds import stratified_folds
from usagerank.operators.peer_rates import peer_rates
from usagerank.operators.reshape import union_tagged
from usagerank.operators.skew import HeavyKeys, lookup_join
from usagerank.plans.telecom import ROW_COUNT_NAMES, event_day, with_time_columns
from usagerank.runtime import map_concurrently, materialize, resolve_output_dir
from usagerank.sources.inputs import Inputs
from usagerank.sources.schemas import CHANNELS, CONTACT_CHANNELS, PARTNER_COLUMNS
from usagerank.sources.tables import materialize_table

NO_WEEK = -1
_PARTNER_COUNT_NAMES = {
    "voice": "call_partners",
    "sms": "message_partners",
    "wa": "sites",
}


def labelled_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct partners, call duration and day/night call counts per labelled user."""
    inputs = Inputs.from_tables(spark, data_dir)
    measures = [
        DistinctCount("partners", "opp_num"),
        MergeableAggregate("partner_calls", count("opp_num")),
        MergeableAggregate("total_seconds", F.sum("duration")),
        Median("median_seconds", "duration"),
        MergeableAggregate("day_calls", count("*") - F.sum("night")),
        MergeableAggregate("night_calls", F.sum("night")),
    ]
    calls = with_time_columns(inputs.log("voice")).select(
        "uid", "opp_num", "duration", "night"
    )
    summary = aggregate(calls, ["uid"], measures)
    return inputs.roster().join(summary, "uid", "left")


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute core call, message and usage features per user and week. Undated rows get week -1."""
    logs_with_week = {
        channel: with_time_columns(log).withColumns(
            {
                "week_index": coalesce(week_of_day(event_day(channel)), lit(NO_WEEK)),
                "partner": col(PARTNER_COLUMNS[channel]),
            }
        )
        for channel, log in Inputs.from_tables(spark, data_dir).user_logs().items()
    }
    per_partner = (
        union_tagged("channel", logs_with_week)
        .groupBy("uid", "week_index", "channel", "partner")
        .agg(
            count("*").alias("rows"),
            *(F.sum(name).alias(name) for name in ("night", "duration", "visit_cnt")),
        )
    )
    return per_partner.groupBy("uid", "week_index").agg(
        *(
            _channel_row_count(channel).alias(name)
            for channel, name in ROW_COUNT_NAMES.items()
        ),
        coalesce(F.sum("night"), lit(0)).alias("night_rows"),
        *(
            count_if(col("channel") == channel).alias(name)
            for channel, name in _PARTNER_COUNT_NAMES.items()
        ),
        F.sum("duration").alias("call_seconds"),
        F.sum("visit_cnt").alias("visits"),
    )


def partner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, messages and users (labelled or not) per external number."""
    inputs = Inputs.from_tables(spark, data_dir)
    logs = {
        channel: with_time_columns(drop_nulls(inputs.log(channel), "uid", "opp_num"))
        for channel in CONTACT_CHANNELS
    }
    per_user = _aggregate_per_user_with_label(
        union_tagged("channel", logs),
        inputs.roster(),
        "opp_num",
        count_if(col("channel") == "voice").alias("calls"),
        F.sum("night").alias("night"),
    )
    partner_stats = per_user.groupBy("opp_num").agg(
        F.sum("calls").alias("calls"),
        (F.sum("rows") - F.sum("calls")).alias("messages"),
        F.sum("night").alias("night_rows"),
        count("*").alias("users"),
        count("label").alias("labelled_users"),
        count_if(col("label") == 1).alias("positive_users"),
        F.max("rows").alias("top_user_rows"),
    )
    medians = aggregate(
        logs["voice"], ["opp_num"], [Median("median_seconds", "duration")]
    )
    return partner_stats.join(medians, "opp_num", "left")


def site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user counts, visits and median traffic per site or app."""
    inputs = Inputs.from_tables(spark, data_dir)
    log = drop_nulls(inputs.log("wa"), "uid", "wa_name")
    per_user = _aggregate_per_user_with_label(
        log, inputs.roster(), "wa_name", F.sum("visit_cnt").alias("visits")
    )
    site_stats = per_user.groupBy("wa_name").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("users"),
        count_if(col("label") == 1).alias("positive_users"),
        F.sum("visits").alias("visits"),
        F.max(coalesce("visits", lit(0))).alias("top_user_visits"),
    )
    traffic_medians = [
        Median("up_median", "up_flow"),
        Median("down_median", "down_flow"),
    ]
    return site_stats.join(
        aggregate(log, ["wa_name"], traffic_medians), "wa_name"
    ).select(*site_stats.columns[:-1], "up_median", "down_median", "top_user_visits")


def partner_risk_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the positive rates among users who share each user's partners and sites.

    Labels from the user's own fold are excluded to prevent target leakage.
    """
    inputs = Inputs.from_tables(spark, data_dir)
    labelled = stratified_folds(inputs.roster())
    users = materialize(labelled.join(inputs.scoring_roster(), "uid", "full"))

    def compute_peer_rates(channel: str) -> tuple[str, DataFrame]:
        return channel, peer_rates(users, inputs.log(channel), PARTNER_COLUMNS[channel])

    rates = union_tagged(
        "channel", dict(map_concurrently(spark, compute_peer_rates, CHANNELS))
    )
    return materialize_table(
        rates, resolve_output_dir(spark, output_dir, "partner-risk")
    )


def _channel_row_count(channel: str) -> Column:
    return F.sum(when(col("channel") == channel, col("rows")).otherwise(0))


def _aggregate_per_user_with_label(
    log: DataFrame, roster: DataFrame, key: str, *measures: Column
) -> DataFrame:
    """Aggregate the row count (``rows``) and measures by key and user, then join the label."""
    per_user = log.groupBy(key, "uid").agg(count("*").alias("rows"), *measures)
    return lookup_join(per_user, roster, ["uid"], heavy=HeavyKeys.find(log, ["uid"]))

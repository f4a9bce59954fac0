"""Streaming jobs that incrementally update per-user features.

Features cover the full history and include late-arriving rows, so there is no watermark. Rows are
pre-aggregated before they are stored, and state that grows with a user's activity is keyed by user
and partner. This prevents hot users and large numbers of duplicate rows from skewing a single task.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from usagerank.errors import InvalidInput
from usagerank.operators.aggregates import top_partner, partner_totals
from usagerank.operators.blocks import complete_pivots
from usagerank.operators.reshape import union_all
from usagerank.operators.skew import HeavyKeys
from usagerank.plans.features import NO_HEAVY_USERS
from usagerank.plans.telecom import SPECS, with_time_columns
from usagerank.runtime import repartition_by_size
from usagerank.sources.inputs import Inputs
from usagerank.sources.versioned import UpsertTable, KeyFilter, AggregateTable
from usagerank.streaming.job import StreamJob, shuffles_sized_for, upsert_state_changes


class PartnerTotalsStream(StreamJob):
    """Base class for jobs that maintain totals by ``uid`` and ``partner``.

    Each micro-batch appends its partial aggregates and recomputes the rollup for affected users.
    The rollup already reads all stored totals for those users, so the job needs no other state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = AggregateTable(
            spark, self.path("batch_totals"), self.merge, cluster_by="uid"
        )
        self.users = UpsertTable(spark, self.path("users"), ["uid"])
        if self.users.last_batch() is not None and self.totals.last_batch() is None:
            raise InvalidInput(
                f"{folder} holds users without their totals; start in a new folder"
            )

    @abstractmethod
    def totals_of(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch to one row per user and partner."""

    @abstractmethod
    def merge(self, totals_df: DataFrame) -> DataFrame:
        """Merge partial aggregates from multiple batches into one row per user and partner."""

    @abstractmethod
    def roll_up(self, totals_df: DataFrame, changed_users: KeyFilter) -> DataFrame:
        """Roll up the current per-partner totals to one row per changed user."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.users.has(batch_id):
            return
        with shuffles_sized_for(batch_df):
            self.totals.append(self.totals_of(batch_df), batch_id)
        changed_users = KeyFilter(self.totals.read_batches([batch_id]), "uid")
        stored_df = self.totals.read_buckets(changed_users)
        heavy_keys = HeavyKeys.find(stored_df, ["uid"])
        if heavy_keys.complete:
            # For non-skewed users, the join and both aggregations share a single shuffle.
            non_skewed_df, skewed_df = heavy_keys.split(stored_df)
            subsets = [
                changed_users.narrow(
                    repartition_by_size(non_skewed_df, stored_df.count(), "uid"),
                    NO_HEAVY_USERS,
                )
            ]
            subsets += (
                [changed_users.narrow(skewed_df, heavy_keys)]
                if heavy_keys.hashes
                else []
            )
        else:
            subsets = [changed_users.narrow(stored_df, heavy_keys)]
        users_df = union_all(
            self.roll_up(self.merge(df), changed_users) for df in subsets
        )
        self.users.upsert(users_df, batch_id)

    def result(self) -> DataFrame:
        return self.users.read()


class CallFeatureStream(PartnerTotalsStream):
    """Maintains per-user call counts, distinct partner counts and duration stats, with labels."""

    reads = ("voice_train", "voice_score")

    def __init__(self, spark: SparkSession, folder: str, roster: DataFrame):
        super().__init__(spark, folder)
        self.roster = roster

    def transform(self, streams: Inputs) -> DataFrame:
        calls_df = with_time_columns(streams.user_log("voice"))
        return calls_df.select("uid", "opp_num", "night", "duration")

    def totals_of(self, batch_df: DataFrame) -> DataFrame:
        duration = col("duration")
        return batch_df.groupBy("uid", col("opp_num").alias("partner")).agg(
            F.count("*").alias("calls"),
            F.sum("night").alias("night_calls"),
            F.count(duration).alias("timed_calls"),
            F.min(duration).alias("shortest"),
            F.max(duration).alias("longest"),
            F.sum(duration).alias("seconds"),
            F.sum((duration * duration).cast("decimal(20,0)")).alias("squares"),
        )

    def merge(self, totals_df: DataFrame) -> DataFrame:
        sum_columns = ("calls", "night_calls", "timed_calls", "seconds")
        return totals_df.groupBy("uid", "partner").agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.min("shortest").alias("shortest"),
            F.max("longest").alias("longest"),
            F.sum("squares")
            .cast(totals_df.schema["squares"].dataType)
            .alias("squares"),
        )

    def roll_up(self, totals_df: DataFrame, changed_users: KeyFilter) -> DataFrame:
        # Scale-0 decimals keep the subtraction exact, avoiding precision loss in the variance.
        count, seconds = (
            F.sum(name).cast("decimal(20,0)") for name in ("timed_calls", "seconds")
        )
        variance_numerator = (count * F.sum("squares") - seconds * seconds).cast(
            "double"
        )
        users_df = totals_df.groupBy("uid").agg(
            F.sum("calls").alias("calls"),
            F.sum("night_calls").alias("night_calls"),
            F.count("*").alias("partners"),
            F.min("shortest").alias("dura_min"),
            F.max("longest").alias("dura_max"),
            F.sum("seconds").alias("dura_sum"),
            try_divide(F.sum("seconds"), F.sum("timed_calls")).alias("dura_mean"),
            sqrt(try_divide(variance_numerator, count * (count - 1))).alias("dura_std"),
        )
        labels_df = changed_users.narrow(self.roster)
        return users_df.join(labels_df, "uid", "left").select(
            "uid", "label", *users_df.columns[1:]
        )


class TopSiteStream(PartnerTotalsStream):
    """Tracks each user's most visited site. Negative visit counts can demote the top site."""

    reads = ("wa_train", "wa_score")

    def transform(self, streams: Inputs) -> DataFrame:
        return streams.log("wa").select("uid", "wa_name", "visit_cnt")

    def totals_of(self, batch_df: DataFrame) -> DataFrame:
        return partner_totals(batch_df, ["uid"], "wa_name", col("visit_cnt"))

    def merge(self, totals_df: DataFrame) -> DataFrame:
        return partner_totals(totals_df, ["uid"], "partner", col("weight"))

    def roll_up(self, totals_df: DataFrame, changed_users: KeyFilter) -> DataFrame:
        return top_partner(totals_df, ["uid"]).selectExpr(
            "uid", "partner AS top_site", "weight AS wa_max_num", "partners AS sites"
        )


class MessagePivotStream(StreamJob):
    """Maintains SMS pivot counts in long format, so new categories don't rewrite existing rows."""

    reads = ("sms_train", "sms_score")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = UpsertTable(
            spark, self.path("counts"), ["block", "uid", "category"]
        )

    def transform(self, streams: Inputs) -> DataFrame:
        pivot_columns = [
            col(pivot.column).alias(pivot.name) for pivot in SPECS["sms"].pivots
        ]
        return (
            with_time_columns(streams.user_log("sms"))
            .unpivot("uid", pivot_columns, "block", "category")
            .where(col("category").isNotNull())
            .groupBy("block", "uid", "category")
            .agg(F.count("*").alias("row_count"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_state_changes(self.counts, batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the stored counts, zero-filling any known categories missing for a user."""
        totals_df = self.counts.read().withColumnsRenamed(
            {"uid": "key", "row_count": "total"}
        )
        filled_df = complete_pivots(totals_df)
        return filled_df.selectExpr(
            "block", "key AS uid", "category", "total AS row_count"
        )

"""Streaming jobs that maintain the scoring roster and current user scores from the scoring logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from usagerank.operators.ranking import predicted_label
from usagerank.operators.reshape import union_tagged
from usagerank.plans.refresh import BATCHES_PER_SNAPSHOT, LogHistory
from usagerank.plans.scoring_job import TrainedModel
from usagerank.runtime import materialize
from usagerank.sources.inputs import Inputs
from usagerank.sources.versioned import AppendTable, UpsertTable, KeyFilter
from usagerank.streaming.job import StreamJob


class ScoringRosterStream(StreamJob):
    """Appends each user to a roster once, with the load day of their first usage row.

    The stored roster is the job's only state. ``dropDuplicates`` would keep an arbitrary row from a
    micro-batch that spans several days, so it cannot determine the first load day.
    """

    reads = ("wa_score",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.roster = AppendTable(
            spark, self.path("roster"), "uid", BATCHES_PER_SNAPSHOT
        )

    def transform(self, streams: Inputs) -> DataFrame:
        return streams.user_log("wa", ["score"]).select("uid", "load_day")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        users_df = materialize(
            batch_df.groupBy("uid").agg(F.min("load_day").alias("first_load_day"))
        )
        if self.roster.last_batch() is not None:
            users_df = users_df.join(
                self.roster.read(only=KeyFilter(users_df, "uid")), "uid", "left_anti"
            )
        self.roster.append(users_df, batch_id)

    def result(self) -> DataFrame:
        return self.roster.read()


class ScoringStream(StreamJob):
    """Rescores users with a saved model as their new rows arrive, without retraining.

    Users are scored once they have at least one usage row, always using their full history. The
    scores match those of a batch run over the same rows.
    """

    reads = ("voice_score", "sms_score", "wa_score")

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        super().__init__(spark, folder)
        self.model = TrainedModel.load(spark, model_folder)
        self.history = LogHistory(spark, self.path("history"))
        self.scores = UpsertTable(spark, self.path("scores"), ["uid"])

    def transform(self, streams: Inputs) -> DataFrame:
        return union_tagged("channel", streams.user_logs(["score"]))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.scores.has(batch_id):
            return
        self.history.append(batch_df, batch_id)
        features_df = self.history.matrix_of_changed_users(
            [batch_id], self.model.layout
        )
        scored_df = self.model.score(features_df.where(col("usage_rows") > 0))
        self.scores.upsert(
            scored_df.select(
                "uid", "rows_seen", "prob", predicted_label().alias("label")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.scores.read()

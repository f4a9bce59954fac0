"""Evaluate and calibrate a saved model on users labelled after it was trained."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from usagerank.errors import InvalidInput
from usagerank.learning.calibration import Calibration
from usagerank.learning.design import require_both_classes, require_unique_users
from usagerank.operators.metrics import cumulative_gains, roc_auc
from usagerank.operators.ranking import predicted_label
from usagerank.plans.backtest import backtest
from usagerank.plans.features import build_feature_matrix
from usagerank.plans.scoring_job import LABELLED_TABLES, TrainedModel
from usagerank.sources import files
from usagerank.sources.inputs import Source, open_inputs
from usagerank.sources.tables import read_table_like, write_table


@dataclass(frozen=True)
class EvaluationFiles:
    """Output paths of an evaluation run."""

    folder: str

    @property
    def users(self) -> str:
        """Path to the labelled users with all their predicted probabilities."""
        return files.join(self.folder, "evaluated_users.parquet")

    @property
    def gains(self) -> str:
        """Path to the cumulative precision, recall and lift by score decile."""
        return files.join(self.folder, "gains.parquet")

    @property
    def detection(self) -> str:
        """Path to the AUC and cumulative flagged counts by class for each backtest period."""
        return files.join(self.folder, "detection.parquet")

    @property
    def report(self) -> str:
        """Path to the report of class counts, AUC, and true and false positive counts."""
        return files.join(self.folder, "report.json")

    def calibration_for(self, spark: SparkSession, model_dir: str) -> Calibration:
        """Load the saved calibration, raising if ``model_dir`` is not the evaluated model."""
        if not files.is_committed(spark, self.folder):
            raise InvalidInput(f"{self.folder} holds no finished evaluation")
        commit_record = files.read_commit_record(spark, self.folder)
        if commit_record["model"] != files.uri(spark, model_dir):
            raise InvalidInput(
                f"{self.folder} evaluates another model: {commit_record['model']}"
            )
        return Calibration.load(
            spark, files.join(self.folder, commit_record["calibration"])
        )


def evaluate_model(
    spark: SparkSession,
    source: Source,
    model_dir: str,
    output_dir: str,
    period_days: int | None = None,
) -> EvaluationFiles:
    """Score the roster in ``source`` using its training logs and evaluate against its labels.

    Metrics are only unbiased for users the model was not trained on. If ``period_days`` is set, a
    backtest also replays the deliveries in periods of that length. Interrupted runs can be retried,
    but a committed evaluation is never overwritten, as a scoring job may be reading its calibration.
    """
    if files.is_committed(spark, output_dir):
        raise FileExistsError(f"{output_dir} already holds a finished output")
    model = TrainedModel.load(spark, model_dir)
    inputs = open_inputs(spark, source, output_dir, LABELLED_TABLES)
    roster = inputs.roster()
    logs = inputs.user_logs(["train"])
    has_load_day = all("load_day" in log.columns for log in logs.values())
    if period_days is not None and not (period_days > 0 and has_load_day):
        raise InvalidInput(
            "a backtest needs logs with a load_day and periods of at least one day"
        )
    require_unique_users(roster, "the roster")
    require_both_classes(roster, 1)

    outputs = EvaluationFiles(output_dir)
    scored_df = model.score(build_feature_matrix(roster, logs, model.layout))
    write_table(scored_df, outputs.users)
    scored_df = read_table_like(scored_df, outputs.users)
    write_table(cumulative_gains(scored_df), outputs.gains)
    if period_days:
        write_table(
            _detection_by_period(backtest(model, roster, logs, period_days)),
            outputs.detection,
        )
    files.write_json(spark, outputs.report, _compute_metrics(scored_df))

    calibration_subdir = f"calibration-{uuid.uuid4().hex}"
    Calibration.fit(scored_df).save(files.join(output_dir, calibration_subdir))
    commit_record = {
        "model": files.uri(spark, model_dir),
        "calibration": calibration_subdir,
    }
    files.commit(spark, output_dir, commit_record)
    return outputs


def _compute_metrics(scored_df: DataFrame) -> dict[str, float]:
    flagged_counts = scored_df.where(predicted_label() == 1).agg(
        count_if(col("label") == 1).alias("flagged_positives"),
        count_if(col("label") == 0).alias("flagged_negatives"),
    )
    return (
        roc_auc(scored_df, score="prob").first().asDict()
        | flagged_counts.first().asDict()
    )


def _detection_by_period(backtest_df: DataFrame) -> DataFrame:
    is_flagged = col("first_flagged").isNotNull()
    return backtest_df.groupBy("period", "auc").agg(
        count_if(is_flagged & (col("label") == 1)).alias("flagged_positives"),
        count_if(is_flagged & (col("label") == 0)).alias("flagged_negatives"),
    )

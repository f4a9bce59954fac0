"""Baseline models on two features: each user's outgoing call count and outgoing message count.

They are cheap benchmarks for the full stacked model, and simple enough to verify exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if

from usagerank.learning.base import Learner
from usagerank.learning.rates import RateModel
from usagerank.learning.selection import select_best, cross_validate, parameter_grid
from usagerank.learning.stacking import BaseModels, level1_features
from usagerank.learning.storage import save_fitted
from usagerank.operators.folds import stratified_folds
from usagerank.operators.ranking import predicted_label
from usagerank.operators.reshape import create_small_dataframe, union_tagged
from usagerank.plans.features import filter_side, union_rosters
from usagerank.plans.telecom import FINAL_MODEL
from usagerank.runtime import materialize, resolve_output_dir
from usagerank.sources import files
from usagerank.sources.inputs import Inputs
from usagerank.sources.schemas import CONTACT_CHANNELS

OUTGOING = 0
AUC_TIE = 1e-9

RATE_MODELS = {"p_voice": RateModel("voice"), "p_sms": RateModel("sms")}
RATE_GRID = parameter_grid(
    RateModel("voice"), column=CONTACT_CHANNELS, bucket_width=(1, 2, 4, 8)
)

# The final model with subsampling disabled and every value used as a candidate split threshold.
EXACT_BOOSTING = replace(
    FINAL_MODEL, rows_per_tree=1.0, features_per_tree=1.0, max_bins=None
)
EARLY_STOPPING = replace(EXACT_BOOSTING, trees=1000, min_improvement=0.0005)


def rate_model_oof(
    spark: SparkSession, data_dir: str, models: Mapping[str, Learner] = RATE_MODELS
) -> DataFrame:
    """Return each labelled user's out-of-fold probabilities from the baseline models."""
    train_df = _load_labelled_users(spark, data_dir)
    return (
        BaseModels.fit(models, train_df)
        .out_of_fold(train_df)
        .select("uid", "label", "fold", *models)
    )


def rate_model_fold_means(
    spark: SparkSession, data_dir: str, models: Mapping[str, Learner] = RATE_MODELS
) -> DataFrame:
    """Return each scoring user's probabilities, averaged over each baseline's five fold models."""
    train_df, score_df = _load_train_and_score_users(spark, data_dir)
    return BaseModels.fit(models, train_df).fold_means(score_df).select("uid", *models)


def best_grid_point(
    spark: SparkSession, data_dir: str, grid: Sequence[RateModel] = RATE_GRID
) -> DataFrame:
    """Return the cross-validated AUC by channel and bucket width, flagging the best baseline."""
    scores = cross_validate(grid, _load_labelled_users(spark, data_dir))
    best = select_best(scores, AUC_TIE)
    return create_small_dataframe(
        spark,
        [
            (
                index,
                model.column,
                model.bucket_width,
                len(score.aucs),
                score.mean_auc,
                score is best,
            )
            for index, (model, score) in enumerate(zip(grid, scores))
        ],
        "grid_index int, channel string, bucket_width int, folds_used int, mean_auc double, "
        "is_best boolean",
    )


def meta_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the meta-learner on baseline predictions, then score the training and scoring users."""
    train_df, score_df = _load_train_and_score_users(spark, data_dir)
    base_models = BaseModels.fit(RATE_MODELS, train_df)
    level1_df = materialize(
        union_rosters(
            base_models.out_of_fold(train_df), base_models.fold_means(score_df)
        ).withColumn("features", level1_features(RATE_MODELS))
    )
    predictions = FINAL_MODEL.fit(filter_side(level1_df, "train")).score(level1_df)
    return predictions.select(
        "side", "uid", *RATE_MODELS, "prob", predicted_label().alias("predicted")
    )


def second_order_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled user with five second-order boosted trees fitted without subsampling."""
    inputs = Inputs.from_tables(spark, data_dir)
    train_df = _with_outgoing_counts(inputs.roster(), inputs)
    return EXACT_BOOSTING.fit(train_df).score(train_df).select("uid", "label", "prob")


def boosting_early_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save boosted trees with early stopping on fold 0, and return the per-round losses.

    An interrupted run resumes from its latest snapshot when given the same ``output_dir``.
    """
    model_dir = resolve_output_dir(spark, output_dir, "boosted-trees")
    learner = replace(
        EARLY_STOPPING, snapshot_folder=files.join(model_dir, "snapshots")
    )
    model, losses = learner.fit_with_losses(
        _load_labelled_users(spark, data_dir), held_out=0
    )
    save_fitted(spark, model, model_dir)
    rows = [(index, *loss) for index, loss in enumerate(losses, start=1)]
    return create_small_dataframe(
        spark, rows, "round_index int, fit_loss double, holdout_loss double"
    )


def _with_outgoing_counts(users: DataFrame, inputs: Inputs) -> DataFrame:
    """Add outgoing counts as ``voice`` and ``sms`` columns, plus a ``features`` array of both."""
    logs = {channel: inputs.user_log(channel) for channel in CONTACT_CHANNELS}
    counts = (
        union_tagged("channel", logs)
        .where(col("in_out") == OUTGOING)
        .groupBy("uid")
        .agg(*(count_if(col("channel") == channel).alias(channel) for channel in logs))
    )
    joined_df = users.join(counts, "uid", "left").fillna(0, list(logs))
    return materialize(
        joined_df.withColumn("features", array(*logs).cast("array<double>"))
    )


def _load_labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs.from_tables(spark, data_dir)
    return _with_outgoing_counts(stratified_folds(inputs.roster()), inputs)


def _load_train_and_score_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs.from_tables(spark, data_dir)
    users = union_rosters(stratified_folds(inputs.roster()), inputs.scoring_roster())
    feature_df = _with_outgoing_counts(users, inputs)
    return filter_side(feature_df, "train"), filter_side(feature_df, "score")

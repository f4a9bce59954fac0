"""Random forest, gradient boosting and stacked ensemble queries on the full feature matrix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit, posexplode

from usagerank.learning.base import NO_FOLD, Learner, array_mean, fit_all
from usagerank.learning.boosting import Boosting
from usagerank.learning.calibration import Calibration
from usagerank.learning.design import (
    feature_name,
    pack_features,
    repartition_for_scoring,
)
from usagerank.learning.exact_tree import ExactTree
from usagerank.learning.selection import (
    select_best,
    cross_validate,
    parameter_grid,
    require_both_classes_per_fold,
)
from usagerank.learning.stacking import BaseModels, FittedStack
from usagerank.learning.storage import save_fitted
from usagerank.operators.folds import stratified_folds
from usagerank.operators.metrics import cumulative_gains, roc_auc
from usagerank.operators.ranking import predicted_label
from usagerank.operators.reshape import create_small_dataframe, union_tagged
from usagerank.plans.backtest import backtest
from usagerank.plans.end_to_end import run_end_to_end
from usagerank.plans.feature_job import run_feature_job
from usagerank.plans.features import build_matrix_and_layout, filter_side, union_rosters
from usagerank.plans.ranking_job import run_ranking_job
from usagerank.plans.scoring_job import TrainedModel, score_logs, train_stack
from usagerank.plans.telecom import BOOSTED_TREES, FINAL_MODEL, FOREST, STACK
from usagerank.queries.matrices import (
    DesignMatrix,
    build_design_matrix,
    build_training_design,
)
from usagerank.runtime import materialize, resolve_output_dir
from usagerank.sources import files
from usagerank.sources.inputs import Inputs
from usagerank.sources.schemas import CHANNELS
from usagerank.sources.tables import materialize_table, table_path

HOLDOUT_FOLD = 0

BASE_MODELS = {"forest": FOREST, "boost": BOOSTED_TREES}
BASE_DEPTHS = {"forest": (6, 14), "boost": (3, 13)}
FINAL_GRID = parameter_grid(FINAL_MODEL, max_depth=(2, 6), trees=(5, 20))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled users with a random forest trained with fold 0 held out."""
    return _fit_with_holdout(spark, data_dir, FOREST)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled users with gradient-boosted trees trained with fold 0 held out."""
    return _fit_with_holdout(spark, data_dir, BOOSTED_TREES)


def oof_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the level-1 training matrix of out-of-fold base model predictions."""
    _, level1 = STACK.fit_base(_build_stacking_design(spark, data_dir).rows)
    return materialize_table(
        level1, resolve_output_dir(spark, output_dir, "level1-train")
    )


def fold_mean_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the level-1 scoring matrix with each fold model's probability and their mean."""
    base_models, design = _fold_models_and_scoring_rows(spark, data_dir)
    scored = base_models.fold_scores(design.rows)
    level1 = scored.unpivot("uid", list(BASE_MODELS), "model", "p").select(
        "uid",
        "model",
        *(col("p")[fold].alias(f"p_{fold}") for fold in range(STACK.folds)),
        array_mean("p").alias("p_mean"),
    )
    return materialize_table(
        level1, resolve_output_dir(spark, output_dir, "level1-score")
    )


def explain_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-feature contributions to each scoring user's forest and boosting scores."""
    base_models, (rows, features) = _fold_models_and_scoring_rows(spark, data_dir)
    explained = {
        name: models.explain(rows) for name, models in base_models.fitted.items()
    }
    exploded = union_tagged("model", explained).select(
        "*", posexplode("features").alias("feature", "value")
    )
    contribution = get("contributions", "feature").alias("contribution")
    explanations = exploded.select(
        "uid",
        "model",
        feature_name(features),
        "value",
        contribution,
        "baseline",
        "score",
    )
    return materialize_table(
        explanations, resolve_output_dir(spark, output_dir, "explanations")
    )


def grid_search_cv(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[Boosting] = FINAL_GRID,
    output_dir: str | None = None,
) -> DataFrame:
    """Grid-search the final model and return the per-fold AUC of each candidate.

    The best model is refitted on all users and saved. Ties are broken by lower depth, then by
    fewer trees.
    """
    grid = sorted(grid, key=lambda learner: (learner.max_depth, learner.trees))
    _, search = replace(STACK, final_grid=grid).fit(
        _build_stacking_design(spark, data_dir).rows
    )
    save_fitted(
        spark, search.model, resolve_output_dir(spark, output_dir, "final-model")
    )
    return create_small_dataframe(
        spark,
        [
            (
                learner.max_depth,
                learner.trees,
                fold,
                auc,
                score.mean_auc,
                score is search.best,
            )
            for learner, score in zip(grid, search.scores)
            for fold, _, auc in score.folds
        ],
        "max_depth int, trees int, fold int, auc double, mean_auc double, is_best boolean",
    )


def tune_base_models(
    spark: SparkSession,
    data_dir: str,
    depths: Mapping[str, Sequence[int]] = BASE_DEPTHS,
) -> DataFrame:
    """Return the per-fold AUC for each base model and depth, flagging each model's best depth."""
    rows = build_training_design(spark, data_dir).rows
    require_both_classes_per_fold(rows)
    grid = [
        (name, depth) for name, choices in depths.items() for depth in sorted(choices)
    ]
    learners = [replace(BASE_MODELS[name], max_depth=depth) for name, depth in grid]
    scores = dict(zip(grid, cross_validate(learners, rows)))
    best = {
        name: select_best([scores[p] for p in grid if p[0] == name]) for name in depths
    }
    return create_small_dataframe(
        spark,
        [
            (name, depth, *fold, score.mean_auc, score is best[name])
            for (name, depth), score in scores.items()
            for fold in score.folds
        ],
        "model string, max_depth int, fold int, users bigint, auc double, mean_auc double, "
        "is_best boolean",
    )


def stack_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full stack with fold 0 held out and evaluate it on that fold.

    The stack's cross-validated AUC can be optimistic due to leakage: the base models that produce
    the final model's training rows were fitted on its validation rows.
    """
    stack, holdout = _fit_without_holdout(build_training_design(spark, data_dir).rows)
    scored = materialize(stack.score(repartition_for_scoring(holdout)))
    auc = lit(roc_auc(scored, score="prob").first()["auc"]).cast("double")
    return scored.select(
        "uid",
        "label",
        *STACK.base,
        "prob",
        predicted_label().alias("predicted"),
        auc.alias("auc"),
    )


def ranking_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stack's cumulative precision, recall and lift by decile on the holdout set."""
    gains = cumulative_gains(stack_holdout_evaluation(spark, data_dir))
    return gains.withColumnRenamed("part", "tenth")


def calibrated_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the stack on the holdout set and score both holdout and scoring users.

    The uncalibrated ``prob`` stays near 0.5. ``calibrated`` is the expected positive rate at that
    score. Both the scoring users' results and the calibration are saved.
    """
    inputs = Inputs.from_tables(spark, data_dir)
    users = union_rosters(stratified_folds(inputs.roster()), inputs.scoring_roster())
    rows = build_design_matrix(users, inputs).rows
    stack, holdout = _fit_without_holdout(filter_side(rows, "train"))
    splits = {"holdout": holdout, "score": filter_side(rows, "score")}
    scored = stack.score(repartition_for_scoring(union_tagged("side", splits)))
    scored = materialize(scored.select("side", "uid", "label", "prob"))

    calibration = Calibration.fit(filter_side(scored, "holdout"))
    calibrated = calibration.apply(scored)
    output_path = resolve_output_dir(spark, output_dir, "calibrated")
    materialize_table(
        filter_side(calibrated, "score"), table_path(output_path, "calibrated_scores")
    )
    calibration.save(files.join(output_path, "calibration"))
    return calibrated


def detection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stack on holdout users, using only the rows delivered by each week's end."""
    inputs = Inputs.from_tables(spark, data_dir)
    matrix, layout = build_matrix_and_layout(
        stratified_folds(inputs.roster()), inputs.user_logs()
    )
    stack, holdout = _fit_without_holdout(
        materialize(pack_features(matrix).drop("imputed"))
    )
    logs = {channel: inputs.log(channel) for channel in CHANNELS}
    weekly = backtest(TrainedModel(layout, stack), holdout.select("uid", "label"), logs)
    return weekly.withColumnRenamed("period", "week_index")


def exact_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one interpretable tree with the forest's depth and leaf size limits.

    Returns its rules with the training and scoring user counts for each.
    """
    inputs = Inputs.from_tables(spark, data_dir)
    users = union_rosters(inputs.roster(), inputs.scoring_roster())
    rows, features = build_design_matrix(users, inputs)
    tree = ExactTree(FOREST.max_depth, FOREST.min_leaf_rows).grow(
        filter_side(rows, "train")
    )
    return tree.describe(features, filter_side(rows, "score"), "score_users")


def log_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold probabilities and AUC for each channel alone and for all combined."""
    rows, features = _build_stacking_design(spark, data_dir)
    learners = {
        channel: replace(
            BOOSTED_TREES,
            columns=tuple(
                i
                for i, name in enumerate(features)
                if _feature_channel(name) == channel
            ),
        )
        for channel in CHANNELS
    } | {"all": BOOSTED_TREES}
    scored = BaseModels.fit(learners, rows).out_of_fold(repartition_for_scoring(rows))
    unpivoted = materialize(
        scored.unpivot(["uid", "label", "fold"], list(learners), "feature_set", "prob")
    )
    auc_by_feature_set = roc_auc(unpivoted, ["feature_set"], "prob").select(
        "feature_set", "auc"
    )
    return unpivoted.join(broadcast(auc_by_feature_set), "feature_set")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their share of total split gain in each base model fitted on all users."""
    rows, features = build_training_design(spark, data_dir, with_folds=False)
    ranking = []
    for name, model in zip(
        BASE_MODELS, fit_all(list(BASE_MODELS.values()), rows, [NO_FOLD])
    ):
        importances = sorted(
            zip(features, model.importance()), key=lambda pair: -pair[1]
        )
        for rank, (feature, importance) in enumerate(importances, start=1):
            ranking.append((name, rank, feature, _feature_channel(feature), importance))
    schema = "model string, rank int, feature string, channel string, importance double"
    return create_small_dataframe(spark, ranking, schema)


def matrices_to_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feature and ranking jobs and return ranked users with the cross-validated AUC."""
    output_path = resolve_output_dir(spark, output_dir, "ranking")
    matrices = run_feature_job(spark, data_dir, files.join(output_path, "matrices"))
    ranking = run_ranking_job(spark, matrices.train, matrices.score, output_path)
    cv_auc = files.read_json(spark, ranking.report)["cv_auc"]
    return spark.read.parquet(ranking.scored_users).withColumn("cv_auc", lit(cv_auc))


def logs_to_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline, stopping after level 1 and resuming from the saved stages."""
    work_dir = resolve_output_dir(spark, output_dir, "end-to-end")
    run_end_to_end(spark, data_dir, work_dir, stop_after="level1")
    ranking = run_end_to_end(spark, data_dir, work_dir)
    return spark.read.parquet(ranking.scored_users).select(
        "position", "uid", "prob", "label"
    )


def score_with_saved_stack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the stack, then score the scoring logs using only the saved model."""
    output_path = resolve_output_dir(spark, output_dir, "ranking")
    model_dir = files.join(output_path, "model")
    train_stack(spark, data_dir, model_dir)
    ranking = score_logs(spark, data_dir, model_dir, output_path)
    return spark.read.parquet(ranking.scored_users).drop("position")


def _fit_with_holdout(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    rows = build_training_design(spark, data_dir).rows
    scored = learner.fit(rows, [HOLDOUT_FOLD]).score(repartition_for_scoring(rows))
    return scored.select(
        "uid", "label", (col("fold") == HOLDOUT_FOLD).alias("held_out"), "prob"
    )


def _fit_without_holdout(rows: DataFrame) -> tuple[FittedStack, DataFrame]:
    """Fit the stack on non-holdout rows with reassigned folds; return it and the holdout rows."""
    is_holdout = col("fold") == HOLDOUT_FOLD
    stack, _ = STACK.fit(
        materialize(STACK.assign_folds(rows.where(~is_holdout).drop("fold")))
    )
    return stack, rows.where(is_holdout)


def _fold_models_and_scoring_rows(
    spark: SparkSession, data_dir: str
) -> tuple[BaseModels, DesignMatrix]:
    inputs = Inputs.from_tables(spark, data_dir)
    users = union_rosters(STACK.assign_folds(inputs.roster()), inputs.scoring_roster())
    rows, features = build_design_matrix(users, inputs)
    base_models = BaseModels.fit(BASE_MODELS, filter_side(rows, "train"))
    return base_models, DesignMatrix(
        repartition_for_scoring(filter_side(rows, "score")), features
    )


def _build_stacking_design(spark: SparkSession, data_dir: str) -> DesignMatrix:
    inputs = Inputs.from_tables(spark, data_dir)
    return build_design_matrix(STACK.assign_folds(inputs.roster()), inputs)


def _feature_channel(feature: str) -> str:
    return feature.partition("_")[0]

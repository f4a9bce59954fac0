"""Cross-validation fold assignment and univariate feature evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from usagerank.learning.design import explode_features, feature_name
from usagerank.learning.stumps import find_best_stumps
from usagerank.operators import folds, metrics
from usagerank.operators.aggregates import Median, aggregate
from usagerank.plans.features import union_rosters
from usagerank.plans.telecom import FINAL_MODEL, STACK
from usagerank.queries.matrices import build_design_matrix, build_training_design
from usagerank.sources.inputs import Inputs


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled users to five stratified folds in uid order."""
    return folds.stratified_folds(Inputs.from_tables(spark, data_dir).roster())


def assign_shuffled_folds(
    spark: SparkSession, data_dir: str, seed: int = STACK.shuffle_seed
) -> DataFrame:
    """Assign labelled users to five stratified folds in a seeded random order."""
    return folds.shuffled_folds(Inputs.from_tables(spark, data_dir).roster(), seed)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per feature and fold, using the feature value as the score."""
    rows, features = build_training_design(spark, data_dir)
    aucs = metrics.roc_auc(
        explode_features(rows, "label", "fold"), ["feature", "fold"], "value"
    )
    return aucs.withColumn("feature", feature_name(features))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of per-user median upload traffic, for threshold selection."""
    inputs = Inputs.from_tables(spark, data_dir)
    medians = aggregate(inputs.log("wa"), ["uid"], [Median("score", "up_flow")])
    return metrics.roc_curve(
        inputs.roster().join(medians, "uid", "left").fillna(0, ["score"])
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance between labelled and scoring users.

    ``distance`` ranges from 0 (identical) to 1 (no overlap), and is null if either split is empty.
    Features with large drift are unreliable as model inputs.
    """
    inputs = Inputs.from_tables(spark, data_dir)
    users = union_rosters(inputs.roster(), inputs.scoring_roster())
    design = build_design_matrix(
        users.withColumn("label", (col("side") == "score").cast("int")), inputs
    )
    exploded = explode_features(design.rows, "label")
    return design.for_every_feature(metrics.ks_distance(exploded, ["feature"], "value"))


def booster_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best split under the final model's split rule; nulls if none is valid."""
    design = build_training_design(spark, data_dir, with_folds=False)
    stumps = find_best_stumps(
        explode_features(design.rows, "label"), FINAL_MODEL.split_rule
    )
    return design.for_every_feature(stumps)

"""Exact search for each feature's best decision stump across all of its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, min_by

from usagerank.learning.trees import GAIN_TOLERANCE, MIN_GAIN, SplitRule
from usagerank.operators.metrics import class_counts_by_score


def find_best_stumps(df: DataFrame, rule: SplitRule) -> DataFrame:
    """Find the first split that second-order boosting would make on each feature alone.

    ``df`` has columns ``(feature, value, label)``. The initial probability is 0.5, and rows at or
    below ``threshold`` go left. Ties in gain are broken by the lowest threshold. Features with no
    valid split are omitted.
    """

    def gradient_stats(positives: Column, negatives: Column) -> tuple[Column, Column]:
        return (negatives - positives) / 2, (negatives + positives) / 4

    def node_score(gradient: Column, hessian: Column) -> Column:
        return gradient * gradient / (hessian + rule.l2)

    def leaf_value(gradient: Column, hessian: Column) -> Column:
        return -rule.shrinkage * gradient / (hessian + rule.l2)

    parent = gradient_stats(col("total_positives"), col("total_negatives"))
    left = gradient_stats(col("running_positives"), col("running_negatives"))
    right = (parent[0] - left[0], parent[1] - left[1])
    valid_splits = (
        class_counts_by_score(df, ["feature"], "value")
        .where(least(left[1], right[1]) >= rule.min_leaf_hessian)
        .select(
            "feature",
            col("score").alias("threshold"),
            (node_score(*left) + node_score(*right) - node_score(*parent)).alias(
                "gain"
            ),
            (col("running_positives") + col("running_negatives")).alias("left_users"),
            leaf_value(*left).alias("left_value"),
            leaf_value(*right).alias("right_value"),
        )
        .where(col("gain") > MIN_GAIN)
    )
    # One row per feature, so the broadcast size is independent of the number of users.
    best_gains = valid_splits.groupBy("feature").agg(F.max("gain").alias("best_gain"))
    return (
        valid_splits.join(broadcast(best_gains), "feature")
        .where(col("gain") >= col("best_gain") * (1 - GAIN_TOLERANCE))
        .groupBy("feature")
        .agg(
            *(
                min_by(name, "threshold").alias(name)
                for name in valid_splits.columns[1:]
            )
        )
    )

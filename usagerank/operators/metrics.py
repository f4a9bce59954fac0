"""Exact per-group ROC metrics for a ``score`` against a binary (0/1) ``label``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
)

from usagerank.operators.ordering import running_totals

CLASS_COUNTS = ("positives", "negatives")


def class_counts_by_score(
    df: DataFrame, group_cols: Sequence[str], score: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` for each group and distinct ``score``.

    The ``running_*`` columns count the rows at or below the score, and the ``total_*`` columns
    count the whole group.
    """
    counts_df = df.groupBy(*group_cols, col(score).alias("score")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    return running_totals(counts_df, group_cols, ["score"], CLASS_COUNTS)


def auc_from_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute AUC from the ``positives``, ``negatives`` and ``running_negatives`` columns."""
    negatives_below = col("running_negatives") - col("negatives") / 2
    positives, negatives = (coalesce(F.sum(name), lit(0)) for name in CLASS_COUNTS)
    n_pairs = positives.cast("double") * negatives
    return counts_df.groupBy(*group_cols).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(F.sum(col("positives") * negatives_below), n_pairs).alias("auc"),
    )


def roc_auc(
    df: DataFrame, group_cols: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute ROC AUC per group, returning ``(group_cols, positives, negatives, auc)``.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting as half. It is null for groups missing either class.
    """
    return auc_from_counts(class_counts_by_score(df, group_cols, score), group_cols)


def roc_curve(
    df: DataFrame, group_cols: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute TP/FP counts and rates, using each distinct score as an inclusive ``threshold``."""
    true_positives, false_positives = (
        col(f"total_{name}") - col(f"running_{name}") + col(name)
        for name in CLASS_COUNTS
    )
    return class_counts_by_score(df, group_cols, score).select(
        *group_cols,
        col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "total_positives").alias("tpr"),
        try_divide(false_positives, "total_negatives").alias("fpr"),
    )


def ks_distance(
    df: DataFrame, group_cols: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` between the two classes' scores per group."""
    diff = F.abs(col("tpr") - col("fpr"))
    return (
        roc_curve(df, group_cols, score)
        .groupBy(*group_cols)
        .agg(F.max(diff).alias("distance"))
    )


def cumulative_gains(df: DataFrame, n_quantiles: int = 10) -> DataFrame:
    """Compute cumulative precision, recall and lift by quantile from ``(uid, label, prob)``.

    Each output row covers the top ``part / n_quantiles`` of users by ``prob``. The user count is
    rounded up, even if the cutoff splits tied scores.
    """
    counts_df = df.select(
        "uid", "prob", col("label").alias("hits"), lit(1).alias("users")
    )
    ranked_df = running_totals(counts_df, [], [desc("prob"), "uid"], ["users", "hits"])
    precision = col("running_hits") / col("running_users")
    return (
        ranked_df.withColumn("part", explode(lit(list(range(1, n_quantiles + 1)))))
        .where(
            f"running_users = (part * total_users + {n_quantiles - 1}) div {n_quantiles}"
        )
        .select(
            "part",
            col("running_users").alias("users"),
            col("prob").alias("min_prob"),
            col("running_hits").alias("positives"),
            precision.alias("precision"),
            try_divide("running_hits", "total_hits").alias("recall"),
            try_divide(precision, col("total_hits") / col("total_users")).alias("lift"),
        )
    )

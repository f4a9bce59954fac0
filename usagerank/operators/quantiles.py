"""Quantile cut points and histogram-based metrics that avoid ranking every row.

The input is a long-format table ``(feature, value, label)``, where ``feature`` identifies a matrix
column. Tables with a fixed number of cuts per feature are therefore bounded by the matrix width,
which makes them safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from usagerank.operators.metrics import auc_from_counts
from usagerank.runtime import materialize

# The rank error of a cut point is at most the row count divided by this value.
RANK_ACCURACY = 2000

# At most 1/256 + 2/2000 of the positives fall between adjacent cuts. Treating their pairs as
# ties changes the AUC by at most half of that, which is below 0.0025.
AUC_BINS = 256


def quantile_cuts(
    long_df: DataFrame, bins: int, value_col: Column | str = "value"
) -> DataFrame:
    """Return ``(feature, cuts)`` with ``bins - 1`` ascending observed values, which may repeat."""
    quantiles = expr(
        f"array({', '.join(f'{index / bins}D' for index in range(1, bins))})"
    )
    cuts = percentile_approx(value_col, quantiles, RANK_ACCURACY)
    return long_df.groupBy("feature").agg(cuts.alias("cuts"))


def class_counts_at_cuts(long_df: DataFrame, bins: int) -> DataFrame:
    """Return approximate quantile cuts with exact user and positive counts at or below each."""
    cuts = materialize(quantile_cuts(long_df, bins))
    bucket_counts = (
        _with_bucket(long_df, cuts, bins)
        .groupBy("feature", "bucket")
        .agg(count("*").alias("users"), count_if(col("label") == 1).alias("positives"))
    )
    return (
        cuts.select("feature", posexplode("cuts").alias("bucket", "cut"))
        .join(bucket_counts, ["feature", "bucket"], "left")
        .fillna(0, ["users", "positives"])
        .select(
            "feature",
            (col("bucket") + 1).alias("cut_index"),
            "cut",
            _cumulative_sum_by_bucket("users").alias("left_users"),
            _cumulative_sum_by_bucket("positives").alias("left_positives"),
        )
    )


def estimate_roc_auc(long_df: DataFrame) -> DataFrame:
    """Return ``(feature, positives, negatives, auc)``, with an AUC error below 0.0025.

    The cuts are quantiles of the positive class. Values equal to a cut get their own bucket, so
    heavily tied values add no error.
    """
    is_positive = col("label") == 1
    cuts = quantile_cuts(long_df, AUC_BINS, when(is_positive, col("value")))
    equals_cut = get("cuts", "bucket").eqNullSafe(col("value")).cast("int")
    bucket_counts = (
        _with_bucket(long_df, cuts, AUC_BINS)
        .groupBy("feature", (2 * col("bucket") + equals_cut).alias("bucket"))
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
        .withColumn("running_negatives", _cumulative_sum_by_bucket("negatives"))
    )
    return auc_from_counts(bucket_counts, ["feature"])


def _cumulative_sum_by_bucket(col_name: str) -> Column:
    return F.sum(col_name).over(Window.partitionBy("feature").orderBy("bucket"))


def _with_bucket(long_df: DataFrame, cuts: DataFrame, bins: int) -> DataFrame:
    """Add ``bucket``, the number of cuts below the value, using an unrolled binary search."""
    df = long_df.join(broadcast(cuts), "feature").withColumn("bucket", lit(0))
    bucket = col("bucket")
    for power in reversed(range((bins - 1).bit_length())):
        candidate_bucket = bucket + 2**power
        exceeds_cut = get("cuts", candidate_bucket - 1) < col("value")
        df = df.withColumn(
            "bucket", when(exceeds_cut, candidate_bucket).otherwise(bucket)
        )
    return df

"""Stratified cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when, xxhash64

from usagerank.operators.ordering import with_position

FOLDS = 5


def stratified_folds(
    df: DataFrame, n_folds: int = FOLDS, order_by: Sequence[Column | str] = ("uid",)
) -> DataFrame:
    """Add ``fold`` by splitting each label's sorted rows into contiguous folds, larger ones first.

    Equivalent to ``ntile`` partitioned by label, but avoids processing a whole class in one task.
    """
    ranked_df = with_position(df, order_by, ["label"]).selectExpr(
        "*",
        "position - 1 AS _index",
        f"group_size DIV {n_folds} AS _small_size",
        f"group_size % {n_folds} AS _large_folds",
    )
    fold = expr(
        """CASE WHEN _index < _large_folds * (_small_size + 1) THEN _index DIV (_small_size + 1)
                ELSE (_index - _large_folds) DIV _small_size END"""
    )
    return ranked_df.select(*df.columns, fold.cast("int").alias("fold"))


def shuffled_folds(df: DataFrame, seed: int, n_folds: int = FOLDS) -> DataFrame:
    """Assign ``fold`` randomly, with the same fold sizes as :func:`stratified_folds`.

    Rows are sorted by a seeded hash of ``uid``, so input order and partitioning have no effect.
    """
    sort_key = xxhash64(lit(seed).cast("bigint"), "uid")
    return stratified_folds(df, n_folds, [sort_key, "uid"])


def expand_fold_roles(df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Replicate each row per ``fold``, with ``role`` 'holdout' in its own fold, otherwise 'fit'."""
    return (
        df.withColumnRenamed("fold", "_own")
        .withColumn("fold", explode(lit(list(range(n_folds)))))
        .withColumn(
            "role", when(col("fold") == col("_own"), "holdout").otherwise("fit")
        )
        .drop("_own")
    )

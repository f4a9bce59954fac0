"""Validate wide feature matrices and convert them to the learners' input format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, posexplode, rint, when

from usagerank.errors import InvalidInput
from usagerank.operators.reshape import quoted

ID_COLUMNS = ("side", "uid", "label", "fold")

# Features are compared at this many decimal places so that summation order cannot break a tie.
COMPARED_DECIMALS = 6


def feature_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ID_COLUMNS]


def shared_feature_columns(train_df: DataFrame, score_df: DataFrame) -> list[str]:
    """Return the feature columns, requiring the same names and order in both DataFrames."""
    train_cols = feature_columns(train_df)
    score_cols = feature_columns(score_df)
    if train_cols != score_cols:
        difference = sorted(set(train_cols) ^ set(score_cols)) or "their order"
        raise InvalidInput(
            f"the feature columns of the two matrices differ in {difference}"
        )
    if not train_cols:
        raise InvalidInput("the matrices have no feature columns")
    return train_cols


def pack_features(
    df: DataFrame, feature_cols: Sequence[str] | None = None
) -> DataFrame:
    """Replace the feature columns with a single ``features`` array, imputing missing values as 0.

    The ``imputed`` column counts the null or NaN values in each row.
    """
    feature_cols = feature_columns(df) if feature_cols is None else feature_cols
    casts_sql = ", ".join(f"CAST({quoted(name)} AS double)" for name in feature_cols)
    passthrough_cols = [quoted(name) for name in df.columns if name not in feature_cols]
    return df.selectExpr(*passthrough_cols, f"array({casts_sql}) AS cells").selectExpr(
        *passthrough_cols,
        "transform(cells, x -> coalesce(nanvl(x, 0D), 0D)) AS features",
        "size(filter(cells, x -> x IS NULL OR isnan(x))) AS imputed",
    )


def repartition_for_scoring(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, since scoring costs far more than reading."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, "uid")
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def explode_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Explode to ``(*id_cols, feature, value)`` rows, where ``feature`` is the array index."""
    exploded_df = df.select(*id_cols, posexplode("features").alias("feature", "value"))
    return exploded_df.withColumn("value", comparable(col("value")))


def comparable(value: Column) -> Column:
    """Round half up to ``COMPARED_DECIMALS`` places. Whole numbers skip the slow rounding."""
    return when(value == rint(value), value).otherwise(
        F.round(value, COMPARED_DECIMALS)
    )


def feature_name(feature_cols: Sequence[str]) -> Column:
    """Map the index in the ``feature`` column to its name, or null if there is no match."""
    return get(lit(list(feature_cols)), "feature").alias("feature")


def require_unique_users(df: DataFrame, table_name: str) -> None:
    """Raise ``InvalidInput`` if any uid is null or duplicated."""
    invalid = df.groupBy("uid").count().where("count > 1 OR uid IS NULL").first()
    if invalid:
        raise InvalidInput(
            f"{table_name} has a missing or repeated uid, such as {invalid['uid']!r}"
        )


def require_both_classes(df: DataFrame, min_users: int) -> None:
    """Raise ``InvalidInput`` if a label is not 0 or 1, or a class has under ``min_users`` users."""
    label = col("label")
    total, *counts = df.agg(
        count("*"), count_if(label == 0), count_if(label == 1)
    ).first()
    if sum(counts) < total:
        raise InvalidInput(
            f"{total - sum(counts)} users have a label other than 0 or 1"
        )
    if min(counts) < min_users:
        raise InvalidInput(
            f"each class needs at least {min_users} users, but they have {counts}"
        )

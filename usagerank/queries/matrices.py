"""Queries that build, describe and export the feature matrices."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    posexplode_outer,
    stddev_samp,
)

from usagerank.learning.design import (
    feature_columns,
    feature_name,
    pack_features,
    shared_feature_columns,
)
from usagerank.operators.aggregates import (
    Median,
    MergeableAggregate,
    aggregate_in_stages,
)
from usagerank.operators.folds import expand_fold_roles, stratified_folds
from usagerank.operators.reshape import melt, create_small_dataframe
from usagerank.plans.feature_job import MatrixFiles, run_feature_job
from usagerank.plans.features import (
    PIVOTS,
    FeatureLayout,
    build_feature_matrix,
    union_rosters,
)
from usagerank.plans.refresh import FeatureTable
from usagerank.plans.scoring_job import FEATURE_LIST, frozen_scoring_matrix
from usagerank.plans.sparse_job import run_sparse_job
from usagerank.runtime import map_concurrently, materialize, resolve_output_dir
from usagerank.sources import files
from usagerank.sources.inputs import Inputs
from usagerank.sources.schemas import DATASET_SPLITS
from usagerank.sources.tables import materialize_table

# An initial load, an incremental load, late-arriving data, and a retry that must be a no-op.
REFRESH_RUNS = (
    "load_day <= 40",
    "load_day BETWEEN 41 AND 45",
    "load_day > 45",
    "load_day BETWEEN 41 AND 45",
)


class DesignMatrix(NamedTuple):
    """A DataFrame with features packed into an array column, and the names of those features."""

    rows: DataFrame
    features: list[str]

    def for_every_feature(self, results: DataFrame) -> DataFrame:
        """Replace feature indexes with names, adding a row of nulls for each missing feature.

        ``results`` must have at most one row per feature.
        """
        indexes = self.rows.sparkSession.range(len(self.features)).selectExpr(
            "int(id) AS feature"
        )
        joined_df = indexes.join(results, "feature", "left")
        return joined_df.withColumn("feature", feature_name(self.features))


def build_training_design(
    spark: SparkSession, data_dir: str, with_folds: bool = True
) -> DesignMatrix:
    """Build ``(uid, label, fold, features)`` for each labelled user, imputing nulls with 0."""
    inputs = Inputs.from_tables(spark, data_dir)
    users = stratified_folds(inputs.roster()) if with_folds else inputs.roster()
    return build_design_matrix(users, inputs)


def build_design_matrix(users: DataFrame, inputs: Inputs) -> DesignMatrix:
    """Build and materialize the design matrix for the given users from the unioned logs."""
    matrix = build_feature_matrix(users, inputs.user_logs())
    return DesignMatrix(
        materialize(pack_features(matrix).drop("imputed")), feature_columns(matrix)
    )


def read_matrix_cells(spark: SparkSession, matrix_files: MatrixFiles) -> DataFrame:
    """Read both matrices and unpivot them to ``(side, uid, label, feature, value)``."""
    return melt(union_rosters(*matrix_files.read(spark)), ["side", "uid", "label"])


def train_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide training matrix with the label and all features for each labelled user."""
    inputs = Inputs.from_tables(spark, data_dir)
    return build_feature_matrix(inputs.roster(), inputs.user_logs())


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide matrix for the scoring users, with the training matrix's feature columns."""
    inputs = Inputs.from_tables(spark, data_dir)
    return build_feature_matrix(inputs.scoring_roster(), inputs.user_logs())


def logs_to_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feature job on the typed tables and return the written matrices in long format."""
    output_path = resolve_output_dir(spark, output_dir, "matrices")
    return read_matrix_cells(spark, run_feature_job(spark, data_dir, output_path))


def logs_to_sparse_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sparse matrices and return them in long format.

    The matrices have one column per partner, number prefix and site.
    """
    output_path = resolve_output_dir(spark, output_dir, "sparse-matrices")
    return run_sparse_job(spark, data_dir, output_path).cells(spark)


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the feature table for each batch in ``REFRESH_RUNS`` and return it in long format."""
    logs = Inputs.from_tables(spark, data_dir).user_logs()
    table = FeatureTable(spark, resolve_output_dir(spark, output_dir, "feature-table"))
    for batch_filter in REFRESH_RUNS:
        table.refresh(
            {channel: log.where(batch_filter) for channel, log in logs.items()}
        )
    long_df = melt(table.read(), ["uid", "last_load_day"])
    return long_df.select("uid", "feature", "value", "last_load_day")


def matrix_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the features in matrix order, with the splits each category occurs in."""
    inputs = Inputs.from_tables(spark, data_dir)
    split_layouts = map_concurrently(
        spark,
        lambda split: FeatureLayout.discover(inputs.user_logs([split])),
        DATASET_SPLITS,
    )
    layout = FeatureLayout.union(*split_layouts)
    layout.save(
        spark, files.join(resolve_output_dir(spark, output_dir, "layout"), FEATURE_LIST)
    )

    origins = {}
    for name, pivot in PIVOTS.items():
        split_categories = [
            set(split_layout.categories[name]) for split_layout in split_layouts
        ]
        for feature, category in zip(
            pivot.features(layout.categories), layout.categories[name]
        ):
            seen_in = [
                split
                for split, categories in zip(DATASET_SPLITS, split_categories)
                if category in categories
            ]
            origins[feature] = (category, seen_in[0] if len(seen_in) == 1 else "both")
    rows = [
        (position, feature, *origins.get(feature, (None, None)))
        for position, feature in enumerate(layout.features, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "position int, feature string, category int, seen_in string"
    )


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both matrices, read them back using their headers and pack features into an array."""
    output_path = resolve_output_dir(spark, output_dir, "matrices")
    train_df, score_df = run_feature_job(spark, data_dir, output_path).read(spark)
    features = shared_feature_columns(train_df, score_df)
    return pack_features(union_rosters(train_df, score_df), features)


def score_matrix_frozen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute features from the scoring logs using the feature list saved from the training logs.

    The result is in long format, with nulls imputed with 0.
    """
    output_path = resolve_output_dir(spark, output_dir, "frozen")
    feature_list_path = files.join(output_path, FEATURE_LIST)
    training_logs = Inputs.from_tables(spark, data_dir).user_logs(["train"])
    FeatureLayout.discover(training_logs).save(spark, feature_list_path)

    layout = FeatureLayout.load(spark, feature_list_path)
    packed_df = pack_features(
        frozen_scoring_matrix(spark, data_dir, layout, output_path)
    )
    long_df = packed_df.select(
        "uid", posexplode_outer("features").alias("feature", "value")
    )
    position = (col("feature") + 1).alias("position")
    return long_df.select("uid", position, feature_name(layout.features), "value")


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's null count and statistics per class and for the scoring users."""
    inputs = Inputs.from_tables(spark, data_dir)
    users = union_rosters(inputs.roster(), inputs.scoring_roster())
    cohort = coalesce(concat(lit("label_"), "label"), "side").alias("cohort")
    matrix = build_feature_matrix(users.select("uid", cohort), inputs.user_logs())
    long_df = melt(materialize(matrix.drop("uid")), ["cohort"])
    measures = [
        MergeableAggregate("users", count("*")),
        MergeableAggregate("null_count", count_if(isnull("value"))),
        MergeableAggregate("value_std", stddev_samp("value")),
        MergeableAggregate("value_max", F.max("value")),
        MergeableAggregate("value_min", F.min("value")),
        Median("value_median", "value"),
        MergeableAggregate("value_mean", avg("value")),
    ]
    return aggregate_in_stages(long_df, ["cohort", "feature"], measures)


def fold_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each fold's training and holdout rows, partitioned by fold and role."""
    folds_df = expand_fold_roles(build_training_design(spark, data_dir).rows)
    output_df = folds_df.select("fold", "uid", "role", "label", "features")
    return materialize_table(
        output_df,
        resolve_output_dir(spark, output_dir, "folds"),
        partition_by=["fold", "role"],
    )

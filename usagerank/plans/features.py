"""Build feature matrices and their column layout from the three logs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from usagerank.errors import InvalidInput
from usagerank.operators.blocks import Categories
from usagerank.operators.reshape import union_all, union_tagged
from usagerank.operators.skew import HeavyKeys, lookup_join
from usagerank.plans.telecom import SPECS, with_time_columns
from usagerank.runtime import map_concurrently
from usagerank.sources import files

Logs = Mapping[str, DataFrame]
"""Log DataFrames keyed by channel."""

PIVOTS = {pivot.name: pivot for spec in SPECS.values() for pivot in spec.pivots}
NO_HEAVY_USERS = HeavyKeys(("uid",), ())


@dataclass(frozen=True)
class FeatureLayout:
    """The pivot categories that determine the feature matrix's columns and their order."""

    categories: Categories = field(
        default_factory=lambda: {name: [] for name in PIVOTS}
    )

    @classmethod
    def discover(cls, logs: Logs) -> FeatureLayout:
        def find_channel_categories(channel: str) -> Categories:
            return SPECS[channel].find_categories(with_time_columns(logs[channel]))

        log_categories = map_concurrently(
            _get_session(logs), find_channel_categories, logs
        )
        return cls(
            {
                name: values
                for pivots in log_categories
                for name, values in pivots.items()
            }
        )

    @property
    def features(self) -> list[str]:
        return [
            name for spec in SPECS.values() for name in spec.features(self.categories)
        ]

    def union(self, other: FeatureLayout) -> FeatureLayout:
        return FeatureLayout(
            {
                name: sorted({*self.categories[name], *other.categories[name]})
                for name in PIVOTS
            }
        )

    def unseen_categories(self, logs: Logs) -> DataFrame:
        """Return ``(block, category, row_count)`` for log categories missing from this layout."""
        return union_all(
            SPECS[channel].other_categories(with_time_columns(log), self.categories)
            for channel, log in logs.items()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(
            spark, path, {"features": self.features, "categories": self.categories}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureLayout:
        """Load a layout, raising if the preset's feature blocks have changed since it was saved."""
        saved = files.read_json(spark, path)
        layout = cls(saved["categories"])
        if (
            set(layout.categories) != set(PIVOTS)
            or layout.features != saved["features"]
        ):
            raise InvalidInput(
                f"the feature list in {path} was made with other feature blocks"
            )
        return layout


def build_feature_matrix(
    users: DataFrame,
    logs: Logs,
    layout: FeatureLayout | None = None,
    log_heavy_keys: HeavyKeys | None = None,
    user_heavy_keys: HeavyKeys = NO_HEAVY_USERS,
) -> DataFrame:
    """Append feature columns to ``users``. Users missing from a log get nulls for its features.

    If ``layout`` is omitted, every category in the logs gets a column. Unless provided, heavy keys
    are detected automatically for the logs and assumed to be absent from ``users``.

    All features of a log are aggregated together, so only three joins are needed, and they reuse
    the aggregation's output partitioning.
    """
    categories = layout.categories if layout else None

    def compute_features(channel: str) -> DataFrame:
        return SPECS[channel].compute(
            with_time_columns(logs[channel]), categories, log_heavy_keys
        )

    return _join_features(
        users,
        map_concurrently(users.sparkSession, compute_features, logs),
        user_heavy_keys,
    )


def build_matrix_and_layout(
    users: DataFrame, logs: Logs
) -> tuple[DataFrame, FeatureLayout]:
    """Build the feature matrix for all categories, plus its layout, without an extra log scan."""

    def compute_features(channel: str) -> tuple[DataFrame, Categories]:
        spec = SPECS[channel]
        log = with_time_columns(logs[channel])
        categories, heavy_keys = spec.discover(log)
        return spec.compute(log, categories, heavy_keys), categories

    feature_dfs, log_categories = zip(
        *map_concurrently(users.sparkSession, compute_features, logs)
    )
    layout = FeatureLayout(
        {name: values for pivots in log_categories for name, values in pivots.items()}
    )
    return _join_features(users, feature_dfs, NO_HEAVY_USERS), layout


def union_rosters(roster: DataFrame, scoring_roster: DataFrame) -> DataFrame:
    """Union the training and scoring rosters, tagged by ``side``, to share one set of joins."""
    return union_tagged("side", {"train": roster, "score": scoring_roster})


def filter_side(df: DataFrame, side: str) -> DataFrame:
    """Return the rows for ``side``. Only the training side keeps the label and fold columns."""
    train_only_cols = ("label", "fold") if side == "score" else ()
    return df.where(df["side"] == side).drop("side", *train_only_cols)


def _join_features(
    users: DataFrame, feature_dfs: Iterable[DataFrame], heavy_keys: HeavyKeys
) -> DataFrame:
    matrix = users
    for feature_df in feature_dfs:
        matrix = lookup_join(matrix, feature_df, ["uid"], heavy=heavy_keys)
    return matrix.select(*users.columns, *matrix.columns[len(users.columns) :])


def _get_session(logs: Logs) -> SparkSession:
    return next(iter(logs.values())).sparkSession

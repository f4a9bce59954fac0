"""Out-of-fold stacking.

Each base learner is fitted once per fold. Labelled users are scored by the models that held out
their fold, and new users by the mean of all fold models; no base model is refitted on all users.
The final model is trained only on these level-1 probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit

from usagerank.errors import InvalidInput
from usagerank.learning.base import FittedModels, Learner, fit_all
from usagerank.learning.design import require_both_classes, repartition_for_scoring
from usagerank.learning.selection import SearchResult, grid_search
from usagerank.learning.storage import load_fitted, save_fitted
from usagerank.operators.folds import FOLDS, shuffled_folds, stratified_folds
from usagerank.runtime import map_concurrently, materialize
from usagerank.sources import files

_FINAL = "final"


@dataclass(frozen=True)
class BaseModels:
    """Fold models, keyed by the name of their level-1 output column."""

    fitted: Mapping[str, FittedModels]

    @classmethod
    def fit(
        cls, learners: Mapping[str, Learner], df: DataFrame, num_folds: int = FOLDS
    ) -> BaseModels:
        """Fit every learner once per value of the ``fold`` column."""
        return cls(
            dict(zip(learners, fit_all(list(learners.values()), df, range(num_folds))))
        )

    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Add the level-1 columns for labelled rows using out-of-fold predictions."""
        for name, models in self.fitted.items():
            df = models.score_out_of_fold(df, name)
        return df

    def fold_means(self, df: DataFrame) -> DataFrame:
        """Add the level-1 columns for new rows by averaging the fold models' predictions."""
        for name, models in self.fitted.items():
            df = models.score(df, name)
        return df

    def fold_scores(self, df: DataFrame) -> DataFrame:
        """Add each learner's array of per-fold probabilities, which :meth:`fold_means` averages."""
        for name, models in self.fitted.items():
            df = models.score_each(df, name)
        return df


@dataclass(frozen=True)
class Stack:
    """Base learners keyed by level-1 column name, and the candidates for the final model."""

    base: Mapping[str, Learner]
    final_grid: Sequence[Learner]
    folds: int = FOLDS
    shuffle_seed: int = 0

    def assign_folds(self, users_df: DataFrame) -> DataFrame:
        """Add the stratified ``fold`` shared by all base learners. Each fold needs both classes."""
        require_both_classes(users_df, self.folds)
        return stratified_folds(users_df, self.folds)

    def fit_base(self, df: DataFrame) -> tuple[BaseModels, DataFrame]:
        """Fit on rows with a ``fold``, returning the fold models and level-1 training matrix."""
        models = BaseModels.fit(self.base, df, self.folds)
        level1_df = models.out_of_fold(repartition_for_scoring(df))
        return models, level1_df.select("uid", "label", "fold", *self.base)

    def fit_final(self, level1_df: DataFrame) -> SearchResult:
        """Select and fit the final model on newly shuffled folds of the level-1 matrix."""
        features = level1_features(self.base).alias("features")
        train_df = materialize(level1_df.select("uid", "label", features))
        shuffled_df = materialize(
            shuffled_folds(train_df, self.shuffle_seed, self.folds)
        )
        return grid_search(self.final_grid, shuffled_df, self.folds)

    def fit(self, df: DataFrame) -> tuple[FittedStack, SearchResult]:
        """Fit the base and final models on rows with a ``fold`` column."""
        base_models, level1_df = self.fit_base(df)
        search_result = self.fit_final(level1_df)
        return FittedStack(base_models, search_result.model), search_result


@dataclass(frozen=True)
class FittedStack:
    base: BaseModels
    final: FittedModels

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the level-1 columns and the final ``prob``."""
        return score_level1(
            self.final, self.base.fold_means(df), list(self.base.fitted)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all models to ``path``, which must not already contain a committed stack."""
        if files.is_committed(spark, path):
            raise FileExistsError(f"{path} already holds a stack")
        models = {
            files.join("base", name): fitted
            for name, fitted in self.base.fitted.items()
        }
        models[_FINAL] = self.final
        map_concurrently(
            spark,
            lambda name: save_fitted(spark, models[name], files.join(path, name)),
            models,
        )
        files.commit(spark, path, {"base": list(self.base.fitted)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedStack:
        if not files.is_committed(spark, path):
            raise InvalidInput(f"{path} holds no completely saved stack")
        names = files.read_commit_record(spark, path)["base"]
        *base_models, final_model = map_concurrently(
            spark,
            lambda subdir: load_fitted(spark, files.join(path, subdir)),
            [*(files.join("base", name) for name in names), _FINAL],
        )
        return cls(BaseModels(dict(zip(names, base_models))), final_model)


def level1_features(columns: Iterable[str]) -> Column:
    """Build the final model's feature array. Nulls become 0, as in every design matrix."""
    return array(*(coalesce(name, lit(0.0)) for name in columns))


def score_level1(
    final_model: FittedModels, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the final model's ``prob`` to a level-1 matrix."""
    return final_model.score(df.withColumn("features", level1_features(columns))).drop(
        "features"
    )

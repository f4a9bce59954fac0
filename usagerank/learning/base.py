"""Classifier interfaces used by stacking and model selection."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    lit,
    map_from_arrays,
    size,
    try_divide,
)

from usagerank.runtime import map_concurrently

NO_FOLD = -1
"""Sentinel fold ID for fitting on all rows, with no holdout."""


class Learner(ABC):
    """Base class for an unfitted classifier and its hyperparameters."""

    @abstractmethod
    def fit(self, df: DataFrame, held_out: Sequence[int] = (NO_FOLD,)) -> FittedModels:
        """Fit one model per fold in ``held_out``, training on all other folds.

        Fitting all folds in one call lets the models share passes over the data. ``df`` is
        scanned several times, so it should be materialized.
        """

    @classmethod
    def fit_together(
        cls, learners: Sequence[Learner], df: DataFrame, held_out: Sequence[int]
    ) -> list[FittedModels]:
        """Fit several learners of this class concurrently. Override to share computation."""
        return map_concurrently(
            df.sparkSession, lambda learner: learner.fit(df, held_out), learners
        )


class FittedModels(ABC):
    """Base class for a learner's fitted models, one per fold in ``held_out``."""

    kind: ClassVar[str]
    held_out: tuple[int, ...]

    @abstractmethod
    def score_each(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with each model's predicted probability of label 1."""

    def score(self, df: DataFrame, output_col: str = "prob") -> DataFrame:
        """Add a column with the mean predicted probability across models."""
        return self.score_each(df, output_col).withColumn(
            output_col, array_mean(output_col)
        )

    def score_out_of_fold(self, df: DataFrame, output_col: str = "prob") -> DataFrame:
        """Add a column with the probability from the model that held out the row's ``fold``."""
        prob_by_fold = map_from_arrays(lit(list(self.held_out)), output_col)
        return self.score_each(df, output_col).withColumn(
            output_col, prob_by_fold[col("fold")]
        )

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models to a directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModels:
        """Load models written by :meth:`save`."""


def fit_all(
    learners: Sequence[Learner], df: DataFrame, held_out: Sequence[int]
) -> list[FittedModels]:
    """Group learners by class, fit the groups concurrently and return results in input order."""
    classes = list(dict.fromkeys(map(type, learners)))

    def fit_group(learner_cls: type[Learner]) -> list[FittedModels]:
        return learner_cls.fit_together(
            [x for x in learners if type(x) is learner_cls], df, held_out
        )

    models_by_class = dict(
        zip(classes, map(iter, map_concurrently(df.sparkSession, fit_group, classes)))
    )
    return [next(models_by_class[type(learner)]) for learner in learners]


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = array_compact(values)
    return try_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), size(non_null)
    )

"""Model selection by cross-validated ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from usagerank.errors import InvalidInput
from usagerank.learning.base import FittedModels, Learner, fit_all
from usagerank.operators.folds import FOLDS
from usagerank.operators.metrics import roc_auc


class FoldScore(NamedTuple):
    fold: int
    users: int
    auc: float | None
    """``None`` if the fold does not contain both classes."""


@dataclass(frozen=True, eq=False)
class CrossValidationResult:
    """A learner and its score on each non-empty fold."""

    learner: Learner
    folds: Sequence[FoldScore]

    @property
    def aucs(self) -> list[float]:
        return [fold.auc for fold in self.folds if fold.auc is not None]

    @property
    def mean_auc(self) -> float | None:
        return fmean(self.aucs) if self.aucs else None


@dataclass(frozen=True)
class SearchResult:
    scores: Sequence[CrossValidationResult]
    best: CrossValidationResult
    model: FittedModels
    """The best learner, refitted on all rows."""


def parameter_grid(learner: Learner, **param_values: Sequence[Any]) -> list[Learner]:
    """Return a copy of the learner per parameter combination. The last parameter varies fastest."""
    return [
        replace(learner, **dict(zip(param_values, values)))
        for values in product(*param_values.values())
    ]


def cross_validate(
    learners: Sequence[Learner], rows: DataFrame, num_folds: int = FOLDS
) -> list[CrossValidationResult]:
    """Cross-validate all learners together, scoring each fold with a model fitted on the others."""
    scored_df = rows
    score_columns = [f"_score_{i}" for i in range(len(learners))]
    for score_column, fitted_models in zip(
        score_columns, fit_all(learners, rows, range(num_folds))
    ):
        scored_df = fitted_models.score_out_of_fold(scored_df, score_column)
    exploded_df = scored_df.select(
        "label", "fold", posexplode(array(*score_columns)).alias("point", "score")
    )
    fold_metrics = sorted(roc_auc(exploded_df, ["point", "fold"]).collect())
    return [
        CrossValidationResult(
            learner,
            [
                FoldScore(r.fold, r.positives + r.negatives, r.auc)
                for r in fold_metrics
                if r.point == i
            ],
        )
        for i, learner in enumerate(learners)
    ]


def select_best(
    cv_results: Sequence[CrossValidationResult], tolerance: float = 0.0
) -> CrossValidationResult | None:
    """Return the first result within ``tolerance`` of the highest mean AUC.

    Return ``None`` if no result has an AUC.
    """
    valid_results = [result for result in cv_results if result.mean_auc is not None]
    best_auc = max((result.mean_auc for result in valid_results), default=0.0)
    return next(
        (result for result in valid_results if result.mean_auc >= best_auc - tolerance),
        None,
    )


def require_both_classes_per_fold(rows: DataFrame, num_folds: int = FOLDS) -> None:
    """Raise ``InvalidInput`` if any fold is missing a class, since its AUC would be undefined."""
    expected_pairs = set(product(range(num_folds), (0, 1)))
    valid_df = rows.where(
        col("fold").between(0, num_folds - 1) & col("label").isin(0, 1)
    )
    missing_pairs = expected_pairs - set(
        map(tuple, valid_df.select("fold", "label").distinct().collect())
    )
    if missing_pairs:
        fold, label = min(missing_pairs)
        raise InvalidInput(
            f"fold {fold} lacks a class: it has no user with label {label}"
        )


def grid_search(
    learners: Sequence[Learner], rows: DataFrame, num_folds: int = FOLDS
) -> SearchResult:
    """Cross-validate the learners and refit the best on all rows. Ties are broken by input order."""
    require_both_classes_per_fold(rows, num_folds)
    cv_results = cross_validate(learners, rows, num_folds)
    best_result = select_best(cv_results)
    return SearchResult(cv_results, best_result, best_result.learner.fit(rows))

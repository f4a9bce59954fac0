"""Tests for isotonic calibration."""

import pickle

import numpy as np
import pytest
from tests.support import assert_same_rows, collect_rows
from usagerank.learning import forest, tree_files
from usagerank.learning.stacking import FittedStack
from usagerank.operators.reshape import create_small_dataframe
from usagerank.queries import models


def make_scored_df(spark, rows):
    return create_small_dataframe(spark, list(rows), "prob double, label int")


def test_large_stack_is_calibrated_from_tree_files(
    spark, mixed_dir, quick_models, monkeypatch
):
    expected = collect_rows(models.calibrated_scores(spark, mixed_dir))
    original_score = FittedStack.score
    tree_groups = []

    def spy_score(stack, df):
        tree_groups.extend(
            model.groups
            for fitted in stack.base.fitted.values()
            for model in fitted.models
        )
        return original_score(stack, df)

    monkeypatch.setattr(FittedStack, "score", spy_score)
    monkeypatch.setattr(forest, "MAX_COLLECTED_NODES", 0)
    monkeypatch.setattr(tree_files, "MAX_HELD_NODES", 6)
    assert_same_rows(models.calibrated_scores(spark, mixed_dir), expected)
    assert len(tree_groups) == 10 and b"numpy" not in pickle.dumps(tree_groups)

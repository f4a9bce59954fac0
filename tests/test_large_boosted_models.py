"""File-backed boosted models match in-memory models and keep trees out of query plans."""

import pickle
from dataclasses import replace

import numpy as np
import pytest

from tests.test_large_forests import values
from usagerank.learning import boosting, tree_files
from usagerank.learning.boosting import Boosting
from usagerank.learning.storage import load_fitted, save_fitted
from usagerank.runtime import materialize

# Each tree has 7 nodes, so two trees exceed the in-memory limit.
LEARNER = Boosting(trees=3, max_depth=2, rows_per_tree=0.9)
MAX_IN_MEMORY_NODES = 10


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        spark.range(0, 400, 1, 2).selectExpr(
            "string(id) AS uid",
            "transform(sequence(1, 4), i -> hash(id, i) / 1e9) AS features",
            "int(features[0] + features[1] > hash(id) / 1e9) AS label",
        )
    )


@pytest.fixture(scope="module")
def in_memory(rows):
    return LEARNER.fit(rows)


@pytest.fixture
def low_bound(monkeypatch):
    monkeypatch.setattr(tree_files, "MAX_HELD_NODES", MAX_IN_MEMORY_NODES)


def test_fit_spills_trees_to_files_above_node_limit(rows, in_memory, low_bound):
    fitted = LEARNER.fit(rows)
    (model,), (baseline,) = fitted.models, in_memory.models
    assert [file.size for file in model.groups] == [2, 1] and not baseline.file_count
    assert b"numpy" not in pickle.dumps(model.groups)
    for pair in zip(
        tree_files.iter_tree_groups(model.groups), baseline.groups, strict=True
    ):
        assert all(map(np.array_equal, *pair))
    assert (values(fitted.score(rows)) == values(in_memory.score(rows))).all()
    actual, expected = (values(m.explain(rows), "score") for m in (fitted, in_memory))
    assert actual == pytest.approx(expected, abs=1e-12)


def test_fit_resumes_from_file_backed_snapshot(
    rows, in_memory, low_bound, tmp_path, monkeypatch
):
    resumable = replace(LEARNER, snapshot_folder=str(tmp_path), trees_per_snapshot=2)
    replace(resumable, trees=2).fit(rows)
    assert [path.name[:9] for path in tmp_path.glob("*/*")] == ["000000002"]
    original_plant = boosting._BoostingRun._plant
    tree_indices = []

    def spy_plant(run, index, salt):
        tree_indices.append(index)
        return original_plant(run, index, salt)

    monkeypatch.setattr(boosting._BoostingRun, "_plant", spy_plant)
    assert (
        values(resumable.fit(rows).score(rows)) == values(in_memory.score(rows))
    ).all()
    assert tree_indices == [2]


def test_load_selects_tree_storage_by_model_size(
    spark, rows, in_memory, tmp_path, monkeypatch
):
    save_fitted(spark, in_memory, str(tmp_path))
    assert not load_fitted(spark, str(tmp_path)).models[0].file_count
    with monkeypatch.context() as patch:
        patch.setattr(tree_files, "MAX_HELD_NODES", MAX_IN_MEMORY_NODES)
        patch.setattr(type(rows), "toArrow", None)
        loaded = load_fitted(spark, str(tmp_path))
    assert b"numpy" not in pickle.dumps(loaded.models[0].groups)
    assert (values(loaded.score(rows)) == values(in_memory.score(rows))).all()

"""File-backed forests match in-memory forests and keep their trees on the executors."""

import pickle
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest

from tests.support import collect_rows
from usagerank.learning import ensembles, forest, trees
from usagerank.learning.binning import Binning
from usagerank.learning.forest import RandomForest
from usagerank.learning.shards import Shard, generate_salts
from usagerank.learning.storage import load_fitted, save_fitted
from usagerank.runtime import materialize

FOREST = RandomForest(trees=6, max_depth=3, min_leaf_rows=5, seed=3)
FOLDS = [0, 1]


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        spark.range(0, 400, 1, 2).selectExpr(
            "string(id) AS uid",
            "int(id % 2) AS fold",
            "transform(sequence(1, 4), i -> hash(id, i) / 1e9) AS features",
            "int(features[0] + features[1] > hash(id) / 1e9) AS label",
        )
    )


@pytest.fixture(scope="module")
def in_memory(rows):
    return FOREST.fit(rows, FOLDS)


@pytest.fixture(scope="module")
def in_files(rows):
    """Fit the same forest with file-backed trees, in two batches of two tree partitions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "MAX_COLLECTED_NODES", 0)
        patch.setattr(forest, "PAIRS_PER_GROUP", 1)
        patch.setattr(forest, "NODES_PER_TASK", 8)
        patch.setattr(forest, "MAX_TREE_SHARES", 2)
        # Workers import the library separately, so this removes the methods only on the driver.
        patch.delattr(trees.TreeBuilder, "split")
        patch.delattr(trees.Trees, "compact")
        return FOREST.fit(rows, FOLDS)


def values(df, column="prob"):
    return np.array(
        [value for _, value in sorted(collect_rows(df.select("uid", column)))]
    )


def test_fit_collects_only_file_references(in_files):
    for model in in_files.models:
        assert model.file_count == len(model.groups) > 1
        assert sum(file.size for file in model.groups) == FOREST.trees
        assert b"numpy" not in pickle.dumps(model.groups)


def test_file_backed_explanations_match_in_memory(rows, in_memory, in_files):
    for column in ("contributions", "baseline"):
        expected = values(in_memory.explain(rows), column)
        assert values(in_files.explain(rows), column) == pytest.approx(
            expected, abs=1e-12
        )


def test_file_backed_per_fold_scores_match_in_memory(rows, in_memory, in_files):
    expected = values(in_memory.score_each(rows, "prob"))
    assert (values(in_files.score_each(rows, "prob")) == expected).all()


def test_chained_out_of_fold_scores_match_in_memory(
    rows, in_memory, in_files, monkeypatch
):
    expected = values(in_memory.score_out_of_fold(rows))
    monkeypatch.setattr(ensembles, "ROWS_PER_READING", 50)
    scored_df = in_files.score_out_of_fold(in_files.score_out_of_fold(rows, "first"))
    assert (
        values(scored_df.selectExpr("uid", "array(first, prob) AS prob")).T == expected
    ).all()


def test_file_backed_forest_save_load_round_trip(spark, rows, in_files, tmp_path):
    save_fitted(spark, in_files, f"{tmp_path}/the model")
    loaded = load_fitted(spark, f"{tmp_path}/the model")
    assert all(model.file_count for model in loaded.models)
    assert (values(loaded.score(rows)) == values(in_files.score(rows))).all()


def test_batched_training_preserves_feature_importance(in_memory, in_files):
    assert in_files.importance() == pytest.approx(in_memory.importance(), rel=1e-12)


def test_fold_without_training_rows_predicts_zero(rows):
    model = replace(FOREST, trees=2).fit(rows.where("fold = 0"), [0])
    assert not values(model.score(rows)).any()


def test_histograms_are_chunked_to_avoid_counter_overflow(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 2, (500, 1), np.uint8)
    label = rng.integers(0, 2, 500, np.int8)
    shard = Shard(bins, label, None, rng.integers(2**64, size=500, dtype=np.uint64))
    settings = trees.SplitRule(3), Binning([[0.5]]), np.arange(1), 1
    builder = forest._BaggedTreeBuilder(0, generate_salts(0, 1), *settings)
    ((_, expected),) = builder.histograms(shard)
    monkeypatch.setattr(forest, "_COUNT_BITS", 6)
    _, counts = reduce(forest._add, builder.histograms(shard))
    assert expected.max() > 2**6 and (counts == expected).all()


def test_features_are_sent_to_scoring_task_once(rows, in_files, monkeypatch):
    original_map_in_arrow = type(rows).mapInArrow
    input_rows = []

    def spy_map_in_arrow(df, *args):
        input_rows.append(df.first())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    in_files.score(rows)
    assert [list(row).count(row["features"]) for row in input_rows] == [1]

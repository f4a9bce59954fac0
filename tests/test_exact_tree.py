"""Test the decision tree with exhaustive threshold search against a recursive reference."""

import numpy as np
import pytest

from tests.brute_force import reference_exact_tree
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    collect_rows,
    run_sql,
)
from usagerank.learning import exact_tree as growing
from usagerank.learning.exact_tree import ExactTree, Node
from usagerank.operators.reshape import create_small_dataframe
from usagerank.queries import matrices_sql, models


def make_training_df(spark, x, y):
    return create_small_dataframe(
        spark, list(zip(map(list, x), y)), "features array<double>, label int"
    )


def test_query_matches_recursive_reference(spark, mixed_dir):
    users = run_sql(matrices_sql.PACKED_ROWS, mixed_dir).to_pandas()
    feature_names = run_sql(matrices_sql.MATRIX_LAYOUT, mixed_dir).sort_by("position")[
        "feature"
    ]
    x = np.stack(users.features).round(6)
    is_train = users.side == "train"
    nodes = reference_exact_tree(
        x[is_train], users.label[is_train].to_numpy(int), x[~is_train], 14, 10
    )
    names_by_index = dict(enumerate(feature_names.to_pylist()))
    expected = [
        (node, depth, names_by_index.get(index), *rest)
        for node, depth, index, *rest in nodes
    ]
    assert len(expected) > 5
    assert_same_rows(models.exact_decision_tree(spark, mixed_dir), expected)


def test_tie_breaking_and_limits_under_executor_loss(spark, monkeypatch):
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 4, 400)
    amounts = rng.normal(size=400).round(6)
    # Columns 2 and 3 give the same splits as columns 0 and 1, so they must never be chosen.
    x = np.column_stack([counts, amounts, -counts, 2 * amounts, np.ones(400)])
    y = ((counts % 2 == 1) ^ (amounts + rng.normal(0, 0.5, 400) > 0.5)).astype(int)
    original_best_splits = ExactTree._best_splits

    def find_splits_then_simulate_loss(*args):
        splits = original_best_splits(*args)
        simulate_executor_loss(spark)
        return splits

    monkeypatch.setattr(ExactTree, "_best_splits", find_splits_then_simulate_loss)
    tree = ExactTree(max_depth=3, min_leaf_rows=7).grow(
        make_training_df(spark, x[:300], y[:300])
    )
    result_df = tree.describe(
        list("01234"), make_training_df(spark, x[300:], y[300:]), "others"
    )
    expected = reference_exact_tree(x[:300], y[:300], x[300:], 3, 7)
    assert_same_rows(
        result_df.withColumn("feature", result_df.feature.cast("int")), expected
    )
    assert {node.feature for node in tree.nodes} == {0, 1, None}


def test_breaks_ties_by_lowest_threshold_and_separates_adjacent_doubles(spark):
    low = 2.0**60 + 256
    df = make_training_df(
        spark, [[low], [np.nextafter(low, np.inf)], [2 * low]], [1, 0, 1]
    )
    tree = ExactTree(max_depth=1, min_leaf_rows=1).grow(df)
    assert tree.nodes == (Node(1, 3, 2, 0, low), Node(2, 1, 1), Node(3, 2, 1))
    assert_same_rows(tree.route(df).select("label", "node"), [(1, 2), (0, 3), (1, 3)])


def test_handles_single_class_empty_input_and_invalid_depth(spark):
    df = make_training_df(spark, [[1.0], [2.0]], [1, 1])
    assert ExactTree(min_leaf_rows=1).grow(df).nodes == (Node(1, 2, 2),)
    assert (
        collect_rows(ExactTree().grow(df.limit(0)).describe(["a"], df, "others")) == []
    )
    with pytest.raises(ValueError, match="max_depth"):
        ExactTree(max_depth=40)


def test_partitioned_split_search_on_large_nodes_materializes_rows_once(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [rng.integers(0, 6, 300), rng.normal(size=300).round(6), np.ones(300)]
    )
    y = (x[:, 0] / 2 + x[:, 1] + rng.normal(0, 0.5, 300) > 1.5).astype(int)
    original_materialize = growing.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        growing,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(growing, "PART_ROWS", 50)
    df = make_training_df(spark, x, y).coalesce(3)
    result_df = (
        ExactTree(max_depth=4, min_leaf_rows=5).grow(df).describe("012", df, "others")
    )
    expected = reference_exact_tree(x, y, x, 4, 5)
    assert_same_rows(
        result_df.withColumn("feature", result_df.feature.cast("int")), expected
    )
    assert len(materialized_dfs) == 1

"""Test distributed ranking and the fold assignments and ROC metrics built on it."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.brute_force import pairwise_auc
from tests.support import assert_same_rows, data_folder, collect_rows, session_settings
from usagerank.operators.folds import shuffled_folds, stratified_folds
from usagerank.operators.metrics import roc_auc, roc_curve
from usagerank.operators.ordering import running_totals
from usagerank.operators.reshape import create_small_dataframe
from usagerank.queries import validation


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing so that groups in small inputs span several range partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


def test_running_totals_match_window_function(spark):
    df = spark.range(2000).selectExpr(
        "IF(id % 3 = 0, id % 7, 3) AS g", "id", "id % 5 - 1 AS w"
    )
    window = Window.partitionBy("g")
    running_total = F.sum("w").over(window.orderBy(desc("id")))
    expected_df = df.select("*", running_total, F.sum("w").over(window))
    assert_same_rows(
        running_totals(df, ["g"], [desc("id")], ["w"]), collect_rows(expected_df)
    )


@pytest.mark.parametrize("folds", [2, 5])
def test_stratified_folds_match_ntile(spark, folds):
    class_sizes = (1, 3, 5, 12, 504)
    rows = [
        (f"u{index * 13 % 1009}-{size}", size)
        for size in class_sizes
        for index in range(size)
    ]
    users_df = create_small_dataframe(spark, rows, "uid string, label int")
    ntile = F.ntile(folds).over(Window.partitionBy("label").orderBy("uid")) - 1
    assert_same_rows(
        stratified_folds(users_df, folds), collect_rows(users_df.select("*", ntile))
    )


def test_shuffled_folds_are_balanced_and_independent_of_uid_order(spark):
    ordered = sorted(
        collect_rows(validation.stratified_folds(spark, data_folder("sf0.01")))
    )
    shuffled = sorted(
        collect_rows(validation.assign_shuffled_folds(spark, data_folder("sf0.01")))
    )
    assert Counter(row[1:] for row in shuffled) == Counter(row[1:] for row in ordered)
    assert 0.15 < len(set(ordered) & set(shuffled)) / len(ordered) < 0.25
    sorted_by_label = sorted(shuffled, key=lambda row: row[1])
    assert (
        0.15
        < sum(a[2] == b[2] for a, b in pairwise(sorted_by_label)) / len(ordered)
        < 0.25
    )


def test_shuffled_folds_depend_on_seed_not_partitioning(spark):
    users_df = spark.range(300).selectExpr("string(id) AS uid", "int(id % 2) AS label")
    folds = set(collect_rows(shuffled_folds(users_df, seed=1)))
    assert folds == set(collect_rows(shuffled_folds(users_df.repartition(3), seed=1)))
    assert folds != set(collect_rows(shuffled_folds(users_df, seed=2)))


def test_auc_matches_pairwise_reference(spark):
    rng = random.Random(0)
    groups = {
        "worked": [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)],
        "constant": [(0, 0.0), (1, -0.0), (1, 0.0)],
        "one class": [(1, 0.1), (1, 0.2)],
        "tied": [(rng.randrange(2), float(rng.randrange(9))) for _ in range(400)],
        "distinct": [(rng.randrange(2), rng.random()) for _ in range(900)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    auc_df = roc_auc(
        create_small_dataframe(spark, rows, "name string, label int, score double"),
        ["name"],
    )
    expected = {
        name: pairwise_auc(*zip(*group_rows)) for name, group_rows in groups.items()
    }
    assert (expected["worked"], expected["constant"], expected["one class"]) == (
        0.875,
        0.5,
        None,
    )
    assert_same_rows(auc_df.select("name", "auc"), expected.items())


def test_roc_curve_groups_ties_and_returns_null_rate_for_empty_class(spark):
    df = create_small_dataframe(
        spark, [(1, 0.4), (1, 0.4), (1, 0.8), (1, 0.1)], "label int, score double"
    )
    expected = [
        (0.8, 1, 0, 0.25, None),
        (0.4, 3, 0, 0.75, None),
        (0.1, 4, 0, 1.0, None),
    ]
    assert_same_rows(roc_curve(df), expected)

"""Compare the tree learners with brute-force references on small synthetic datasets."""

import pickle
from collections import Counter
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, transform, xxhash64

from tests.brute_force import (
    reference_boosting_probabilities,
    log_loss,
    pairwise_auc,
    reference_tree_predictions,
)
from tests.support import (
    failing_once,
    simulate_executor_loss,
    collect_rows,
    session_settings,
)
from usagerank.learning import boosting, ensembles, forest, passes, shards, trees
from usagerank.learning.base import NO_FOLD, fit_all
from usagerank.learning.binning import Binning
from usagerank.learning.boosting import Boosting
from usagerank.learning.forest import RandomForest
from usagerank.learning.rates import RateModel
from usagerank.learning.spark_ml import SparkMlLearner
from usagerank.learning.storage import load_fitted, save_fitted
from usagerank.operators.reshape import create_small_dataframe
from usagerank.runtime import materialize
from usagerank.sources import files

SECOND_ORDER = Boosting(
    trees=4, learning_rate=0.3, max_depth=4, min_leaf_hessian=3, max_bins=None
)
FIRST_ORDER = Boosting(
    trees=4,
    second_order=False,
    l2=0,
    min_leaf_rows=20,
    min_split_rows=120,
    max_bins=None,
)
SAMPLED = Boosting(
    trees=3, max_depth=3, rows_per_tree=0.7, features_per_split=2, max_bins=64
)


class Sample(NamedTuple):
    rows: DataFrame
    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray


@pytest.fixture(scope="module")
def sample(spark) -> Sample:
    """Generate 600 users. Feature 0 dominates, 1 and 2 interact, 3 is noise and 4 is constant."""
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [*(rng.integers(0, high, 600) for high in (12, 6, 4, 9)), np.ones(600)]
    )
    log_odds = 0.5 * x[:, 0] - 4 + 1.5 * ((x[:, 1] > 2) ^ (x[:, 2] > 1))
    y = (rng.random(600) < 1 / (1 + np.exp(-log_odds))).astype(int)
    fold = np.arange(600) % 3
    records = [(f"u{i:03}", y[i], fold[i], list(x[i]), x[i, 0]) for i in range(600)]
    schema = "uid string, label int, fold int, features array<double>, first double"
    return Sample(
        materialize(create_small_dataframe(spark, records, schema).coalesce(2)),
        x,
        y,
        fold,
    )


@pytest.fixture(params=["cell shards", "user shards", "splits on executors"])
def either_plan(request, monkeypatch):
    if request.param == "splits on executors":
        monkeypatch.setattr(passes, "MAX_COLLECTED_BYTES", 0)
        monkeypatch.setattr(boosting, "MAX_BRANCH_ROWS", 0)
        monkeypatch.setattr(boosting, "CELLS_PER_PART", 150)
    if request.param == "user shards":
        open_user_passes = partial(passes.open_passes, samples_users=True)
        monkeypatch.setattr(
            boosting, "open_passes", lambda *args: open_user_passes(*args[:3])
        )
    if request.param != "cell shards":
        monkeypatch.setattr(passes, "PASSES_PER_UPDATE", 3)
        monkeypatch.setattr(passes, "UPDATES_PER_CHECKPOINT", 2)


def collect_probabilities(scored_df: DataFrame) -> np.ndarray:
    return np.array(
        [prob for _, prob in sorted(collect_rows(scored_df.select("uid", "prob")))]
    )


@pytest.mark.parametrize(
    "settings", [SECOND_ORDER, FIRST_ORDER], ids=["second", "first"]
)
def test_boosting_matches_brute_force(sample, either_plan, settings):
    actual = collect_probabilities(
        settings.fit(sample.rows, [0, 2]).score_each(sample.rows, "prob")
    )
    for fold_probs, held_out in zip(actual.T, [0, 2]):
        expected = reference_boosting_probabilities(
            sample.x, sample.y, sample.fold != held_out, settings
        )
        assert fold_probs == pytest.approx(expected[-1], rel=1e-9)


def test_single_feature_boosting_matches_brute_force(sample, either_plan):
    settings = replace(SECOND_ORDER, columns=(3,))
    expected = reference_boosting_probabilities(
        sample.x[:, 3:4], sample.y, sample.fold >= 0, settings
    )[-1]
    actual = collect_probabilities(settings.fit(sample.rows).score(sample.rows))
    assert actual == pytest.approx(expected, rel=1e-9)


def test_multiple_passes_per_tree_level_match_brute_force(sample, monkeypatch):
    monkeypatch.setattr(trees, "MAX_HISTOGRAM_CELLS", 1)
    expected = reference_boosting_probabilities(
        sample.x, sample.y, sample.fold >= 0, SECOND_ORDER
    )[-1]
    actual = collect_probabilities(SECOND_ORDER.fit(sample.rows).score(sample.rows))
    assert actual == pytest.approx(expected, rel=1e-9)


def test_boosting_stops_early_when_holdout_loss_plateaus(sample, either_plan):
    settings = replace(SECOND_ORDER, trees=30, max_depth=2, min_improvement=0.01)
    model, losses = settings.fit_with_losses(sample.rows, held_out=1)
    is_train = sample.fold != 1
    history = reference_boosting_probabilities(sample.x, sample.y, is_train, settings)
    expected = [
        [log_loss(sample.y[m], p[m]) for m in (is_train, ~is_train)] for p in history
    ]
    improvements = -np.diff(
        [np.log(2), *(holdout_loss for _, holdout_loss in expected)]
    )
    num_trees = 1 + np.argmax(improvements < 0.01)
    assert 1 < num_trees == len(model.models[0].groups) < 30
    assert np.array(losses) == pytest.approx(np.array(expected[:num_trees]), rel=1e-9)


def test_floating_point_noise_does_not_change_scores(sample):
    model = SAMPLED.fit(sample.rows)
    noisy_df = sample.rows.withColumn(
        "features", transform("features", lambda x: x * (1 + 1e-15))
    )
    assert (
        collect_probabilities(model.score(noisy_df))
        == collect_probabilities(model.score(sample.rows))
    ).all()


def test_predicts_positive_rate_when_too_few_rows_to_split(sample):
    model = replace(FIRST_ORDER, min_split_rows=601).fit(sample.rows)
    assert collect_probabilities(model.score(sample.rows)) == pytest.approx(
        sample.y.mean()
    )


def test_rows_are_subsampled_independently_per_tree(sample):
    positives_df = sample.rows.withColumn("label", lit(1))
    settings = Boosting(trees=6, learning_rate=1, l2=1e9, rows_per_tree=0.8)
    sample_sizes = [
        tree.value[0] * 2e9 for tree in settings.fit(positives_df).models[0].groups
    ]
    assert np.mean(sample_sizes) == pytest.approx(0.8 * 600, rel=0.03)
    assert np.std(sample_sizes) > 2


def test_feature_sampling_and_feature_subsets_restrict_splits(sample):
    sampled, subset = fit_all(
        [
            replace(SECOND_ORDER, trees=8, features_per_tree=0.3),
            replace(SAMPLED, columns=(1, 3)),
        ],
        sample.rows,
        [0],
    )
    features = [
        set(t.feature[t.left != np.arange(len(t.left))])
        for t in sampled.models[0].groups
    ]
    assert max(map(len, features)) == 1 < len(set.union(*features))
    assert list(np.flatnonzero(subset.importance())) == [1, 3]


@pytest.mark.parametrize("small_jobs", [False, True])
def test_forest_matches_brute_force_on_bootstrap_samples(
    sample, monkeypatch, small_jobs
):
    if small_jobs:
        monkeypatch.setattr(forest, "PAIRS_PER_GROUP", 1)
        monkeypatch.setattr(forest, "NODES_PER_TASK", 4)
        monkeypatch.setattr(forest, "MAX_TREE_SHARES", 2)
    df = sample.rows.withColumn("features", array("first"))
    settings = RandomForest(
        trees=7, max_depth=3, min_leaf_rows=30, seed=5, max_bins=None
    )
    keys = np.array(
        [key for _, key in sorted(collect_rows(df.select("uid", xxhash64("uid"))))]
    )
    shard = shards.Shard(None, None, None, keys.view(np.uint64))
    counts = forest.bootstrap_counts(
        shard, shards.generate_salts(settings.seed, settings.trees)
    )
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.08)

    def predict_tree(weights):
        def pos_rate(node):
            return (
                np.average(sample.y[node], weights=weights[node]) if node.any() else 0.0
            )

        return reference_tree_predictions(
            sample.x[:, :1],
            (weights > 0) & (sample.fold != 1),
            settings.max_depth,
            strength=lambda node: -weights[node].sum()
            * 2
            * pos_rate(node)
            * (1 - pos_rate(node)),
            allowed=lambda *masks: min(mask.sum() for mask in masks)
            >= settings.min_leaf_rows,
            leaf=pos_rate,
        )

    actual = collect_probabilities(settings.fit(df, [1]).score(df))
    assert actual == pytest.approx(
        np.mean([predict_tree(weights) for weights in counts], axis=0)
    )


def test_forest_generalises_and_identifies_most_important_feature(sample):
    model = RandomForest(trees=60, max_depth=5, min_leaf_rows=5).fit(
        sample.rows, [0, 1, 2]
    )
    oof_probs = collect_probabilities(model.score_out_of_fold(sample.rows))
    assert pairwise_auc(sample.y, oof_probs) > 0.8
    assert oof_probs.mean() == pytest.approx(sample.y.mean(), abs=0.03)
    assert np.argmax(model.importance()) == 0 and model.importance()[4] == 0


@pytest.mark.parametrize(
    "learner", [SAMPLED, RandomForest(trees=5, max_depth=3)], ids=type
)
def test_models_are_independent_of_partitioning(spark, sample, monkeypatch, learner):
    expected = collect_probabilities(learner.fit(sample.rows).score(sample.rows))
    monkeypatch.setattr(passes, "MAX_PARTITION_ROWS", 70)
    monkeypatch.setattr(passes, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(boosting, "MAX_BRANCH_ROWS", 0)
    monkeypatch.setattr(forest, "PARTITION_ROWS", 130)
    monkeypatch.setattr(shards, "SHARD_ROWS", 40)
    monkeypatch.setattr(trees, "PIECE_ROWS", 16)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        actual = collect_probabilities(
            learner.fit(sample.rows.repartition(3)).score(sample.rows)
        )
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.fixture(scope="module")
def continuous_rows(spark) -> DataFrame:
    """Generate 18,000 users with nine continuous features whose values are nearly all distinct."""
    return materialize(
        spark.range(0, 18_000, 1, 2).selectExpr(
            "string(id) AS uid",
            "int(id % 5) AS fold",
            "transform(sequence(1, 9), i -> exp(hash(id, i) / 1e9)) AS features",
            "int(features[0] * features[1] > exp(hash(id) / 1e9)) AS label",
        )
    )


@pytest.mark.parametrize(
    "learner", [SAMPLED, RandomForest(trees=40, max_depth=3)], ids=type
)
def test_model_depends_only_on_training_rows_and_seed(
    continuous_rows, monkeypatch, learner
):
    def score_first_model(df, held_out):
        return collect_probabilities(
            learner.fit(df, held_out).score_each(continuous_rows, "prob")
        )[:, 0]

    expected = score_first_model(continuous_rows, [0, 1])
    shifted_features = expr("IF(fold = 0, transform(features, x -> x + 3), features)")
    shifted_df = continuous_rows.withColumn("features", shifted_features).repartition(7)
    assert score_first_model(shifted_df, [0, 1]) == pytest.approx(expected, rel=1e-12)
    monkeypatch.setattr(trees, "MAX_HISTOGRAM_CELLS", 3000)
    train_df = continuous_rows.where("fold <> 0")
    assert score_first_model(train_df, [NO_FOLD]) == pytest.approx(expected, rel=1e-12)


def test_boosting_collect_size_does_not_grow_with_partition_count(sample, monkeypatch):
    monkeypatch.setattr(passes, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(boosting, "MAX_BRANCH_ROWS", 0)
    original_collect = RDD.collect
    collected_bytes = []

    def spy_collect(rdd):
        result = original_collect(rdd)
        collected_bytes[-1] += sum(len(pickle.dumps(entry)) for entry in result)
        return result

    monkeypatch.setattr(RDD, "collect", spy_collect)
    for partition_rows in (300, 40):
        monkeypatch.setattr(passes, "MAX_PARTITION_ROWS", partition_rows)
        collected_bytes.append(0)
        replace(SAMPLED, trees=1).fit(sample.rows)
    assert 0 < collected_bytes[0] == pytest.approx(collected_bytes[1], rel=0.05)


def test_cell_shards_count_each_user_once_per_binning(sample):
    # The second model's bin indices do not fit in one byte.
    binnings = [
        Binning([[5], [2], [], [], []]),
        Binning([np.arange(400) / 30, [], [1], [], []]),
    ]
    cells = shards.count_cells(sample.rows, binnings)
    cell_shards = shards.pack_cells(cells, binnings, 3).collect()
    actual = Counter()
    for bins, label, fold, user_counts in cell_shards:
        actual.update(
            dict(zip(map(tuple, np.column_stack([*bins, label, fold])), user_counts))
        )
    expected_bins = [binning.bins_of(sample.x) for binning in binnings]
    assert actual == Counter(
        map(tuple, np.column_stack([*expected_bins, sample.y, sample.fold]))
    )
    assert (
        len(cell_shards) == 3
        and sum(len(s.users) for s in cell_shards) == len(actual) < 300
    )


def test_unsampled_boosting_routes_aggregates_and_splits_only_on_executors(
    sample, monkeypatch
):
    settings = replace(SECOND_ORDER, trees=2)
    is_train = sample.fold != 1
    with monkeypatch.context() as patch:
        # Workers import the library separately, so this removes the methods only on the driver.
        patch.delattr(trees.Trees, "descend")
        patch.delattr(trees.Frontier, "histogram")
        patch.delattr(trees.Frontier, "best_splits")
        _, losses = settings.fit_with_losses(sample.rows, held_out=1)
    history = reference_boosting_probabilities(sample.x, sample.y, is_train, settings)
    expected = [
        [log_loss(sample.y[m], p[m]) for m in (is_train, ~is_train)] for p in history
    ]
    assert np.array(losses) == pytest.approx(np.array(expected), rel=1e-9)


@pytest.mark.parametrize(
    "learner", [SAMPLED, RandomForest(trees=3, max_depth=3)], ids=type
)
def test_scoring_trees_in_chunks_preserves_scores(sample, monkeypatch, learner):
    monkeypatch.setattr(forest, "PAIRS_PER_GROUP", 1)
    fitted = learner.fit(sample.rows, [0, 1, 2])
    scorers = fitted.score_each, fitted.score_out_of_fold
    expected = [collect_probabilities(score(sample.rows, "prob")) for score in scorers]
    max_bytes = 2 * max(
        group.nbytes for model in fitted.models for group in model.groups
    )
    monkeypatch.setattr(ensembles, "MAX_SHARE_BYTES", max_bytes)
    sizes = [
        sum(g.nbytes for model in chunk for g in model.groups)
        for chunk in fitted.shares()
    ]
    assert len(sizes) > 3 and max(sizes) <= max_bytes
    for score, expected_probs in zip(scorers, expected):
        assert (
            collect_probabilities(score(sample.rows, "prob")) == expected_probs
        ).all()


@pytest.mark.parametrize(
    ("learner", "owner", "step"),
    [
        (SAMPLED, passes.ShardPasses, "total"),
        (SECOND_ORDER, passes.ShardPasses, "total"),
        (RandomForest(trees=5, max_depth=3), forest, "_grow_one_level"),
    ],
    ids=["boosting", "boosting on cells", "forest"],
)
def test_fit_recovers_from_executor_loss(
    spark, sample, monkeypatch, learner, owner, step
):
    expected = collect_probabilities(learner.fit(sample.rows).score(sample.rows))
    original_step = getattr(owner, step)

    def run_step_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_step(*args)

    monkeypatch.setattr(owner, step, run_step_after_executor_loss)
    monkeypatch.setattr(passes, "PASSES_PER_UPDATE", 3)
    monkeypatch.setattr(passes, "UPDATES_PER_CHECKPOINT", 2)
    actual = collect_probabilities(learner.fit(sample.rows).score(sample.rows))
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.fixture(params=["boosting", "forest", "rates", "spark_ml"])
def any_learner(request, spark):
    return {
        "boosting": SAMPLED,
        "forest": RandomForest(trees=5, max_depth=3),
        "rates": RateModel("first", bucket_width=2),
        "spark_ml": SparkMlLearner(LogisticRegression(maxIter=3)),
    }[request.param]


def test_equal_estimators_have_same_repr(spark):
    first, second, other = (
        SparkMlLearner(LogisticRegression(maxIter=n)) for n in (3, 3, 4)
    )
    assert repr(first) == repr(second) != repr(other)


def test_out_of_fold_scores_have_no_label_leakage(sample, any_learner):
    flipped_df = sample.rows.withColumn("label", expr("IF(fold = 0, 1 - label, label)"))
    before, after = (
        collect_probabilities(any_learner.fit(df, [0, 1, 2]).score_out_of_fold(df))
        for df in (sample.rows, flipped_df)
    )
    is_flipped = sample.fold == 0
    assert after[is_flipped] == pytest.approx(before[is_flipped], rel=1e-12)
    assert np.mean(after[~is_flipped] != before[~is_flipped]) > 0.5


def test_save_load_round_trip_preserves_scores(spark, sample, any_learner, tmp_path):
    fitted = any_learner.fit(sample.rows, [2, 0, 1])
    save_fitted(spark, fitted, str(tmp_path))
    loaded = load_fitted(spark, str(tmp_path))
    fold_probs = collect_probabilities(fitted.score_each(sample.rows, "prob"))
    assert (
        collect_probabilities(loaded.score_each(sample.rows, "prob")) == fold_probs
    ).all()
    assert collect_probabilities(loaded.score(sample.rows)) == pytest.approx(
        fold_probs.mean(axis=1)
    )
    oof_probs = fold_probs[np.arange(600), (sample.fold + 1) % 3]
    assert (
        collect_probabilities(loaded.score_out_of_fold(sample.rows)) == oof_probs
    ).all()


def test_contributions_have_zero_mean_and_are_zero_for_unused_features(sample):
    explanations = SECOND_ORDER.fit(sample.rows).explain(sample.rows).toArrow()
    contributions = np.array(explanations["contributions"].to_pylist())
    assert contributions.mean(axis=0) == pytest.approx(np.zeros(5), abs=1e-12)
    assert np.argmax(contributions.std(axis=0)) == 0 and not contributions[:, 4].any()


@pytest.mark.parametrize(
    "learner", [SAMPLED, RandomForest(trees=4, max_depth=3)], ids=type
)
def test_feature_contributions_match_manual_tree_traversal(sample, learner):
    fitted = learner.fit(sample.rows, [0, 2])
    expected = np.zeros(sample.x.shape)
    for model in fitted.models:
        roots = [(group, root) for group in model.groups for root in range(group.size)]
        tree_weight = 1 / 2 / (len(roots) if isinstance(learner, RandomForest) else 1)
        for values, contributions in zip(sample.x, expected):
            for group, node in roots:
                while group.left[node] != node:
                    feature = group.feature[node]
                    threshold = model.binning.cuts[feature][group.last_bin[node]]
                    child = int(group.left[node]) + int(values[feature] > threshold)
                    delta = float(group.value[child]) - float(group.value[node])
                    contributions[feature] += tree_weight * delta
                    node = child
    explanations = sorted(
        collect_rows(fitted.explain(sample.rows).select("uid", "contributions"))
    )
    assert np.array([row[1] for row in explanations]) == pytest.approx(
        expected, abs=1e-12
    )


def test_splits_learn_default_direction_for_missing_values(spark, sample, tmp_path):
    rng, x = np.random.default_rng(1), sample.x.copy()
    # Feature 0 is missing mostly for positives, feature 1 mostly for negatives, and 4 always.
    missing_rates = [0.05 + 0.3 * sample.y, 0.4 - 0.35 * sample.y, 0.1, 0, 1]
    is_missing = rng.random(x.shape) < np.column_stack(
        np.broadcast_arrays(*missing_rates)
    )
    x_missing = x.astype(object)
    x_missing[is_missing] = rng.choice([-999.0, np.nan, None], is_missing.sum())
    records = [
        (f"u{i:03}", sample.y[i], sample.fold[i], list(x_missing[i]))
        for i in range(600)
    ]
    df = create_small_dataframe(
        spark, records, "uid string, label int, fold int, features array<double>"
    )

    settings = replace(SECOND_ORDER, trees=3, missing=-999)
    save_fitted(spark, settings.fit(df, [1]), str(tmp_path))
    model = load_fitted(spark, str(tmp_path))
    x_low, x_high = (
        np.where(is_missing, fill_value, x) for fill_value in (-np.inf, np.inf)
    )
    expected, *fixed_direction_probs = (
        reference_boosting_probabilities(
            x_filled, sample.y, sample.fold != 1, settings
        )[-1]
        for x_filled in (np.hstack([x_low, x_high]), x_low, x_high)
    )
    assert collect_probabilities(model.score(df)) == pytest.approx(expected, rel=1e-9)
    assert not any(np.allclose(expected, probs) for probs in fixed_direction_probs)

    explanations = sorted(
        collect_rows(model.explain(df).select("uid", "score", "contributions"))
    )
    assert trees.sigmoid(np.array([row[1] for row in explanations])) == pytest.approx(
        expected
    )
    assert (
        len(explanations[0][2]) == len(model.importance()) == 5
        and model.importance()[4] == 0
    )


@pytest.fixture
def planted(monkeypatch) -> list[int]:
    """Record the index of each tree that boosting starts to build."""
    original_plant = boosting._BoostingRun._plant
    tree_indices = []

    def spy_plant(run, index, salt):
        tree_indices.append(index)
        return original_plant(run, index, salt)

    monkeypatch.setattr(boosting._BoostingRun, "_plant", spy_plant)
    return tree_indices


@pytest.mark.parametrize("learner", [SAMPLED, FIRST_ORDER], ids=["sampled", "cells"])
def test_resumed_fit_matches_uninterrupted_fit(sample, tmp_path, planted, learner):
    baseline, baseline_losses = replace(learner, trees=4).fit_with_losses(
        sample.rows, 1
    )
    resumable = replace(learner, snapshot_folder=str(tmp_path), trees_per_snapshot=2)
    with failing_once(files, "commit", afterwards=True), pytest.raises(OSError):
        replace(resumable, trees=3).fit_with_losses(sample.rows, 1)

    planted.clear()
    resumed, losses = replace(resumable, trees=4).fit_with_losses(
        sample.rows.repartition(3), 1
    )
    assert planted == [2, 3]
    assert np.array(losses) == pytest.approx(np.array(baseline_losses), rel=1e-12)
    assert resumed.importance() == pytest.approx(baseline.importance(), rel=1e-12)
    expected = collect_probabilities(baseline.score(sample.rows))
    assert collect_probabilities(resumed.score(sample.rows)) == pytest.approx(
        expected, rel=1e-12
    )


def test_resumes_only_from_committed_snapshots_of_same_fit(sample, tmp_path, planted):
    learner = replace(
        SAMPLED, trees=1, snapshot_folder=str(tmp_path), trees_per_snapshot=1
    )
    with failing_once(files, "commit"), pytest.raises(OSError):
        learner.fit(sample.rows)
    learner.fit(sample.rows)
    learner.fit(sample.rows.where("uid <> 'u007'"))
    replace(learner, seed=1).fit(sample.rows)
    assert planted == [0, 0, 0, 0]
    fitted = learner.fit(sample.rows, [NO_FOLD, 0])
    assert len(planted) == 5 and [len(model.groups) for model in fitted.models] == [
        1,
        1,
    ]

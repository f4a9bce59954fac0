"""Evaluate the preset models with their full settings on held-out users."""

from functools import cache

import pytest

from tests.brute_force import pairwise_auc
from tests.support import run_sql
from usagerank.queries import logs_sql, models, streams, validation_sql

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def run(spark, larger_dir):
    return cache(lambda query: query(spark, larger_dir).toArrow().to_pandas())


@pytest.fixture(scope="module")
def folds(larger_dir):
    table = run_sql(validation_sql.STRATIFIED_FOLDS, larger_dir)
    return table.to_pandas().set_index("uid").sort_index()


@pytest.fixture(scope="module")
def scoring_users(larger_dir):
    return sorted(run_sql(logs_sql.SCORING_USERS, larger_dir)["uid"].to_pylist())


@pytest.mark.parametrize("query", [models.random_forest, models.gradient_boosting])
def test_base_model_holdout_performance(run, folds, query):
    scores = run(query).set_index("uid").sort_index()
    assert scores.label.equals(folds.label) and scores.held_out.equals(folds.fold == 0)
    holdout = scores[scores.held_out]
    train = scores[~scores.held_out]
    assert 0.7 < pairwise_auc(holdout.label, holdout.prob) < 0.95
    assert train.prob.mean() == pytest.approx(train.label.mean(), abs=0.02)


def test_out_of_fold_probabilities(run, folds):
    scores = run(models.oof_predictions).set_index("uid").sort_index()
    assert scores[["label", "fold"]].equals(folds)
    for column in ("p_forest", "p_boost"):
        assert 0.75 < pairwise_auc(scores.label, scores[column]) < 0.93
        assert scores[column].mean() == pytest.approx(scores.label.mean(), abs=0.02)


def test_ranking_uses_mean_fold_model_scores(run, scoring_users):
    ranking = run(models.matrices_to_ranking).sort_values(
        ["prob", "uid"], ascending=[False, True]
    )
    assert sorted(ranking.uid) == scoring_users
    assert list(ranking.position) == list(range(1, len(ranking) + 1))
    assert (
        ranking.prob.between(0.47, 0.53).all()
        and (ranking.label == (ranking.prob > 0.5)).all()
    )
    assert ranking.cv_auc.nunique() == 1 and ranking.cv_auc.min() > 0.75

    for model, scores in run(models.fold_mean_scores).set_index("uid").groupby("model"):
        fold_probs = scores[[f"p_{fold}" for fold in range(5)]]
        assert not fold_probs.T.duplicated().any()
        assert list(scores.p_mean) == pytest.approx(list(fold_probs.mean(axis=1)))
        assert list(scores.p_mean[ranking.uid]) == pytest.approx(
            list(ranking[f"p_{model}"])
        )


def test_staged_pipeline_ranking_matches_direct_ranking(run):
    staged, direct = (
        run(query).set_index("position").sort_index()[["uid", "prob", "label"]]
        for query in (models.logs_to_ranking, models.matrices_to_ranking)
    )
    assert staged.equals(direct)


def test_batch_and_streaming_scores_match_for_saved_stack(run, scoring_users):
    batch, stream, pooled = (
        run(query).set_index("uid").sort_index().prob
        for query in (
            models.score_with_saved_stack,
            streams.stream_scoring,
            models.logs_to_ranking,
        )
    )
    assert list(batch.index) == scoring_users
    assert stream.equals(batch)
    assert batch.corr(pooled) > 0.9


def test_stack_holdout_performance(run, folds):
    scores = run(models.stack_holdout_evaluation)
    assert sorted(scores.uid) == list(folds.index[folds.fold == 0])
    assert list(scores.auc.unique()) == [
        pytest.approx(pairwise_auc(scores.label, scores.prob))
    ]
    assert 0.7 < scores.auc[0] < 0.95


def test_mean_calibrated_score_matches_positive_rate(run, scoring_users):
    scores = run(models.calibrated_scores)
    holdout, scored = (
        scores[scores.side == s].set_index("uid") for s in ("holdout", "score")
    )
    evaluation = run(models.stack_holdout_evaluation).set_index("uid").sort_index()
    assert holdout.prob.sort_index().equals(evaluation.prob)
    assert (
        sorted(scored.index) == scoring_users and scored.prob.between(0.47, 0.53).all()
    )
    assert scored.calibrated.mean() == pytest.approx(holdout.label.mean(), abs=0.06)


def test_backtest_auc_improves_and_final_week_matches_full_history(run):
    weekly = run(models.detection_backtest)
    aucs = weekly.groupby("week_index").auc.first()
    last = weekly[weekly.week_index == aucs.index[-1]].set_index("uid").sort_index()
    assert last.prob.equals(
        run(models.stack_holdout_evaluation).set_index("uid").sort_index().prob
    )
    assert aucs.iloc[0] < aucs.iloc[-1] < 0.95


def assert_best_point_is_marked(df, param_cols):
    assert list(df.mean_auc) == pytest.approx(
        list(df.groupby(param_cols).auc.transform("mean"))
    )
    assert sorted(df.fold[df.is_best]) == [0, 1, 2, 3, 4]
    assert 0.75 < df.mean_auc[df.is_best].min() == df.mean_auc.max() < 0.93


def test_final_model_grid_search_selects_best_params(run):
    scores = run(models.grid_search_cv)
    assert len(scores) == 20
    assert_best_point_is_marked(scores, ["max_depth", "trees"])


def test_base_model_tuning_selects_best_depth(run, folds):
    scores = run(models.tune_base_models)
    assert len(scores) == 20 and list(scores.users) == list(
        folds.fold.value_counts()[scores.fold]
    )
    for _, model_scores in scores.groupby("model"):
        assert_best_point_is_marked(model_scores, "max_depth")


def test_combined_logs_outperform_each_single_log(run, folds):
    aucs = {}
    for feature_set, scores in run(models.log_ablation).groupby("feature_set"):
        assert sorted(scores.uid) == list(folds.index)
        aucs[feature_set] = pairwise_auc(scores.label, scores.prob)
        assert list(scores.auc.unique()) == [pytest.approx(aucs[feature_set])]
    assert all(0.6 < aucs[channel] < aucs["all"] for channel in ("voice", "sms", "wa"))


def test_forest_and_boosting_feature_importances_are_correlated(run):
    importance = run(models.feature_importance)
    for _, ranked in importance.sort_values("rank").groupby("model"):
        assert ranked.importance.is_monotonic_decreasing
        assert ranked.importance.sum() == pytest.approx(1)
    importance_by_model = importance.pivot(
        index="feature", columns="model", values="importance"
    )
    assert importance_by_model.forest.corr(importance_by_model.boost) > 0.6

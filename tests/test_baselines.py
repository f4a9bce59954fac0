"""Test the boosting queries on outgoing counts against brute-force references."""

from dataclasses import replace

import numpy as np

from tests.brute_force import reference_boosting_probabilities, log_loss, pairwise_auc
from tests.support import assert_same_rows, collect_rows, run_sql
from usagerank.queries import baselines, baselines_sql
from usagerank.queries.shared_sql import FOLDS, LOGS


def outgoing_counts(folder):
    sql = f"""WITH {LOGS}, {FOLDS}
    SELECT uid, label, fold, count(*) FILTER (channel = 'voice' AND in_out = 0) AS voice,
           count(*) FILTER (channel = 'sms' AND in_out = 0) AS sms
    FROM folds LEFT JOIN contacts USING (uid) GROUP BY ALL"""
    users = run_sql(sql, folder).to_pandas()
    return users, users[["voice", "sms"]].to_numpy(), users.label.to_numpy()


def test_second_order_boosting(spark, larger_dir):
    users, x, y = outgoing_counts(larger_dir)
    expected = reference_boosting_probabilities(x, y, y >= 0, baselines.EXACT_BOOSTING)[
        -1
    ]
    result_df = baselines.second_order_boosting(spark, larger_dir)
    assert_same_rows(result_df, zip(users.uid, y.tolist(), expected))


def test_early_stopping(spark, larger_dir):
    users, x, y = outgoing_counts(larger_dir)
    actual = collect_rows(baselines.boosting_early_stop(spark, larger_dir))
    is_train = users.fold.to_numpy() != 0
    settings = replace(baselines.EXACT_BOOSTING, trees=len(actual))
    expected = [
        (
            index,
            log_loss(y[is_train], p[is_train]),
            log_loss(y[~is_train], p[~is_train]),
        )
        for index, p in enumerate(
            reference_boosting_probabilities(x, y, is_train, settings), start=1
        )
    ]
    assert_same_rows(actual, expected)
    loss_reductions = -np.diff(
        [np.log(2), *(holdout_loss for _, _, holdout_loss in expected)]
    )
    assert loss_reductions[:-1].min() >= 0.0005 > loss_reductions[-1]


def test_early_stopping_returns_no_rows_for_empty_input(spark, empty_dir):
    assert baselines.boosting_early_stop(spark, empty_dir).isEmpty()


def test_meta_learner_stacks_baseline_predictions(spark, larger_dir):
    result_df = baselines.meta_learner(spark, larger_dir)
    inputs_sql = f"""SELECT 'train', uid, p_voice, p_sms FROM ({baselines_sql.OUT_OF_FOLD_RATES})
    UNION ALL SELECT 'score', * FROM ({baselines_sql.MEAN_RATES})"""
    assert_same_rows(
        result_df.drop("prob", "predicted"),
        collect_rows(run_sql(inputs_sql, larger_dir)),
    )

    users = result_df.toArrow().to_pandas()
    assert users.prob.between(0.47, 0.53).all()
    assert (users.predicted == (users.prob > 0.5)).all()
    assert (users.groupby(["p_voice", "p_sms"]).prob.nunique() == 1).all()
    train = users[users.side == "train"].merge(
        run_sql("FROM roster", larger_dir).to_pandas()
    )
    min_baseline_auc = min(
        pairwise_auc(train.label, train[name]) for name in ("p_voice", "p_sms")
    )
    assert pairwise_auc(train.label, train.prob) >= min_baseline_auc - 0.02

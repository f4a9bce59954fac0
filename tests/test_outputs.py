"""Test the files that queries write to an output directory and their optional arguments."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from tests.quick_stack import QUICK_STACK
from tests.support import assert_same_rows, read_csv_parts, collect_rows
from usagerank.errors import InvalidInput
from usagerank.learning.rates import RateModel
from usagerank.learning.selection import grid_search
from usagerank.learning.storage import load_fitted
from usagerank.operators.reshape import melt
from usagerank.queries import baselines, blocks, estimates, logs, matrices, models


def test_pivots_are_written_as_wide_tables(spark, worked_dir, tmp_path):
    blocks.count_pivot(spark, worked_dir, str(tmp_path))
    blocks.sum_pivot(spark, worked_dir, str(tmp_path))
    assert len(list(tmp_path.glob("*.parquet"))) == 6
    for name, expected in {
        "sms_in_out": [("u1", 0, 2), ("u3", 1, 0), ("u8", 0, 1)],
        "wa_type": [("u1", 5, 4), ("u3", 0, 0), ("u8", 0, 7)],
    }.items():
        pivot_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert pivot_df.columns == ["uid", f"{name}_0", f"{name}_1"]
        assert_same_rows(pivot_df, expected)


@pytest.mark.parametrize(
    "query", [blocks.voice_features, blocks.sms_features, blocks.wa_features]
)
def test_log_features_are_written_as_one_wide_table(spark, worked_dir, tmp_path, query):
    expected = collect_rows(query(spark, worked_dir, str(tmp_path)))
    with pytest.raises(FileExistsError):
        query(spark, worked_dir, str(tmp_path))
    assert_same_rows(melt(spark.read.parquet(str(tmp_path)), ["uid"]), expected)


def test_sparse_matrices_list_all_columns_and_overwrite_on_rerun(
    spark, worked_dir, tmp_path
):
    for _ in range(2):
        df = matrices.logs_to_sparse_matrices(spark, worked_dir, str(tmp_path))
    columns = sorted(collect_rows(spark.read.parquet(f"{tmp_path}/columns.parquet")))
    assert [position for position, _, _ in columns] == list(range(1, len(columns) + 1))
    assert set(collect_rows(df.select("position", "block", "category").dropna())) < set(
        columns
    )


def test_writes_partitioned_logs_and_scoring_roster(spark, worked_dir, tmp_path):
    logs_df = logs.union_logs(spark, worked_dir, f"{tmp_path}/pooled")
    day_dirs = {
        f"{row.channel}.parquet/load_day={row.load_day}" for row in logs_df.collect()
    }
    assert {
        "/".join(path.parts[-2:]) for path in tmp_path.glob("pooled/*/load_day=*")
    } == day_dirs
    logs.scoring_roster(spark, worked_dir, f"{tmp_path}/roster")
    assert read_csv_parts(tmp_path / "roster") == [[["uid"], ["u8"]]]


def test_fold_split_is_partitioned_by_fold_and_role(spark, mixed_dir, tmp_path):
    splits_df = matrices.fold_split(spark, mixed_dir, str(tmp_path))
    assert len(list(tmp_path.glob("fold=*/role=*"))) == 10
    expected = splits_df.where("fold = 3 AND role = 'holdout'").drop("fold", "role")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/fold=3/role=holdout"), collect_rows(expected)
    )


def test_feature_list_is_saved(spark, worked_dir, tmp_path):
    columns = sorted(
        collect_rows(matrices.matrix_columns(spark, worked_dir, str(tmp_path)))
    )
    saved = json.loads((tmp_path / "feature_list.json").read_text())
    assert saved["features"] == [feature for _, feature, _, _ in columns]


def test_daily_reach_summaries_are_written(spark, worked_dir, tmp_path):
    reach_df = estimates.approx_site_reach(spark, worked_dir, str(tmp_path))
    assert all(str(tmp_path) in path for path in reach_df.inputFiles())
    daily_df = spark.read.parquet(str(tmp_path))
    assert daily_df.columns == ["wa_name", "load_day", "row_count", "users"]
    totals = collect_rows(
        reach_df.where("period = 'all'").select("wa_name", "row_count")
    )
    assert_same_rows(daily_df.groupBy("wa_name").sum("row_count"), totals)


def test_early_stopping_saves_one_tree_per_reported_round(spark, mixed_dir, tmp_path):
    num_rounds = baselines.boosting_early_stop(spark, mixed_dir, str(tmp_path)).count()
    assert 0 < num_rounds == len(load_fitted(spark, str(tmp_path)).models[0].groups)


@pytest.mark.parametrize("query", [models.oof_predictions, models.fold_mean_scores])
def test_level1_matrices_are_written(spark, mixed_dir, tmp_path, quick_models, query):
    expected = collect_rows(query(spark, mixed_dir, str(tmp_path)))
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_unsorted_grid_search_breaks_ties_by_smallest_model(
    spark, mixed_dir, tmp_path, quick_models
):
    no_split_learner = replace(QUICK_STACK.final_grid[0], min_split_rows=10**6)
    grid = [
        replace(no_split_learner, max_depth=d, trees=t)
        for d, t in [(6, 1), (2, 4), (2, 3)]
    ]
    scores_df = models.grid_search_cv(spark, mixed_dir, grid, str(tmp_path))
    assert set(
        collect_rows(scores_df.where("is_best").select("max_depth", "trees"))
    ) == {(2, 3)}
    assert len(load_fitted(spark, str(tmp_path)).models[0].groups) == 3


def test_grid_search_rejects_single_class_fold(spark):
    df = spark.range(9).selectExpr(
        "id AS uid", "id % 5 AS fold", "int(id >= 5) AS label"
    )
    with pytest.raises(InvalidInput, match="fold 4 lacks a class"):
        grid_search(QUICK_STACK.final_grid, df)


def test_queries_accept_custom_depths_models_and_grids(spark, mixed_dir, quick_models):
    tuned_df = models.tune_base_models(spark, mixed_dir, {"boost": (2, 1)})
    assert set(collect_rows(tuned_df.select("model", "max_depth"))) == {
        ("boost", 1),
        ("boost", 2),
    }
    one_bucket = RateModel("sms", bucket_width=10**6)
    rates_df = baselines.rate_model_oof(spark, mixed_dir, {"p_all": one_bucket})
    assert rates_df.select("fold", "p_all").distinct().count() == 5
    assert (
        baselines.best_grid_point(spark, mixed_dir, [one_bucket]).first()["mean_auc"]
        == 0.5
    )


def test_explanations_sum_to_mean_fold_model_scores(
    spark, mixed_dir, tmp_path, quick_models
):
    models.explain_scores(spark, mixed_dir, str(tmp_path))
    df = spark.read.parquet(str(tmp_path))
    totals_df = df.groupBy("uid", "model", "score").agg(
        F.max("baseline") + F.sum("contribution")
    )
    log_odds = sum(log(col(f"p_{k}") / (1 - col(f"p_{k}"))) for k in range(5)) / 5
    score = when(col("model") == "boost", log_odds).otherwise(col("p_mean"))
    expected = models.fold_mean_scores(spark, mixed_dir).select("uid", "model", score)
    assert_same_rows(totals_df, [(*row, row[-1]) for row in collect_rows(expected)])


def test_cumulative_gains_match_holdout_ranking(spark, mixed_dir, quick_models):
    holdout = models.stack_holdout_evaluation(spark, mixed_dir).collect()
    ranked = sorted(holdout, key=lambda user: (-user.prob, user.uid.encode()))
    positives = sum(user.label for user in ranked)
    expected = []
    for decile in range(1, 11):
        top = ranked[: -(-decile * len(ranked) // 10)]
        hits = sum(user.label for user in top)
        metrics = (
            hits / len(top),
            hits / positives,
            hits / len(top) * len(ranked) / positives,
        )
        expected.append((decile, len(top), top[-1].prob, hits, *metrics))
    assert_same_rows(models.ranking_gains(spark, mixed_dir), expected)

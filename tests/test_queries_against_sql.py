"""Tests that every query with a SQL equivalent exactly matches the DuckDB result."""

import pytest

from tests.support import assert_matches_sql, session_settings, write_tables
from usagerank.operators import skew
from usagerank.queries import (
    baselines,
    baselines_sql,
    blocks,
    blocks_sql,
    logs,
    logs_sql,
    matrices,
    matrices_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    validation,
    validation_sql,
)

SQL_BY_QUERY = {
    text.read_roster: text_sql.ROSTER_LINES,
    text.read_voice: text_sql.CALL_LINES,
    text.read_sms: text_sql.MESSAGE_LINES,
    text.read_wa: text_sql.USAGE_LINES,
    text.roster_validation: text_sql.ROSTER_LABEL_STATUS,
    text.ingest_text_files: text_sql.LINE_COUNTS_BY_OUTCOME,
    text.text_files_to_matrices: text_sql.MATRIX_CELLS_FROM_TEXT,
    logs.union_logs: logs_sql.POOLED_LOGS,
    logs.scoring_roster: logs_sql.SCORING_USERS,
    logs.decode_packed_time: logs_sql.DECODED_TIMES,
    logs.call_duration: logs_sql.CALL_DURATIONS,
    logs.night_flag: logs_sql.NIGHT_FLAGS,
    logs.log_quality_report: logs_sql.QUALITY_ISSUES_PER_TABLE,
    logs.roster_coverage: logs_sql.USER_COVERAGE,
    logs.delivery_delays: logs_sql.ROWS_BY_DELAY,
    blocks.cardinality_profile: blocks_sql.CARDINALITIES,
    blocks.count_pivot: blocks_sql.ROWS_BY_CATEGORY,
    blocks.sum_pivot: blocks_sql.VISITS_BY_TYPE,
    blocks.day_night_counts: blocks_sql.DAY_AND_NIGHT_ROWS,
    blocks.call_length_summary: blocks_sql.CALL_DURATION_STATISTICS,
    blocks.usage_summary: blocks_sql.USAGE_STATISTICS,
    blocks.top_partner_count: blocks_sql.TOP_PARTNER_ROWS,
    blocks.top_partner_sum: blocks_sql.TOP_SITE_VISITS,
    blocks.top1_per_user: blocks_sql.TOP_PARTNERS,
    blocks.voice_features: blocks_sql.CALL_FEATURES,
    blocks.sms_features: blocks_sql.MESSAGE_FEATURES,
    blocks.wa_features: blocks_sql.USAGE_FEATURES,
    blocks.entity_features_from_spec: blocks_sql.EVENT_FEATURES,
    matrices.logs_to_matrices: matrices_sql.MATRIX_CELLS,
    matrices.refresh_feature_table: matrices_sql.FEATURES_OF_ALL_USERS,
    matrices.logs_to_sparse_matrices: matrices_sql.SPARSE_CELLS,
    matrices.matrix_columns: matrices_sql.MATRIX_LAYOUT,
    matrices.design_matrix: matrices_sql.PACKED_ROWS,
    matrices.score_matrix_frozen: matrices_sql.FROZEN_LAYOUT_CELLS,
    matrices.matrix_summary: matrices_sql.COHORT_STATISTICS,
    matrices.fold_split: matrices_sql.ROWS_BY_FOLD_AND_ROLE,
    profiles.labelled_call_summary: profiles_sql.CALLS_OF_LABELLED_USERS,
    profiles.weekly_features: profiles_sql.ACTIVITY_BY_WEEK,
    profiles.partner_profile: profiles_sql.EXTERNAL_NUMBERS,
    profiles.site_profile: profiles_sql.SITES,
    profiles.partner_risk_features: profiles_sql.PEER_RATES,
    validation.stratified_folds: validation_sql.STRATIFIED_FOLDS,
    validation.roc_auc: validation_sql.AUC_BY_FEATURE_AND_FOLD,
    validation.roc_curve: validation_sql.UPLOAD_ROC_CURVE,
    validation.feature_drift: validation_sql.TRAIN_SCORE_KS_DISTANCE,
    validation.booster_best_splits: validation_sql.BEST_SPLITS,
    baselines.rate_model_oof: baselines_sql.OUT_OF_FOLD_RATES,
    baselines.rate_model_fold_means: baselines_sql.MEAN_RATES,
    baselines.best_grid_point: baselines_sql.RATE_GRID_SCORES,
    baselines.second_order_boosting: baselines_sql.BOOSTED_PROBABILITIES,
    baselines.boosting_early_stop: baselines_sql.LOSS_AFTER_EACH_TREE,
    streams.stream_text_ingest: streams_sql.LINE_OUTCOMES,
    streams.stream_call_features: streams_sql.CALL_FEATURES,
    streams.stream_message_pivots: streams_sql.MESSAGE_PIVOTS,
    streams.stream_top_site: streams_sql.TOP_SITES,
    streams.stream_daily_activity: streams_sql.DAILY_ACTIVITY,
    streams.stream_scoring_roster: streams_sql.FIRST_ARRIVALS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_sample_and_edge_case_rows(spark, mixed_dir, query):
    assert_matches_sql(query(spark, mixed_dir), SQL_BY_QUERY[query], mixed_dir)


@pytest.mark.parametrize(
    "query",
    [
        blocks.usage_summary,
        blocks.entity_features_from_spec,
        matrices.refresh_feature_table,
        text.text_files_to_matrices,
        profiles.partner_profile,
        profiles.site_profile,
        profiles.partner_risk_features,
        matrices.logs_to_sparse_matrices,
        baselines.rate_model_oof,
        streams.stream_top_site,
    ],
)
def test_matches_sql_with_skewed_keys_and_large_lookup_tables(
    spark, mixed_dir, monkeypatch, query
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, {skew.HEAVY_ROWS_SETTING: 20}):
        assert_matches_sql(query(spark, mixed_dir), SQL_BY_QUERY[query], mixed_dir)


@pytest.mark.parametrize(
    "query",
    [
        text.text_files_to_matrices,
        logs.log_quality_report,
        logs.union_logs,
        blocks.count_pivot,
        matrices.design_matrix,
        matrices.logs_to_sparse_matrices,
        matrices.refresh_feature_table,
        validation.booster_best_splits,
        baselines.best_grid_point,
        streams.stream_message_pivots,
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)


@pytest.mark.parametrize(
    "query",
    [validation.roc_auc, baselines.rate_model_oof, baselines.rate_model_fold_means],
)
def test_matches_sql_with_fewer_users_than_folds(spark, worked_dir, query):
    assert_matches_sql(query(spark, worked_dir), SQL_BY_QUERY[query], worked_dir)


def test_high_cardinality_pivot_writes_one_column_per_type(spark, tmp_path):
    usage = [
        (f"u{i % 7}", "app", i % 5 or None, 1, 1, 1, i % 150 - 3, "01", 1)
        for i in range(400)
    ]
    null_type_rows = [("u9", "app", 1, 1, 1, 1, None, "01", 1)]
    input_dir = write_tables(
        tmp_path / "logs", {"wa_train": usage, "wa_score": null_type_rows}
    )
    cells_df = blocks.sum_pivot(spark, input_dir, str(tmp_path / "out"))
    assert_matches_sql(cells_df, SQL_BY_QUERY[blocks.sum_pivot], input_dir)
    stored_df = spark.read.parquet(str(tmp_path / "out" / "wa_type.parquet"))
    assert stored_df.columns == [
        "uid",
        *(f"wa_type_{wa_type}" for wa_type in range(-3, 147)),
    ]

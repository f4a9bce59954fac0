"""Tests for physical plan properties that matter at scale."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    with_read_counter,
    collect_rows,
    session_settings,
)
from usagerank.operators.skew import HEAVY_ROWS_SETTING
from usagerank.plans.features import (
    FeatureLayout,
    build_feature_matrix,
    build_matrix_and_layout,
)
from usagerank.queries import blocks, estimates, matrices, profiles, validation
from usagerank.sources.inputs import Inputs


@pytest.fixture(autouse=True)
def large_table_plans(spark):
    """Disable automatic broadcast joins so that plans match those for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def plan_of(spark, mixed_dir, capsys):
    def explain(query) -> str:
        query(spark, mixed_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_train_matrix_shuffles_each_log_once_without_python_udfs(plan_of):
    plan = plan_of(matrices.train_matrix)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 4
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 7
    assert plan.count("PushedFilters: [IsNotNull(uid)]") == 6
    assert not re.search(r"ReadSchema: .*(load_day|date)", plan)
    assert "Python" not in plan


def test_build_matrix_and_layout_scans_log_at_most_twice(spark, worked_dir):
    inputs = Inputs.from_tables(spark, worked_dir)
    logs = inputs.user_logs(["train"])
    calls_df, read_counter = with_read_counter(logs["voice"])
    matrix_df, layout = build_matrix_and_layout(
        inputs.roster(), logs | {"voice": calls_df}
    )
    matrix_rows = collect_rows(matrix_df)
    assert 0 < read_counter.value <= 2 * logs["voice"].count()
    assert layout == FeatureLayout.discover(logs)
    assert matrix_df.columns == ["uid", "label", *layout.features]
    assert_same_rows(build_feature_matrix(inputs.roster(), logs, layout), matrix_rows)


def test_single_feature_block_prunes_unused_columns(plan_of):
    schemas = set(re.findall(r"ReadSchema: (.*)", plan_of(blocks.top_partner_sum)))
    assert schemas == {"struct<uid:string,wa_name:string,visit_cnt:bigint>"}


@pytest.mark.parametrize(
    "query",
    [
        blocks.usage_summary,
        profiles.site_profile,
        validation.stratified_folds,
        validation.roc_curve,
        estimates.approx_cardinality,
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(spark, plan_of, query):
    with session_settings(spark, {HEAVY_ROWS_SETTING: 100}):
        assert not re.search(
            "SinglePartition|CartesianProduct|NestedLoop", plan_of(query)
        )

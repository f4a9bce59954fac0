"""Test batch job output, input validation and failure recovery."""

import json
import shutil
from dataclasses import replace

import pytest
from tests.support import (
    assert_same_rows,
    failing_once,
    collect_rows,
    run_sql,
    session_settings,
)
from usagerank.errors import InvalidInput
from usagerank.learning.forest import RandomForest
from usagerank.operators.reshape import melt, union_all, union_tagged
from usagerank.plans.features import FeatureLayout
from usagerank.plans.refresh import FeatureTable, LogHistory
from usagerank.queries import matrices_sql
from usagerank.sources.inputs import Inputs
from usagerank.sources.versioned import BUCKET_ROWS_CONFIG_KEY, UpsertTable

LABELLED_LINES = [f"u{index},{index % 2},{index}" for index in range(10)]


def test_feature_table_handles_crashes_replays_and_late_categories(
    spark, worked_dir, tmp_path
):
    logs = Inputs.from_tables(spark, worked_dir).user_logs()
    initial_logs = {
        channel: log_df.where("load_day < 10") for channel, log_df in logs.items()
    }
    table = FeatureTable(spark, str(tmp_path))
    table.refresh(initial_logs)
    initial_rows = collect_rows(table.read())
    assert "voice_opp_len_12" not in table.read().columns

    with failing_once(UpsertTable, "upsert"), pytest.raises(OSError, match="simulated"):
        table.refresh(logs)
    assert_same_rows(table.read(), initial_rows)

    table.refresh(logs)
    long_df = melt(table.read(), ["uid", "last_load_day"])
    assert_same_rows(
        long_df.select("uid", "feature", "value", "last_load_day"),
        collect_rows(run_sql(matrices_sql.FEATURES_OF_ALL_USERS, worked_dir)),
    )
    upserted_df = spark.read.parquet(f"{tmp_path}/features/batch=1").select("uid")
    assert_same_rows(upserted_df, [("u2",), ("u8",), ("u9",)])

    stored_files = sorted(tmp_path.rglob("*"))
    assert table.refresh(initial_logs) == []
    with pytest.raises(InvalidInput, match="already stored with other rows"):
        table.refresh({**initial_logs, "sms": initial_logs["sms"].replace("u1", "u7")})
    assert sorted(tmp_path.rglob("*")) == stored_files


@pytest.mark.parametrize(
    ("changed", "buckets", "skipped"), [(1, 8, 0.8), (1000, 1500, 0.48)]
)
def test_history_read_prunes_buckets_without_changed_users(
    spark, empty_dir, tmp_path, changed, buckets, skipped
):
    def make_usage_df(num_users):
        df = spark.range(num_users).selectExpr(
            "'wa' AS channel",
            "concat('u', id) AS uid",
            "id AS visit_cnt",
            "1 AS load_day",
        )
        empty_df = union_tagged(
            "channel", Inputs.from_tables(spark, empty_dir).user_logs()
        )
        return union_all([empty_df, df])

    history = LogHistory(spark, str(tmp_path))
    with session_settings(spark, {BUCKET_ROWS_CONFIG_KEY: 40}):
        history.append(make_usage_df(40 * buckets - 1), 0)
    history.append(make_usage_df(changed), 1)

    # Corrupt the buckets with no changed users so that reading any of them would fail.
    changed_users_df = spark.read.parquet(f"{tmp_path}/batch=0").where(
        f"visit_cnt < {changed}"
    )
    required_buckets = {
        f"bucket={bucket}"
        for (bucket,) in collect_rows(changed_users_df.select("bucket"))
    }
    part_files = list(tmp_path.glob("batch=0/*/*/part-*"))
    prunable_files = [
        path for path in part_files if path.parent.name not in required_buckets
    ]
    for path in prunable_files:
        path.write_bytes(b"damaged")
    assert len(part_files) == buckets and len(prunable_files) > skipped * buckets
    matrix_df = history.matrix_of_changed_users([1], FeatureLayout())
    expected = [(f"u{user}", 2, 2.0 * user) for user in range(changed)]
    assert_same_rows(matrix_df.select("uid", "rows_seen", "wa_visit_cnt_sum"), expected)

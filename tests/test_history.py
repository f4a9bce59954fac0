"""Test that stored logs and totals are not materialized or coalesced unnecessarily."""

import pytest

from tests.support import assert_same_rows, collect_rows
from usagerank import runtime
from usagerank.operators.reshape import create_small_dataframe
from usagerank.plans import refresh
from usagerank.sources import versioned
from usagerank.sources.inputs import Inputs
from usagerank.streaming.activity import DailyActivityStream
from usagerank.streaming.features import TopSiteStream


def test_initial_load_does_not_materialize_logs(
    spark, worked_dir, tmp_path, monkeypatch
):
    materialized_columns = []

    def spy_materialize(df):
        materialized_columns.append(df.columns)
        return runtime.materialize(df)

    for module in (refresh, versioned):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    table = refresh.FeatureTable(spark, str(tmp_path))
    table.refresh(Inputs.from_tables(spark, worked_dir).user_logs())
    assert materialized_columns == [["uid"]] and table.read().count() > 0


def test_daily_activity_partitions_scale_with_row_count(spark, tmp_path, monkeypatch):
    job = DailyActivityStream(spark, str(tmp_path))
    expected_partitions = spark.sparkContext.defaultParallelism + 3
    df = spark.range(0, 10 * expected_partitions, 1, 2).selectExpr(
        "string(id) AS uid", "'sms' AS channel", "1 AS day_index", "1 AS load_day"
    )
    job.write_batch(df, 0)
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 10)
    result_df = job.result()
    assert result_df.rdd.getNumPartitions() == expected_partitions
    assert collect_rows(result_df.select("messages")) == [(1,)] * (
        10 * expected_partitions
    )


@pytest.mark.parametrize("heavy_rows", [4, 100_000])
def test_site_totals_accumulate_across_batches_without_state_store(
    spark, tmp_path, heavy_rows
):
    session = spark.newSession()
    session.conf.set("spark.usagerank.heavyKeyRows", heavy_rows)
    job = TopSiteStream(session, str(tmp_path))
    schema = "uid string, wa_name string, visit_cnt long"
    batches = [
        [("u", "a", 4), ("u", "a", 1), ("u", "b", 3), ("v", "a", None)],
        [("u", "a", -3)],
    ]
    for batch_id, visits in enumerate(batches):
        job.write_batch(create_small_dataframe(session, visits, schema), batch_id)
    assert_same_rows(job.result(), [("u", "b", 3, 2), ("v", "a", 0, 1)])
    assert_same_rows(job.users.read_batches([1]).select("uid"), [("u",)])

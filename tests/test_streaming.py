"""Tests that streaming jobs count each row exactly once across batch boundaries and failures."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, assert_same_rows, failing_once
from usagerank.queries import streams_sql
from usagerank.sources.inputs import Inputs
from usagerank.streaming.activity import DailyActivityStream
from usagerank.streaming.features import (
    CallFeatureStream,
    MessagePivotStream,
    TopSiteStream,
)
from usagerank.streaming.job import read_input_streams
from usagerank.streaming.replay import replay
from usagerank.streaming.scoring import ScoringRosterStream


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (TopSiteStream, streams_sql.TOP_SITES),
        (DailyActivityStream, streams_sql.DAILY_ACTIVITY),
        (ScoringRosterStream, streams_sql.FIRST_ARRIVALS),
    ],
    ids=["top site", "daily activity", "scoring roster"],
)
def test_recovers_from_crash_between_write_and_checkpoint(
    spark, mixed_dir, tmp_path, kind, sql
):
    inputs = Inputs.from_tables(spark, mixed_dir)
    inbox = f"{tmp_path}/inbox"
    job = kind(spark, f"{tmp_path}/job")

    def write_delivery(name, day_filter):
        for table in job.reads:
            inputs.table(table).where(day_filter).write.parquet(
                f"{inbox}/{name}/{table}.parquet"
            )

    def run_stream():
        job.start(
            read_input_streams(spark, inbox), availableNow=True
        ).awaitTermination()

    write_delivery("first", "load_day <= 20")
    with failing_once(kind, "write_batch", afterwards=True), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    write_delivery("second", "load_day > 20")
    run_stream()
    assert_matches_sql(job.result(), sql, mixed_dir)


def test_batch_boundaries_and_empty_batches_do_not_affect_result(
    spark, worked_dir, tmp_path
):
    job = MessagePivotStream(spark, str(tmp_path))
    inputs = Inputs.from_tables(spark, worked_dir)
    result_df = replay(job, inputs, deliveries=5, restart_after=1)
    assert_matches_sql(result_df, streams_sql.MESSAGE_PIVOTS, worked_dir)
    assert len(job.counts.batches()) == 5
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_backlog_is_processed_in_bounded_micro_batches(spark, worked_dir, tmp_path):
    log_df = Inputs.from_tables(spark, worked_dir).table("wa_score")
    for delivery_id in range(3):
        log_df.write.parquet(f"{tmp_path}/inbox/{delivery_id}/wa_score.parquet")
    job = ScoringRosterStream(spark, f"{tmp_path}/job")
    job.start(
        read_input_streams(spark, f"{tmp_path}/inbox", 1), availableNow=True
    ).awaitTermination()
    assert len(job.roster.batches()) == 3
    assert_matches_sql(job.result(), streams_sql.FIRST_ARRIVALS, worked_dir)


def test_snapshots_keep_single_total_for_null_partner_key(spark, mixed_dir, tmp_path):
    inputs = Inputs.from_tables(spark, mixed_dir)
    job = CallFeatureStream(spark, str(tmp_path), inputs.roster())
    job.totals.snapshot_every = job.users.snapshot_every = 1
    assert_matches_sql(replay(job, inputs), streams_sql.CALL_FEATURES, mixed_dir)


def test_quarantined_rows_retain_original_columns(spark, worked_dir, tmp_path):
    job = DailyActivityStream(spark, str(tmp_path))
    replay(job, Inputs.from_tables(spark, worked_dir), deliveries=1)
    undated_rows = [("sms", "u3", "E"), ("wa", "u2", None)]
    assert_same_rows(
        job.set_aside.read().select("channel", "uid", "opp_num"), undated_rows
    )
    assert (tmp_path / "daily_counts" / "batch=0" / "day_index=45").is_dir()

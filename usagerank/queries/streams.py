"""Streaming jobs, backfilled from the stored tables with one stop and restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagerank.plans.scoring_job import train_stack
from usagerank.runtime import resolve_output_dir
from usagerank.sources import files
from usagerank.sources.inputs import Inputs
from usagerank.streaming.activity import DailyActivityStream
from usagerank.streaming.features import (
    CallFeatureStream,
    MessagePivotStream,
    TopSiteStream,
)
from usagerank.streaming.ingest import TextIngestStream
from usagerank.streaming.replay import replay
from usagerank.streaming.scoring import ScoringRosterStream, ScoringStream


def stream_text_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse text lines as they arrive and return each line's parse outcome."""
    job = TextIngestStream(spark, resolve_output_dir(spark, output_dir, "text-stream"))
    return replay(job, Inputs.from_tables(spark, data_dir), order="line_id")


def stream_call_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate call counts, partners and durations per user, joined with labels."""
    inputs = Inputs.from_tables(spark, data_dir)
    job = CallFeatureStream(
        spark, resolve_output_dir(spark, output_dir, "call-stream"), inputs.roster()
    )
    return replay(job, inputs)


def stream_message_pivots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the message pivots, handling new categories as they arrive."""
    job = MessagePivotStream(
        spark, resolve_output_dir(spark, output_dir, "message-stream")
    )
    return replay(job, Inputs.from_tables(spark, data_dir))


def stream_top_site(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each user's most visited site or app."""
    job = TopSiteStream(spark, resolve_output_dir(spark, output_dir, "site-stream"))
    return replay(job, Inputs.from_tables(spark, data_dir))


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's activity per day, tracking late-arriving rows separately."""
    job = DailyActivityStream(
        spark, resolve_output_dir(spark, output_dir, "daily-stream")
    )
    return replay(job, Inputs.from_tables(spark, data_dir))


def stream_scoring_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each scoring user once, when their first usage row arrives."""
    job = ScoringRosterStream(
        spark, resolve_output_dir(spark, output_dir, "roster-stream")
    )
    return replay(job, Inputs.from_tables(spark, data_dir))


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the stack, then rescore users whenever new rows arrive for them."""
    output_path = resolve_output_dir(spark, output_dir, "scoring-stream")
    model_dir = files.join(output_path, "model")
    train_stack(spark, data_dir, model_dir)
    job = ScoringStream(spark, files.join(output_path, "stream"), model_dir)
    return replay(job, Inputs.from_tables(spark, data_dir))

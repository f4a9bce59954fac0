"""Queries on ``raw_lines``, the archived lines of a batch of text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from usagerank.plans.feature_job import run_feature_job
from usagerank.queries.matrices import read_matrix_cells
from usagerank.runtime import new_run_dir, resolve_output_dir
from usagerank.sources.inputs import Inputs, TextDelivery
from usagerank.sources.roster import validate_roster
from usagerank.sources.schemas import DATASET_SPLITS, TEXT_SCHEMAS
from usagerank.sources.text import write_text_tables
from usagerank.sources.warehouse import Warehouse


def read_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read accepted roster lines without validation, allowing duplicates and any integer label."""
    return _read_files(spark, data_dir, ["roster"], output_dir).roster()


def read_voice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read accepted lines from both call files. Times and number prefixes remain strings."""
    return _read_log(spark, data_dir, "voice", output_dir)


def read_sms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read accepted lines from both message files. Times and number prefixes remain strings."""
    return _read_log(spark, data_dir, "sms", output_dir)


def read_wa(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read accepted lines from both web/app files, with free-text names and 64-bit counters."""
    return _read_log(spark, data_dir, "wa", output_dir)


def roster_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each roster user for training and report the reason for any failure."""
    output_path = resolve_output_dir(spark, output_dir, "roster")
    return validate_roster(read_roster(spark, data_dir, output_path), output_path)


def ingest_text_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the batch into typed tables, quarantine rejected lines and count lines by outcome.

    The batch is loaded twice to simulate a scheduler retry. The counts show that the load is
    idempotent.
    """
    lines = Inputs.from_tables(spark, data_dir).table("raw_lines").drop("line_id")
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir, "warehouse"))
    for _ in range(2):
        warehouse.load(lines, delivery=1)
    return warehouse.account(lines, delivery=1)


def text_files_to_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feature job on the seven text files and return its matrices in long format."""
    source = _restore_files(spark, data_dir, TEXT_SCHEMAS)
    matrices = run_feature_job(
        spark, source, resolve_output_dir(spark, output_dir, "matrices")
    )
    return read_matrix_cells(spark, matrices)


def _restore_files(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> TextDelivery:
    staging_dir = new_run_dir(spark, "delivery")
    write_text_tables(
        Inputs.from_tables(spark, data_dir).table("raw_lines"), staging_dir, tables
    )
    return TextDelivery(staging_dir)


def _read_files(
    spark: SparkSession, data_dir: str, tables: list[str], output_dir: str | None
) -> Inputs:
    source = _restore_files(spark, data_dir, tables)
    return source.load(
        spark, tables, resolve_output_dir(spark, output_dir, "rejected-lines")
    )


def _read_log(
    spark: SparkSession, data_dir: str, channel: str, output_dir: str | None
) -> DataFrame:
    tables = [f"{channel}_{split}" for split in DATASET_SPLITS]
    return _read_files(spark, data_dir, tables, output_dir).log(channel)

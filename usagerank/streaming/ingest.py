"""Streaming ingestion and parsing of raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from usagerank.operators.reshape import union_all, union_tagged
from usagerank.runtime import run_concurrently
from usagerank.sources import text
from usagerank.sources.inputs import Inputs
from usagerank.sources.schemas import TEXT_SCHEMAS
from usagerank.sources.versioned import AppendTable
from usagerank.sources.warehouse import Warehouse, blank_lines
from usagerank.streaming.job import StreamJob


class TextIngestStream(StreamJob):
    """Appends each line to its typed table, the quarantine table or the blank-lines table.

    Every row keeps its ``line_id`` for lineage.
    """

    reads = ("raw_lines",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.warehouse = Warehouse(spark, self.path("warehouse"))
        self.blanks = AppendTable(spark, self.path("blank_lines"))

    def transform(self, streams: Inputs) -> DataFrame:
        return streams.table("raw_lines")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.warehouse.load(batch_df, batch_id),
            lambda: self.blanks.append(blank_lines(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        """Return each line's ``outcome``, plus ``uid`` and ``null_fields`` for accepted lines."""
        accepted_by_file = {
            text.FILE_NAMES[name]: table.read().select(
                "line_id",
                lit(text.ACCEPTED).alias("outcome"),
                "uid",
                sum(
                    isnull(field).cast("int") for field in TEXT_SCHEMAS[name].names
                ).alias("null_fields"),
            )
            for name, table in self.warehouse.tables.items()
        }
        rejected_df = self.warehouse.quarantine.read().withColumnRenamed(
            "reason", "outcome"
        )
        lines_df = union_all(
            [
                union_tagged("file_name", accepted_by_file),
                rejected_df,
                self.blanks.read(),
            ]
        )
        return lines_df.select("line_id", "file_name", "outcome", "uid", "null_fields")

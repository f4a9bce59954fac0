"""Read and write plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from usagerank.sources import files


def table_path(directory: str, table_name: str) -> str:
    return files.join(directory, f"{table_name}.parquet")


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, archiving any previous version once the write completes."""
    with files.replacing(rows.sparkSession, path) as target_path:
        rows.write.mode("append").partitionBy(*partition_by).parquet(target_path)


def materialize_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table to a new or empty directory and read it back."""
    if files.list_dir(rows.sparkSession, path):
        raise FileExistsError(f"{path} is not empty")
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    return read_table_like(rows, path)


def read_table_like(rows: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema and column order of ``rows``."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_by_load_day(log_df: DataFrame, path: str) -> None:
    """Write a log partitioned by ``load_day``, overwriting only the partitions in ``log_df``.

    Rebalancing merges small partitions and splits large ones to produce evenly sized files. The
    replaced partitions are archived once all the new ones have been written.
    """
    spark = log_df.sparkSession
    writer = log_df.hint("rebalance", "load_day").write.partitionBy("load_day")
    if not files.list_dir(spark, path):
        writer.mode("append").parquet(path)
        return
    staging_path = files.new_staging_path(path)
    writer.parquet(staging_path)
    for name in files.list_dir(spark, staging_path):
        if name.startswith("load_day="):
            files.set_aside(spark, files.join(path, name))
            files.rename(spark, files.join(staging_path, name), files.join(path, name))
    spark.catalog.refreshByPath(path)

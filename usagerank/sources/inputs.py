"""Load the seven input tables from any source and union each log's train and score splits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from usagerank.operators.reshape import union_all, union_tagged
from usagerank.runtime import map_concurrently, new_run_dir
from usagerank.sources import text
from usagerank.sources.roster import fit_users, validate_roster
from usagerank.sources.schemas import (
    CHANNELS,
    DATASET_SPLITS,
    STORED_SCHEMAS,
    TABLE_SCHEMAS,
    TEXT_SCHEMAS,
    validate_schema,
)
from usagerank.sources.tables import materialize_table, table_path, write_table
from usagerank.sources.warehouse import Warehouse


class Inputs:
    """Access to the roster and the six logs, backed by tables, text files or streams."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self.table = cache(read_table)

    @classmethod
    def from_tables(cls, spark: SparkSession, directory: str) -> Inputs:
        """Read ``NAME.parquet`` tables with their declared schemas, without triggering a job."""
        return cls(
            lambda name: spark.read.schema(STORED_SCHEMAS[name]).parquet(
                table_path(directory, name)
            )
        )

    @classmethod
    def from_checked_tables(
        cls,
        spark: SparkSession,
        directory: str,
        table_names: Iterable[str] = TABLE_SCHEMAS,
    ) -> Inputs:
        """Like :meth:`from_tables`, but validate the stored schemas first."""

        def validate_table(name: str) -> None:
            stored_schema = spark.read.parquet(table_path(directory, name)).schema
            validate_schema(name, stored_schema, TABLE_SCHEMAS[name])

        map_concurrently(spark, validate_table, table_names)
        return cls.from_tables(spark, directory)

    def roster(self) -> DataFrame:
        return self.table("roster")

    def scoring_roster(self) -> DataFrame:
        """Return the users to score. Users with only voice or SMS records are excluded."""
        return (
            self.table("wa_score")
            .select("uid")
            .where(col("uid").isNotNull())
            .distinct()
        )

    def log(self, channel: str, splits: Sequence[str] = DATASET_SPLITS) -> DataFrame:
        """Union the given splits of a log, keeping duplicates and adding a ``side`` column."""
        split_dfs = {split: self.table(f"{channel}_{split}") for split in splits}
        for split in splits[1:]:
            validate_schema(
                f"{channel}_{split}",
                split_dfs[split].schema,
                split_dfs[splits[0]].schema,
            )
        return union_tagged("side", split_dfs)

    def user_log(
        self, channel: str, splits: Sequence[str] = DATASET_SPLITS
    ) -> DataFrame:
        """Return the rows of :meth:`log` with a non-null ``uid``."""
        return self.log(channel, splits).where(col("uid").isNotNull())

    def user_logs(self, splits: Sequence[str] = DATASET_SPLITS) -> dict[str, DataFrame]:
        return {channel: self.user_log(channel, splits) for channel in CHANNELS}


@dataclass(frozen=True)
class TextDelivery:
    """A directory of TSV files. ``file_names`` overrides the default ``TABLE.txt`` names."""

    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    clean_roster: bool = False
    """Quarantine duplicate users and invalid labels, which would otherwise fail training."""

    def load(
        self, spark: SparkSession, table_names: Iterable[str], output_dir: str
    ) -> Inputs:
        """Return the accepted rows and overwrite ``quarantine`` in ``output_dir`` with the rejects.

        Each file is parsed once and staged as Parquet in the shared directory, so later passes
        read only the columns they need.
        """
        file_names = {**text.FILE_NAMES, **self.file_names}
        staging_dir = new_run_dir(spark, "parsed")

        def stage_table(table: str) -> tuple[str, text.ParsedLines]:
            lines_df = text.read_lines(spark, self.folder, file_names[table])
            parsed = text.parse_lines(lines_df, TEXT_SCHEMAS[table])
            return table, replace(
                parsed,
                rows=materialize_table(parsed.rows, table_path(staging_dir, table)),
            )

        staged = dict(map_concurrently(spark, stage_table, table_names))
        rejected_df = union_all(parsed.rejected() for parsed in staged.values())
        write_table(rejected_df, table_path(output_dir, "quarantine"))
        accepted_dfs = {table: parsed.accepted() for table, parsed in staged.items()}
        if self.clean_roster and "roster" in accepted_dfs:
            accepted_dfs["roster"] = fit_users(
                validate_roster(accepted_dfs["roster"], output_dir)
            )
        return Inputs(lambda table: accepted_dfs[table])


Source = str | TextDelivery | Warehouse
"""A directory of ``TABLE.parquet`` tables, one text delivery, or all deliveries loaded so far."""


def open_inputs(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    table_names: Iterable[str] = TABLE_SCHEMAS,
) -> Inputs:
    """Open a source, validating Parquet schemas or quarantining bad lines in ``output_dir``."""
    if isinstance(source, Warehouse):
        return Inputs(source.read)
    if isinstance(source, TextDelivery):
        return source.load(spark, table_names, output_dir)
    return Inputs.from_checked_tables(spark, source, table_names)


def compute_listing_digest(spark: SparkSession, source: Source) -> str:
    """Hash the paths, sizes and modification times of a source's files without opening them."""
    if isinstance(source, Warehouse):
        paths = [source.folder]
    elif isinstance(source, TextDelivery):
        file_names = {**text.FILE_NAMES, **source.file_names}
        paths = [text.file_path(source.folder, name) for name in file_names.values()]
    else:
        paths = [table_path(source, name) for name in TABLE_SCHEMAS]
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{} files, digest {}".format(*listing_df.agg(count("*"), digest).first())

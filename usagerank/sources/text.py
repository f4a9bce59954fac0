"""Read, parse and write text deliveries: seven headerless TSV files named ``TABLE.txt``."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline_outer,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from usagerank.errors import InvalidInput
from usagerank.functions import delimited
from usagerank.operators.reshape import union_all
from usagerank.sources import files
from usagerank.sources.schemas import TEXT_SCHEMAS

FILE_NAMES = {table: f"{table}.txt" for table in TEXT_SCHEMAS}

ACCEPTED = "accepted"
BLANK = "blank"
BAD_QUOTE = "bad_quote"
EXTRA_FIELDS = "extra_fields"
BAD_INTEGER = "bad_integer"
UNKNOWN_FILE = "unknown_file"


@dataclass(frozen=True)
class ParsedLines:
    """The parsed fields and ``outcome`` of each line. The raw text is null for accepted lines."""

    rows: DataFrame
    schema: StructType

    def accepted(self) -> DataFrame:
        """Return the valid rows, with any passthrough columns followed by the typed fields."""
        return self.rows.where(col("outcome") == ACCEPTED).drop(
            "file_name", "line", "outcome"
        )

    def rejected(self) -> DataFrame:
        """Return the raw malformed lines with a rejection ``reason``, excluding blank lines."""
        return (
            self.rows.where(~col("outcome").isin(ACCEPTED, BLANK))
            .drop(*self.schema.names)
            .withColumnRenamed("outcome", "reason")
        )


def is_blank(line: Column) -> Column:
    return delimited.strip_carriage_return(line) == ""


def parse_lines(lines_df: DataFrame, schema: StructType) -> ParsedLines:
    """Parse the ``line`` column using a schema of string and integer fields.

    Fields are never trimmed, and missing trailing fields are null.
    """
    line, fields = col("line"), col("_fields")
    string_cols = {
        name: delimited.extract_field("_fields", i)
        for i, name in enumerate(schema.names)
    }
    int_types = {
        f.name: f.dataType for f in schema if isinstance(f.dataType, IntegralType)
    }
    int_cols = {
        f"_{name}": delimited.parse_integer(name, int_types[name]) for name in int_types
    }
    bad_int_sql = " OR ".join(
        f"({name} IS NOT NULL AND _{name} IS NULL)" for name in int_types
    )
    outcome = (
        when(is_blank(line), BLANK)
        .when(fields.isNull(), BAD_QUOTE)
        .when(size(fields) > len(schema), EXTRA_FIELDS)
        .when(expr(bad_int_sql or "false"), BAD_INTEGER)
        .otherwise(ACCEPTED)
    )
    typed_cols = (
        col(f"_{name}" if name in int_types else name).alias(name)
        for name in schema.names
    )
    # The generator blocks predicate pushdown. Without it, a filter on the outcome or on a field
    # would be pushed down to the raw line and split it again for every field it references.
    record = inline_outer(array(struct(outcome.alias("outcome"), *typed_cols)))
    parsed_df = (
        lines_df.withColumn(
            "_fields", delimited.split_fields(delimited.strip_carriage_return(line))
        )
        .withColumns(string_cols)
        .withColumns(int_cols)
        .select(*lines_df.columns, record)
        .withColumn("line", when(col("outcome") != ACCEPTED, line))
    )
    return ParsedLines(parsed_df, schema)


def file_path(directory: str, file_name: str) -> str:
    """Build a path with glob characters in ``file_name`` escaped so Spark reads it literally."""
    return files.join(directory, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_name))


def read_lines(spark: SparkSession, directory: str, file_name: str) -> DataFrame:
    """Read a file or directory of part files as ``(file_name, line)``, splitting on LF only."""
    text_df = spark.read.text(file_path(directory, file_name), lineSep="\n")
    return text_df.select(lit(file_name).alias("file_name"), col("value").alias("line"))


def read_all_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the lines of every non-hidden file in a delivery, even if its name is unknown."""
    names = [
        name
        for name in files.list_dir(spark, directory)
        if not name.startswith(("_", "."))
    ]
    if not names:
        raise InvalidInput(f"{directory} holds no files")
    return union_all(read_lines(spark, directory, name) for name in names)


def write_text_tables(
    lines_df: DataFrame, directory: str, table_names: Iterable[str] = FILE_NAMES
) -> None:
    """Restore archived ``(file_name, line)`` rows as a delivery in a new directory.

    Each file becomes a directory of part files. All are written in one pass over the archive.
    """
    spark = lines_df.sparkSession
    names = [FILE_NAMES[table] for table in table_names]
    # Readers strip a BOM (U+FEFF) at the start of a part file; prepend a blank line to preserve it.
    line = concat(when(col("line").startswith("\ufeff"), "\n").otherwise(""), "line")
    output_df = lines_df.where(col("file_name").isin(names)).select(
        "file_name", line.alias("line")
    )
    output_df.write.partitionBy("file_name").text(directory, lineSep="\n")
    for name in names:
        partition_dir = files.join(directory, f"file_name={name}")
        files.make_dirs(spark, partition_dir)
        files.rename(spark, partition_dir, files.join(directory, name))

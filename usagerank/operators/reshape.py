"""Helpers for reshaping DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, posexplode_outer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def multi_column_expr(expressions: Sequence[str], names: Sequence[str]) -> str:
    """Build a single select expression that yields one named column per SQL expression.

    Planning time for a projection is quadratic in the number of aliases. Generator output columns
    are not aliases, so this scales to thousands of columns.
    """
    return f"inline(array(struct({', '.join(expressions)}))) AS ({', '.join(map(quoted, names))})"


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, such as model scores."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column that names each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def melt(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    name: str = "feature",
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot all columns except ``id_cols`` to long format, keeping null values.

    Columns are resolved by position, so names that differ only in case are supported.
    """
    value_cols = [col for col in wide_df.columns if col not in id_cols]
    aliases = [
        col if col in id_cols else f"_{index}"
        for index, col in enumerate(wide_df.columns)
    ]
    values_sql = ", ".join(
        f"CAST({col} AS {value_type})" for col in aliases if col not in id_cols
    )
    # Building the array in a separate select keeps the generated loop small and runs 10x faster.
    return (
        wide_df.toDF(*aliases)
        .select(
            *id_cols,
            expr(f"CAST(array({values_sql}) AS array<{value_type}>)").alias("_cells"),
        )
        .select(*id_cols, posexplode_outer("_cells").alias("_index", value))
        .where(isnotnull("_index"))
        .select(
            *id_cols,
            lit(value_cols).cast("array<string>")[F.col("_index")].alias(name),
            value,
        )
    )

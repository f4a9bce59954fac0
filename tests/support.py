"""Helpers for comparing tables and building small test inputs."""

from __future__ import annotations

import csv
import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from usagerank.sources.schemas import STORED_SCHEMAS


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, folder)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in STORED_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_csv_parts(folder: str | Path) -> list[list[list[str]]]:
    """Return the rows of each CSV part file, including headers, in filename order."""
    paths = sorted(Path(folder).glob("part-*"))
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), ""))) for path in paths
    ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_once(
    target_class: type, method_name: str, afterwards: bool = False
) -> Iterator[None]:
    """Make the next call to a method raise OSError, running it first if `afterwards` is set."""
    original = getattr(target_class, method_name)

    def fail(*args: Any, **kwargs: Any) -> None:
        setattr(target_class, method_name, original)
        if afterwards:
            original(*args, **kwargs)
        raise OSError("simulated crash")

    with patch.object(target_class, method_name, fail):
        yield


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting its rows read across all jobs."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so that floating-point error does not change the order."""
    exact = [(i, value) for i, value in enumerate(row) if isinstance(value, str | int)]
    inexact = [
        (i, value) for i, value in enumerate(row) if isinstance(value, float | list)
    ]
    return exact, inexact


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected

"""Tests for table writes, log unions and versioned tables. Corrupt files are synthetic."""

import pytest
from pyspark.sql.functions import lit
from tests.support import assert_same_rows, failing_once, session_settings
from usagerank.errors import InvalidInput
from usagerank.operators.reshape import create_small_dataframe
from usagerank.sources.inputs import Inputs
from usagerank.sources.tables import write_by_load_day, write_table
from usagerank.sources.versioned import (
    BUCKET_ROWS_CONFIG_KEY,
    AppendTable,
    UpsertTable,
    KeyFilter,
)


@pytest.mark.parametrize("write", [write_table])
def test_write_overwrites_only_previous_outputs(spark, tmp_path, write):
    for _ in range(2):
        write(spark.range(1), f"{tmp_path}/output")
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="not an earlier output"):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_rewriting_load_day_overwrites_only_that_partition(spark, tmp_path):
    schema = "uid string, load_day int"
    write_by_load_day(
        create_small_dataframe(spark, [("a", 1), ("b", 2)], schema), str(tmp_path)
    )
    write_by_load_day(create_small_dataframe(spark, [("c", 2)], schema), str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [("a", 1), ("c", 2)])
    (superseded_dir,) = tmp_path.glob("_superseded/*/load_day=*")
    assert_same_rows(spark.read.parquet(str(superseded_dir)), [("b",)])

    for rows in ([], [("d", 3)]):
        write_by_load_day(create_small_dataframe(spark, rows, schema), str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [("a", 1), ("c", 2), ("d", 3)])


def test_log_union_rejects_mismatched_schemas(spark):
    schemas = {
        "sms_train": "uid string, in_out int",
        "sms_score": "uid string, in_out string",
    }
    with pytest.raises(InvalidInput, match="in_out"):
        Inputs(lambda name: create_small_dataframe(spark, [], schemas[name])).log("sms")


def test_append_table_ignores_duplicate_and_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    table.append(spark.range(5), 0)
    spark.range(7).write.parquet(f"{tmp_path}/batch=1")
    assert_same_rows(table.read(), [(0,), (1,)])

    table.append(spark.range(1), 1)
    assert_same_rows(table.read(), [(0,), (1,), (0,)])


def scanned_folders(table):
    return {
        path.split(f"{table.folder}/")[1].split("/")[0]
        for path in table.read().inputFiles()
    }


def test_read_uses_snapshot_instead_of_earlier_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), cluster_by="id", snapshot_every=2)
    with session_settings(spark, {BUCKET_ROWS_CONFIG_KEY: 150}):
        for batch_id in range(5):
            table.append(spark.range(batch_id, 400), batch_id)
    expected = [(value,) for batch_id in range(5) for value in range(batch_id, 400)]
    assert_same_rows(table.read(), expected)
    assert scanned_folders(table) == {"snapshot=3", "batch=4"}
    n_buckets = [
        len(list(tmp_path.glob(f"{name}/bucket=*")))
        for name in ("batch=4", "snapshot=3")
    ]
    assert n_buckets == [3, 11]
    for n_keys in (0, 3, 300):
        filtered_df = table.read(only=KeyFilter(spark.range(n_keys), "id"))
        assert_same_rows(filtered_df, [row for row in expected if row[0] < n_keys])


def test_uncommitted_snapshot_is_ignored_and_superseded(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), snapshot_every=2)
    table.append(spark.range(1), 0)
    with failing_once(AppendTable, "read"), pytest.raises(OSError, match="simulated"):
        table.append(spark.range(1, 2), 1)
    spark.range(9).write.parquet(f"{tmp_path}/snapshot=1")
    assert_same_rows(table.read(), [(0,), (1,)])
    table.append(spark.range(2, 3), 3)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert scanned_folders(table) == {"snapshot=3"}
    with pytest.raises(ValueError, match="comes before"):
        table.append(spark.range(1), 2)


def test_upsert_table_keeps_latest_rows_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], snapshot_every=2)
    expected = {}
    for batch_id, (start, end) in enumerate(
        [(0, 4), (2, 6), (3, 4), (0, 0), (0, 1), (5, 7)]
    ):
        table.upsert(
            spark.range(start, end).withColumn("value", lit(batch_id)), batch_id
        )
        expected |= dict.fromkeys(range(start, end), batch_id)
        assert_same_rows(table.read(), expected.items())
    assert scanned_folders(table) == {"snapshot=5"}


def test_upsert_table_evolves_schema_and_rejects_out_of_order_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2), 1)
    table.upsert(spark.range(1).withColumn("late", lit("x")), 3)
    assert_same_rows(table.read(), [(0, "x"), (1, None)])
    with pytest.raises(ValueError, match="comes before"):
        table.upsert(spark.range(1), 2)

"""Test packed timestamp parsing. The malformed values are synthetic."""

from pyspark.sql.functions import col

from tests.support import assert_same_rows
from usagerank.functions.packed_time import (
    call_duration,
    parse_day_index,
    decode_packed_time,
    night_flag,
    week_of_day,
)
from usagerank.operators.reshape import create_small_dataframe


def test_decode_packed_time(spark):
    malformed = [
        None,
        "",
        "-1",
        " 1080000",
        "1080000.0",
        "01080000\n",
        "１080000",
        "01:08:00",
    ]
    cases = [
        ("3075959", 3, 7, 59, 59),
        ("45246060", 45, 24, 60, 60),
        ("7", 0, 0, 0, 7),
        ("0102030405", 1, 2, 3, 4),
        *((time, None, None, None, None) for time in malformed),
    ]
    df = create_small_dataframe(spark, [case[:1] for case in cases], "time string")
    assert_same_rows(df.select("time", *decode_packed_time("time")), cases)


def test_call_duration_and_night_flag(spark):
    cases = [
        ("01075959", "01080000", 1, 1),
        ("1080000", "1080130", 90, 0),
        ("01225959", "01230000", 1, 0),
        ("01230000", "03000000", 90_000, 1),
        ("44235930", "45000030", 60, 1),
        ("05120010", "05120000", -10, 0),
        ("05100000", "04110000", 3600, 0),
        (None, "01080000", None, 1),
        ("xx120000", "01120010", None, 1),
        ("01120000", "xx120010", None, 0),
    ]
    df = create_small_dataframe(
        spark, [case[:2] for case in cases], "start string, end string"
    )
    assert_same_rows(
        df.select("*", call_duration("start", "end"), night_flag("start")), cases
    )


def test_day_and_week_indices(spark):
    cases = [("0", 0, 0), ("1", 1, 1), ("07", 7, 1), ("8", 8, 2), ("45", 45, 7)]
    cases += [
        (date, None, None) for date in (None, "", "123", "07.0", "7 ", "7\n", "??")
    ]
    df = create_small_dataframe(spark, [case[:1] for case in cases], "date string")
    day = parse_day_index(col("date"))
    assert_same_rows(df.select("date", day, week_of_day(day)), cases)

"""Column expressions for packed ``DDHHMMSS`` times, where DD is a day index, not a calendar day.

A time is valid if it contains only ASCII digits. Leading zeros are optional, digits after the
eighth are ignored and fields are not range-checked, so day 45 and hour 24 are accepted as is.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest, lit, lpad, rlike, substring, when

# Daytime runs from 08:00:00 to 22:59:59.
FIRST_DAY_HOUR = 8
LAST_DAY_HOUR = 22

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7


class TimeFields(NamedTuple):
    """The four integer fields of a packed time. All are null if the time is null or invalid."""

    day_index: Column
    hour_of_day: Column
    minute_of_hour: Column
    second_of_minute: Column

    def seconds_since_midnight(self) -> Column:
        return (
            self.hour_of_day * 3600 + self.minute_of_hour * 60 + self.second_of_minute
        )


def is_digits(text: Column | str) -> Column:
    """Return whether ``text`` is a non-empty string of ASCII digits, or null for null input."""
    return rlike(text, lit(r"\A[0-9]++\z"))


def decode_packed_time(time: Column | str) -> TimeFields:
    """Split a packed time into its fields."""
    padded = when(is_digits(time), lpad(time, 8, "0"))
    return TimeFields(
        *(substring(padded, start, 2).cast("int") for start in (1, 3, 5, 7))
    )


def call_duration(start_time: Column | str, end_time: Column | str) -> Column:
    """Return the call duration in seconds, or null if either time is invalid.

    The day difference is included only when it is positive. Negative durations are preserved.
    """
    start = decode_packed_time(start_time)
    end = decode_packed_time(end_time)
    day_diff = greatest(end.day_index - start.day_index, lit(0))
    time_of_day_diff = end.seconds_since_midnight() - start.seconds_since_midnight()
    return (day_diff * SECONDS_PER_DAY + time_of_day_diff).cast("bigint")


def night_flag(time: Column | str) -> Column:
    """Return 0 for daytime and 1 otherwise. Null and invalid times count as night."""
    hour = decode_packed_time(time).hour_of_day
    return when(hour.between(FIRST_DAY_HOUR, LAST_DAY_HOUR), 0).otherwise(1)


def parse_day_index(date: Column) -> Column:
    """Parse one or two ASCII digits as a day index. Return null for any other input."""
    return when(date.rlike(r"\A[0-9]{1,2}\z"), date.cast("int"))


def week_of_day(day: Column) -> Column:
    """Return the week number: 1 for days 1 to 7, 2 for days 8 to 14, and so on. Day 0 is week 0."""
    return ceil(day / DAYS_PER_WEEK).cast("int")

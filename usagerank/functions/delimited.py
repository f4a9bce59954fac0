"""Column expressions for strict parsing of tab-separated lines.

Spark's CSV reader silently repairs malformed quoting and does not report why it dropped a line.
These expressions give every line a parse outcome, so that input line counts can be reconciled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import DataType

# Strings parsed as null. Matching is case-sensitive: "Null" and "na" are ordinary text.
MISSING_VALUES = ("", "NULL", "NA", "N/A", "NaN", "nan")

# Possessive quantifiers keep matching time linear and stack depth constant for any line length.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_BARE_FIELD = r'(?!")[^\t]*+'
_NEXT_FIELD = rf"\G({_QUOTED_FIELD}|{_BARE_FIELD})\t"
_INTEGER = r"\A-?[0-9]++(?:\.0)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed.

    A field that starts with a double quote must end at its closing quote and may contain tabs.
    Quotes elsewhere are literal. Most lines have no quotes and only need a plain split.
    """
    fields = regexp_extract_all(concat(line, lit("\t")), lit(_NEXT_FIELD), 1)
    is_full_match = array_join(fields, "\t") == line
    return when(~line.contains('"'), split(line, "\t")).when(is_full_match, fields)


def extract_field(fields_col: str, index: int) -> Column:
    """Extract and unquote one field of a :func:`split_fields` column, or null if it is missing."""
    field = f"get({fields_col}, {index})"
    null_literals = ", ".join(f"'{value}', '\"{value}\"'" for value in MISSING_VALUES)
    return expr(
        f"""CASE WHEN {field} IN ({null_literals}) THEN NULL
                 WHEN NOT startswith({field}, '"') THEN {field}
                 ELSE replace(substr({field}, 2, length({field}) - 2), '""', '"') END"""
    )


def parse_integer(text_col: str, integer_type: DataType) -> Column:
    """Parse a string column of ASCII digits with an optional minus sign and trailing ``.0``.

    Return null for any other input, or if the value overflows ``integer_type``.
    """
    cast_expr = f"try_cast(substring_index({text_col}, '.', 1) AS {integer_type.simpleString()})"
    return expr(f"CASE WHEN {text_col} RLIKE r'{_INTEGER}' THEN {cast_expr} END")

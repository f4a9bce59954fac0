"""Tests for text file ingestion. All input lines, valid or malformed, are synthetic."""

import itertools
import re

import pytest
from pyspark.sql.types import StringType

from tests.brute_force import split_line
from tests.sample_tables import make_edge_case_lines
from tests.support import assert_same_rows
from usagerank.functions.delimited import MISSING_VALUES
from usagerank.operators.reshape import create_small_dataframe
from usagerank.sources.inputs import TextDelivery
from usagerank.sources.schemas import ROSTER, VOICE, WA
from usagerank.sources.text import parse_lines, write_text_tables


def expected_parse(line, schema):
    """Return ``(outcome, values)`` using a reference implementation of the parsing rules."""
    line = line.removesuffix("\r")
    fields = split_line(line)
    if not line:
        return "blank", None
    if fields is None:
        return "bad_quote", None
    if len(fields) > len(schema):
        return "extra_fields", None
    values = []
    for field, text in itertools.zip_longest(schema, fields, fillvalue=""):
        if text in MISSING_VALUES or field.dataType == StringType():
            values.append(None if text in MISSING_VALUES else text)
            continue
        limit = 2**31 if field.dataType.simpleString() == "int" else 2**63
        if not re.fullmatch(r"-?[0-9]+(\.0)?", text):
            return "bad_integer", None
        values.append(int(text.removesuffix(".0")))
        if not -limit <= values[-1] < limit:
            return "bad_integer", None
    return "accepted", tuple(values)


def assert_parse_matches_reference(spark, lines, schema):
    parsed = parse_lines(
        create_small_dataframe(spark, [(line,) for line in lines], "line string"),
        schema,
    )
    expected = [(line, *expected_parse(line, schema)) for line in lines]
    assert_same_rows(parsed.accepted(), [values for _, _, values in expected if values])
    assert_same_rows(
        parsed.rejected(),
        [
            (line, outcome)
            for line, outcome, _ in expected
            if outcome not in ("accepted", "blank")
        ],
    )


@pytest.mark.parametrize("schema", [ROSTER, VOICE, WA], ids=["roster", "voice", "wa"])
def test_parses_edge_case_fields(spark, schema):
    assert_parse_matches_reference(
        spark, make_edge_case_lines(1, 3000, len(schema)), schema
    )


def test_parses_all_short_combinations_of_quotes_and_tabs(spark):
    lines = [
        "".join(parts)
        for parts in itertools.product(["", '"', "\t", "1", "\r"], repeat=6)
    ]
    assert_parse_matches_reference(spark, sorted(set(lines)), VOICE)


def test_long_fields_are_not_truncated(spark):
    lines = [
        'u\t"' + 'a""\t' * 100_000 + '"\t1',
        "u\t" + 'b"' * 100_000,
        'u\t"' + '""' * 100_000,
    ]
    assert_parse_matches_reference(spark, lines, WA)


def test_text_source_supports_custom_file_names(spark, tmp_path):
    (tmp_path / "labels.tsv").write_bytes(b"u1\t1\r\n\nu\r2\t0.0\nu3\tyes\nu4")
    quarantine_path = f"{tmp_path}/out/quarantine.parquet"
    source = TextDelivery(str(tmp_path), {"roster": "labels.tsv"})
    roster_df = source.load(spark, ["roster"], f"{tmp_path}/out").roster()
    assert_same_rows(roster_df, [("u1", 1), ("u\r2", 0), ("u4", None)])
    assert_same_rows(
        spark.read.parquet(quarantine_path), [("labels.tsv", "u3\tyes", "bad_integer")]
    )


def test_text_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    raw_lines = [("roster.txt", "\ufeffu1\t1"), ("roster.txt", "\ufeffu2\t0")]
    lines_df = create_small_dataframe(
        spark, raw_lines, "file_name string, line string"
    ).coalesce(1)
    write_text_tables(lines_df, f"{tmp_path}/in", ["roster"])
    roster_df = (
        TextDelivery(f"{tmp_path}/in")
        .load(spark, ["roster"], f"{tmp_path}/out")
        .roster()
    )
    assert_same_rows(roster_df, [("\ufeffu1", 1), ("\ufeffu2", 0)])


def test_clean_roster_excludes_duplicate_users_and_invalid_labels(spark, tmp_path):
    (tmp_path / "roster.txt").write_text("u1\t1\nu2\t0\nu2\t1\nu3\t7\n")
    source = TextDelivery(str(tmp_path), clean_roster=True)
    assert_same_rows(
        source.load(spark, ["roster"], f"{tmp_path}/out").roster(), [("u1", 1)]
    )

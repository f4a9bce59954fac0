"""Schemas for the seven inputs: a roster of labelled users and three logs per dataset split."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from usagerank.errors import InvalidInput

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Field order matches the column order in the text files.
ROSTER = _build_schema(uid=_TEXT, label=_INT)
VOICE = _build_schema(
    uid=_TEXT,
    opp_num=_TEXT,
    opp_head=_TEXT,
    opp_len=_INT,
    start_time=_TEXT,
    end_time=_TEXT,
    call_type=_INT,
    in_out=_INT,
)
SMS = _build_schema(
    uid=_TEXT,
    opp_num=_TEXT,
    opp_head=_TEXT,
    opp_len=_INT,
    start_time=_TEXT,
    in_out=_INT,
)
WA = _build_schema(
    uid=_TEXT,
    wa_name=_TEXT,
    visit_cnt=_LONG,
    visit_dura=_LONG,
    up_flow=_LONG,
    down_flow=_LONG,
    wa_type=_INT,
    date=_TEXT,
)
RAW_LINES = _build_schema(line_id=_LONG, file_name=_TEXT, line=_TEXT)

LOG_SCHEMAS = {"voice": VOICE, "sms": SMS, "wa": WA}
CHANNELS = tuple(LOG_SCHEMAS)
CONTACT_CHANNELS = ("voice", "sms")
DATASET_SPLITS = ("train", "score")
USAGE_COUNTERS = ("visit_cnt", "visit_dura", "up_flow", "down_flow")
PARTNER_COLUMNS = {"voice": "opp_num", "sms": "opp_num", "wa": "wa_name"}

_LOG_TEXT_SCHEMAS = {
    f"{channel}_{split}": schema
    for channel, schema in LOG_SCHEMAS.items()
    for split in DATASET_SPLITS
}
LOG_TABLES = tuple(_LOG_TEXT_SCHEMAS)
TEXT_SCHEMAS = {"roster": ROSTER, **_LOG_TEXT_SCHEMAS}

# Stored logs add a load_day column with the day each row was delivered.
TABLE_SCHEMAS = {
    "roster": ROSTER,
    **{
        name: StructType([*schema, StructField("load_day", _INT)])
        for name, schema in _LOG_TEXT_SCHEMAS.items()
    },
}
STORED_SCHEMAS = {**TABLE_SCHEMAS, "raw_lines": RAW_LINES}


def validate_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``InvalidInput`` if column names or types differ, ignoring order and nullability."""
    actual_cols, expected_cols = (
        {field.simpleString() for field in schema} for schema in (actual, expected)
    )
    if actual_cols != expected_cols:
        raise InvalidInput(
            f"{table_name} has the wrong schema: missing {sorted(expected_cols - actual_cols)}, "
            f"unexpected {sorted(actual_cols - expected_cols)}"
        )

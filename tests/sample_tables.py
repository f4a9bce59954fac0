"""Small test datasets. All users, numbers and malformed values are synthetic."""

from __future__ import annotations

import random

# An example small enough to verify by hand. The last field of a log row is its load_day.
EXAMPLE_TABLES = {
    "roster": [("u1", 1), ("u2", 0), ("u3", 0), ("u4", 1)],
    "voice_train": [
        ("u1", "A", "130", 11, "01080000", "01080130", 1, 0, 1),
        ("u1", "A", "130", 11, "01235930", "02000030", 1, 1, 2),
        ("u1", "A", None, 11, "3075959", "3080029", 2, 1, 3),
        ("u1", None, "100", 5, "04225959", "04230259", 1, 0, 4),
        ("u2", "B", "139", 11, "45120000", "45120000", 3, 1, 45),
    ],
    "voice_score": [
        ("u8", "C", "150", 12, "10100000", "10100010", 1, 0, 10),
        ("u9", "F", "150", 11, "10100000", "10100020", 1, 0, 10),
    ],
    "sms_train": [
        ("u1", "D", "106", 13, "02070000", 1, 2),
        ("u1", "D", "106", 13, "02080000", 1, 2),
        ("u3", "E", "135", 11, None, 0, 3),
    ],
    "sms_score": [("u8", "D", "106", 13, "06120000", 1, 6)],
    "wa_train": [
        ("u1", "x", 2, 100, 10, 1000, 0, "01", 1),
        ("u1", "x", 3, 300, 20, 2000, 0, "02", 2),
        ("u1", "y", 4, 200, 60, 6000, 1, "02", 2),
        ("u2", None, None, None, None, None, None, None, 2),
        ("u3", "z", None, 50, 5, 500, 1, "03", 3),
    ],
    "wa_score": [("u8", "x", 7, 70, 7, 700, 1, "04", 4)],
}

# Keys that expose bugs in CSV handling, trimming, case folding or UTF-16 ordering.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " pad ",
    "pad",
    "PAD",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "return\r",
    "both\r\nends",
    "tab\there",
    "#hash",
    "uid",
    "NULL",
    "\0",
    "é",
    "é",
    "～",
    "\U0001f3b2",
]

EDGE_CASE_TIMES = [
    *(None, "", "0", "7", "3075959", "01080000", "01225959", "01230000", "45246060"),
    *(
        "0102030405",
        "99999999",
        "-1",
        " 1080000",
        "1080000.0",
        "01080000\n",
        "１080000",
        "xx",
    ),
]

# Raw field values: null markers, boundary and overflowing integers, valid and malformed quoting.
EDGE_CASE_FIELDS = [
    *("", "NULL", "NA", "N/A", "NaN", "nan", "Null", "na", '""', '"NA"', " "),
    *("0", "1", "-1", "007", "3.0", '"4"', "3.00", "1.5", "+1", " 1", "1\r", "-", "１"),
    *("2147483647", "2147483648", "9223372036854775807", "9223372036854775808"),
    *(
        '"a\tb"',
        '"a""b"',
        '""""',
        'a"b',
        '"a"b',
        '"open',
        '"',
        "a\\",
        '"a\\"',
        " ",
        "u1",
    ),
]


def make_edge_case_lines(seed: int, count: int, width: int) -> list[str]:
    """Generate TSV lines of about ``width`` fields: mostly integers, with some edge-case values."""
    rng = random.Random(seed)

    def make_field() -> str:
        return (
            rng.choice(EDGE_CASE_FIELDS)
            if rng.random() < 0.25
            else str(rng.randrange(3))
        )

    def make_line() -> str:
        num_fields = rng.choice(
            [0, 1, width - 1, width, width, width, width, width + 1]
        )
        return "\t".join(make_field() for _ in range(num_fields)) + rng.choice(
            ["", "", "", "\r", "\r\r"]
        )

    return [make_line() for _ in range(count)]


def make_edge_case_rows(seed: int = 0, count: int = 300) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates and ties. One hot uid has a third of each log."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def make_uid() -> str | None:
        return "gateway" if rng.random() < 1 / 3 else pick(None, *EDGE_CASE_TEXTS)

    def make_contact_fields() -> tuple:
        counterparty = pick(None, *EDGE_CASE_TEXTS)
        return (
            make_uid(),
            counterparty,
            pick(None, "023", "23"),
            pick(None, -1, 2, 10),
            pick(*EDGE_CASE_TIMES),
        )

    def make_usage_row() -> tuple:
        counters = [pick(None, -5, -1, 0, 1, 2, 2**40) for _ in range(4)]
        date = pick(None, "", "0", "7", "08", "45", "123", "07.0", "7 ", "7\n", "??")
        return (
            make_uid(),
            pick(None, *EDGE_CASE_TEXTS),
            *counters,
            pick(None, 0, 1, 7),
            date,
        )

    row_factories = {
        "voice": lambda: (
            *make_contact_fields(),
            pick(*EDGE_CASE_TIMES),
            pick(None, 1, 10),
            pick(None, 0, 1),
        ),
        "sms": lambda: (*make_contact_fields(), pick(None, 0, 1, 2)),
        "wa": make_usage_row,
    }
    tables = {
        "roster": [
            (user, pick(0, 1)) for user in ("gateway", "silent", *EDGE_CASE_TEXTS)
        ]
    }
    for channel, make_row in row_factories.items():
        for split in ("train", "score"):
            rows = [
                (*make_row(), pick(1, 3, 8, 40, 41, 45, 46, 50)) for _ in range(count)
            ]
            null_row = ("nulls only", *[None] * (len(rows[0]) - 2), 50)
            tables[f"{channel}_{split}"] = [*rows, *rows[:20], null_row]

    widths = {name: len(rows[0]) - (name != "roster") for name, rows in tables.items()}
    lines = [
        (f"{name}.txt", line)
        for index, (name, width) in enumerate(
            {**widths, "stray": 3, "ROSTER": 2}.items()
        )
        for line in make_edge_case_lines(index, 100, width)
    ]
    tables["raw_lines"] = [(-1 - index, *line) for index, line in enumerate(lines)]
    return tables

"""DuckDB SQL equivalents of the queries in :mod:`usagerank.queries.text`."""

from pyspark.sql.types import StringType

from usagerank.queries.shared_sql import MATRICES, union_all
from usagerank.sources.schemas import TEXT_SCHEMAS

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^"\t][^\t]*|)\t'

_SPLIT_LINES = rf"""
split_lines AS (
    SELECT line_id, file_name, body, regexp_full_match(body, '(?:{_FIELD_PATTERN})*') AS well_quoted,
           [CASE WHEN t NOT IN ('', 'NULL', 'NA', 'N/A', 'NaN', 'nan') THEN t END
            FOR t IN [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                      FOR f IN regexp_extract_all(body, '{_FIELD_PATTERN}', 1)]] AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') || chr(9) AS body FROM raw_lines)
)"""


def _build_parse_table_sql(table: str) -> str:
    select_exprs, cast_failure_conditions = [], []
    for position, field in enumerate(TEXT_SCHEMAS[table], start=1):
        raw_value = value = f"fields[{position}]"
        if field.dataType != StringType():
            digits = rf"regexp_extract({raw_value}, '^(-?[0-9]+)(\.0)?$', 1)"
            value = f"try_cast({digits} AS {field.dataType.simpleString()})"
            cast_failure_conditions.append(
                f"({raw_value} IS NOT NULL AND {value} IS NULL)"
            )
        select_exprs.append(f"{value} AS {field.name}")
    names = TEXT_SCHEMAS[table].names
    return f"""
{table}_lines AS (
    SELECT line_id, file_name, {", ".join(select_exprs)},
           {" + ".join(f"({name} IS NULL)::INTEGER" for name in names)} AS null_fields,
           CASE WHEN body = chr(9) THEN 'blank'
                WHEN NOT well_quoted THEN 'bad_quote'
                WHEN len(fields) > {len(names)} THEN 'extra_fields'
                WHEN {" OR ".join(cast_failure_conditions)} THEN 'bad_integer'
                ELSE 'accepted' END AS outcome
    FROM split_lines WHERE file_name = '{table}.txt'
),
{table} AS (SELECT {", ".join(names)} FROM {table}_lines WHERE outcome = 'accepted')"""


_OUTCOMES = union_all(
    *(
        f"SELECT line_id, file_name, outcome, uid, null_fields FROM {t}_lines"
        for t in TEXT_SCHEMAS
    ),
    f"""SELECT line_id, file_name, 'unknown_file', NULL, NULL FROM raw_lines
    WHERE file_name NOT IN {tuple(f"{table}.txt" for table in TEXT_SCHEMAS)}""",
)

# The parsed-file CTEs shadow the typed tables of the same name, so later SQL reads them instead.
PARSED_FILES_CTES = f"""{_SPLIT_LINES}, {",".join(map(_build_parse_table_sql, TEXT_SCHEMAS))},
outcomes AS ({_OUTCOMES})"""


def _build_channel_union_sql(channel: str) -> str:
    return f"""WITH {PARSED_FILES_CTES}
SELECT 'train' AS side, * FROM {channel}_train UNION ALL SELECT 'score', * FROM {channel}_score"""


ROSTER_LINES = f"WITH {PARSED_FILES_CTES} FROM roster"
CALL_LINES = _build_channel_union_sql("voice")
MESSAGE_LINES = _build_channel_union_sql("sms")
USAGE_LINES = _build_channel_union_sql("wa")

ROSTER_LABEL_STATUS = f"""WITH {PARSED_FILES_CTES}
SELECT uid, line_count, status, CASE WHEN status = 'ok' THEN lowest END AS label
FROM (SELECT uid, count(*) AS line_count, min(label) AS lowest,
             CASE WHEN uid IS NULL THEN 'no_uid'
                  WHEN bool_or(label IS NULL OR label NOT IN (0, 1)) THEN 'bad_label'
                  WHEN count(DISTINCT label) = 2 THEN 'conflict'
                  WHEN count(*) > 1 THEN 'repeated'
                  ELSE 'ok' END AS status
      FROM roster GROUP BY uid)"""

LINE_COUNTS_BY_OUTCOME = f"""WITH {PARSED_FILES_CTES}
SELECT file_name, outcome, count(*) AS line_count FROM outcomes GROUP BY ALL"""

MATRIX_CELLS_FROM_TEXT = f"WITH {PARSED_FILES_CTES}, {MATRICES} FROM matrix"

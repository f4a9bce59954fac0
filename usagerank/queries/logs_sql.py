"""DuckDB SQL equivalents of the queries in :mod:`usagerank.queries.logs`."""

from usagerank.queries.shared_sql import DURATION, LOGS, time_field, union_all
from usagerank.sources.schemas import LOG_TABLES

POOLED_LOGS = f"""WITH {LOGS}
SELECT channel, side, uid, opp_num, opp_head, opp_len, start_time, end_time, call_type, in_out,
       wa_name, visit_cnt, visit_dura, up_flow, down_flow, wa_type, date, load_day
FROM (SELECT 'voice' AS channel, * FROM all_voice
      UNION ALL BY NAME SELECT 'sms' AS channel, * FROM all_sms
      UNION ALL BY NAME SELECT 'wa' AS channel, * FROM all_wa)"""

SCORING_USERS = f"WITH {LOGS} FROM scoring_users"

DECODED_TIMES = f"""WITH {LOGS}
SELECT *, {time_field("packed", 1)} AS day_index, {time_field("packed", 3)} AS hour_of_day,
       {time_field("packed", 5)} AS minute_of_hour, {time_field("packed", 7)} AS second_of_minute
FROM (SELECT 'voice_start' AS field, uid, start_time AS packed FROM all_voice
      UNION ALL SELECT 'voice_end', uid, end_time FROM all_voice
      UNION ALL SELECT 'sms_start', uid, start_time FROM all_sms)"""

CALL_DURATIONS = (
    f"WITH {LOGS} SELECT uid, start_time, end_time, duration FROM all_voice"
)

NIGHT_FLAGS = f"""WITH {LOGS}
SELECT 'voice' AS channel, uid, start_time, night FROM all_voice
UNION ALL SELECT 'sms', uid, start_time, night FROM all_sms"""


def _quality_issues_sql(table: str) -> str:
    partner_column, time_columns, min_measure = {
        "voice": ("opp_num", ("start_time", "end_time"), DURATION),
        "sms": ("opp_num", ("start_time",), "0"),
        "wa": (
            "wa_name",
            ("date",),
            "least(visit_cnt, visit_dura, up_flow, down_flow)",
        ),
    }[table.partition("_")[0]]
    has_invalid_time = " OR ".join(
        f"NOT regexp_full_match(coalesce({t}, ''), '[0-9]+')" for t in time_columns
    )
    return f"""SELECT '{table}' AS log_name, count(*) AS row_count,
       count(*) - count(uid) AS null_uid, count(*) - count({partner_column}) AS null_partner,
       count(*) FILTER ({has_invalid_time}) AS bad_time, count(*) FILTER ({min_measure} < 0) AS negative_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (load_day) FROM {table}))
       AS repeated_rows
FROM {table}"""


QUALITY_ISSUES_PER_TABLE = union_all(*map(_quality_issues_sql, LOG_TABLES))

_USER_OCCURRENCES = union_all(
    "SELECT uid, 'roster' AS source FROM roster",
    *(f"SELECT uid, '{table}' FROM {table}" for table in LOG_TABLES),
)
_ROW_COUNTS = ", ".join(
    f"count(*) FILTER (source = '{t}') AS {t}_rows" for t in LOG_TABLES
)

USER_COVERAGE = f"""
SELECT uid, label, counts.* EXCLUDE (uid),
       CASE WHEN label IS NULL THEN if(wa_score_rows > 0, 'score', 'lost')
            ELSE if(wa_score_rows > 0, 'both', 'train') END AS status
FROM (SELECT uid, {_ROW_COUNTS} FROM ({_USER_OCCURRENCES}) WHERE uid IS NOT NULL GROUP BY uid) AS counts
LEFT JOIN roster USING (uid)"""

ROWS_BY_DELAY = f"""WITH {LOGS}
SELECT DISTINCT channel, delay_days, count(*) OVER (PARTITION BY channel, delay_days) AS row_count,
       cume_dist() OVER (PARTITION BY channel ORDER BY delay_days) AS share_arrived
FROM (SELECT channel, load_day - own_day AS delay_days FROM activity WHERE own_day IS NOT NULL)"""

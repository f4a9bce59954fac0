"""DuckDB SQL for the expected output of the streaming jobs once all rows have arrived."""

from usagerank.queries.blocks_sql import PARTNER_WEIGHTS
from usagerank.queries.shared_sql import (
    LOGS,
    distinct_with_null,
    pivot_totals,
    union_all,
)
from usagerank.queries.text_sql import PARSED_FILES_CTES

LINE_OUTCOMES = f"""WITH {PARSED_FILES_CTES}
SELECT line_id, file_name, outcome, if(outcome = 'accepted', uid, NULL) AS uid,
       if(outcome = 'accepted', null_fields, NULL) AS null_fields
FROM outcomes"""

CALL_FEATURES = f"""WITH {LOGS}
SELECT uid, label, count(*) AS calls, count(*) FILTER (night = 1) AS night_calls,
       {distinct_with_null("opp_num")} AS partners, min(duration) AS dura_min,
       max(duration) AS dura_max, sum(duration)::BIGINT AS dura_sum, avg(duration) AS dura_mean,
       stddev_samp(duration) AS dura_std
FROM voice LEFT JOIN roster USING (uid) GROUP BY uid, label"""

MESSAGE_PIVOTS = f"WITH {LOGS} " + union_all(
    *(
        f"""SELECT 'sms_{name}' AS block, uid, category, total::BIGINT AS row_count
        FROM ({pivot_totals("sms", column)})"""
        for name, column in {
            "opp_len": "opp_len",
            "in_out": "in_out",
            "time": "night",
        }.items()
    )
)

TOP_SITES = f"""WITH {PARTNER_WEIGHTS}
SELECT uid, first(partner ORDER BY weight DESC, partner) AS top_site, max(weight) AS wa_max_num,
       count(*) AS sites
FROM weights WHERE channel = 'wa' GROUP BY uid"""

DAILY_ACTIVITY = f"""WITH {LOGS}
SELECT uid, coalesce(own_day, -1) AS day_index,
       count(*) FILTER (in_time AND channel = 'voice') AS calls,
       count(*) FILTER (in_time AND channel = 'sms') AS messages,
       count(*) FILTER (in_time AND channel = 'wa') AS usage_rows,
       count(*) FILTER (NOT in_time) AS set_aside
FROM (SELECT *, coalesce(load_day <= own_day + 2, false) AS in_time FROM activity) GROUP BY ALL"""

FIRST_ARRIVALS = """
SELECT uid, min(load_day) AS first_load_day FROM wa_score WHERE uid IS NOT NULL GROUP BY uid"""

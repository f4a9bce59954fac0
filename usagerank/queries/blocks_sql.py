"""DuckDB SQL equivalents of the queries in :mod:`usagerank.queries.blocks`."""

from usagerank.queries.shared_sql import (
    FEATURES,
    LOGS,
    aggregate_cells,
    distinct_with_null,
    pivot_cells,
    pivot_totals,
    summary_features,
    top_partner_cells,
    union_all,
)


def _cardinality(field: str, log: str, column: str) -> str:
    return f"""SELECT '{field}' AS field, uid, {distinct_with_null(column)} AS unique_count,
       count({column}) AS value_count
FROM {log} GROUP BY uid"""


def _category_counts(log: str, column: str) -> str:
    return f"""SELECT '{log}_{column}' AS block, uid, category, total::BIGINT AS row_count
FROM ({pivot_totals(log, column)})"""


def _statistics(prefix: str, column: str) -> str:
    return f"""stddev_samp({column}) AS {prefix}_std, max({column}) AS {prefix}_max,
       min({column}) AS {prefix}_min, median({column}::DOUBLE) AS {prefix}_median,
       avg({column}) AS {prefix}_mean, sum({column})::BIGINT AS {prefix}_sum"""


CARDINALITIES = f"WITH {LOGS} " + union_all(
    _cardinality("voice_opp_num", "voice", "opp_num"),
    _cardinality("voice_opp_head", "voice", "opp_head"),
    _cardinality("sms_opp_num", "sms", "opp_num"),
    _cardinality("sms_opp_head", "sms", "opp_head"),
    _cardinality("wa_name", "wa", "wa_name"),
)

ROWS_BY_CATEGORY = f"WITH {LOGS} " + union_all(
    _category_counts("voice", "opp_len"),
    _category_counts("voice", "call_type"),
    _category_counts("voice", "in_out"),
    _category_counts("sms", "opp_len"),
    _category_counts("sms", "in_out"),
)

VISITS_BY_TYPE = f"""WITH {LOGS}
SELECT uid, category AS wa_type, total::BIGINT AS visits
FROM ({pivot_totals("wa", "wa_type", "visit_cnt")})"""

DAY_AND_NIGHT_ROWS = f"""WITH {LOGS}
SELECT channel, uid, count(*) FILTER (night = 0) AS day_count,
       count(*) FILTER (night = 1) AS night_count
FROM contacts GROUP BY ALL"""

CALL_DURATION_STATISTICS = f"""WITH {LOGS}
SELECT uid, {_statistics("voice_dura", "duration")} FROM voice GROUP BY uid"""

USAGE_STATISTICS = f"WITH {LOGS} " + union_all(
    *(
        f"SELECT uid, '{name}' AS measure, {_statistics('value', name)} FROM wa GROUP BY uid"
        for name in ("visit_cnt", "visit_dura", "up_flow", "down_flow")
    )
)

PARTNER_WEIGHTS = f"""{LOGS},
weights AS (
    SELECT channel, uid, opp_num AS partner, count(opp_head) AS weight
    FROM contacts WHERE opp_num IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT channel, uid, wa_name, coalesce(sum(visit_cnt), 0)::BIGINT
    FROM wa WHERE wa_name IS NOT NULL GROUP BY ALL
)"""

TOP_PARTNER_ROWS = f"""WITH {PARTNER_WEIGHTS}
SELECT channel, uid, max(weight) AS max_num FROM weights WHERE channel <> 'wa' GROUP BY ALL"""

TOP_SITE_VISITS = f"""WITH {PARTNER_WEIGHTS}
SELECT uid, max(weight) AS wa_max_num FROM weights WHERE channel = 'wa' GROUP BY ALL"""

TOP_PARTNERS = f"""WITH {PARTNER_WEIGHTS}
SELECT *, (sum(weight) OVER (PARTITION BY channel, uid))::BIGINT AS total_weight FROM weights
QUALIFY row_number() OVER (PARTITION BY channel, uid ORDER BY weight DESC, partner) = 1"""

CALL_FEATURES = f"WITH {FEATURES} FROM voice_cells"
MESSAGE_FEATURES = f"WITH {FEATURES} FROM sms_cells"
USAGE_FEATURES = f"WITH {FEATURES} FROM wa_cells"

_EVENT_CELLS = union_all(
    aggregate_cells(
        "log",
        {
            "props_unique_count": distinct_with_null("props"),
            "props_count": "count(props)",
        }
        | summary_features("value", "amount"),
    ),
    pivot_cells("log", "rows", "event_type"),
    pivot_cells("log", "total", "event_type", "amount"),
    top_partner_cells("log", "max_num", "props", "sum(amount)"),
)

EVENT_FEATURES = f"""WITH log AS (
    SELECT user_id AS uid, event_type, props, CASE WHEN isfinite(value) THEN value END AS amount
    FROM events WHERE user_id IS NOT NULL
)
SELECT uid AS user_id, feature, value AS feature_value FROM ({_EVENT_CELLS})"""

"""DuckDB common table expressions (CTEs) shared by the other SQL modules."""


def time_field(column: str, start: int) -> str:
    """Build SQL to extract two digits of a packed time at the 1-based position ``start``."""
    digits = f"substr(lpad({column}, 8, '0'), {start}, 2)"
    return (
        f"(CASE WHEN regexp_full_match({column}, '[0-9]+') THEN {digits}::INTEGER END)"
    )


def _seconds_of_day(column: str) -> str:
    hours, minutes, seconds = (time_field(column, start) for start in (3, 5, 7))
    return f"({hours} * 3600 + {minutes} * 60 + {seconds})"


DURATION = f"""({_seconds_of_day("end_time")} - {_seconds_of_day("start_time")}
    + 86400 * greatest({time_field("end_time", 1)} - {time_field("start_time", 1)}, 0))::BIGINT"""
NIGHT = f"(CASE WHEN {time_field('start_time', 3)} BETWEEN 8 AND 22 THEN 0 ELSE 1 END)"

# The all_* CTEs hold every row of both dataset splits; voice, sms and wa exclude null uids.
LOGS = f"""
all_voice AS (
    SELECT *, {DURATION} AS duration, {NIGHT} AS night, {time_field("start_time", 1)} AS own_day
    FROM (SELECT 'train' AS side, * FROM voice_train UNION ALL SELECT 'score', * FROM voice_score)
),
all_sms AS (
    SELECT *, {NIGHT} AS night, {time_field("start_time", 1)} AS own_day
    FROM (SELECT 'train' AS side, * FROM sms_train UNION ALL SELECT 'score', * FROM sms_score)
),
all_wa AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9][0-9]?') THEN date::INTEGER END AS own_day
    FROM (SELECT 'train' AS side, * FROM wa_train UNION ALL SELECT 'score', * FROM wa_score)
),
voice AS (SELECT 'voice' AS channel, * FROM all_voice WHERE uid IS NOT NULL),
sms AS (SELECT 'sms' AS channel, * FROM all_sms WHERE uid IS NOT NULL),
wa AS (SELECT 'wa' AS channel, * FROM all_wa WHERE uid IS NOT NULL),
contacts AS (FROM voice UNION ALL BY NAME FROM sms),
activity AS (FROM contacts UNION ALL BY NAME FROM wa),
scoring_users AS (SELECT DISTINCT uid FROM wa_score WHERE uid IS NOT NULL)"""


def distinct_with_null(column: str) -> str:
    return f"(count(DISTINCT {column}) + (count({column}) < count(*))::INTEGER)"


def aggregate_cells(log: str, features: dict[str, str]) -> str:
    """Build a ``(uid, feature, value)`` query from aggregate expressions keyed by feature name."""
    names = ", ".join(f"'{name}'" for name in features)
    values = ", ".join(f"({expr})::DOUBLE" for expr in features.values())
    return f"""SELECT uid, unnest([{names}]) AS feature, unnest([{values}]) AS value
    FROM {log} GROUP BY uid"""


def summary_features(prefix: str, column: str) -> dict[str, str]:
    functions = {"std": "stddev_samp", "mean": "avg"}
    return {
        f"{prefix}_{statistic}": f"{functions.get(statistic, statistic)}({column}::DOUBLE)"
        for statistic in ("std", "max", "min", "median", "mean", "sum")
    }


def _pivot(log: str, column: str, value_expr: str) -> str:
    return f"""SELECT uid, category, CASE WHEN has_category THEN coalesce(total, 0) END AS total
    FROM (SELECT uid, count({column}) > 0 AS has_category,
                 unnest((SELECT list_distinct(list({column})) FROM {log})) AS category
          FROM {log} GROUP BY uid)
    LEFT JOIN (SELECT uid, {column} AS category, sum({value_expr}) AS total FROM {log} GROUP BY ALL)
    USING (uid, category)"""


def pivot_totals(log: str, column: str, value_expr: str = "1") -> str:
    """Build a ``(uid, category, total)`` query covering every observed category for each user.

    Users with no non-null category are excluded.
    """
    return f"FROM ({_pivot(log, column, value_expr)}) WHERE total IS NOT NULL"


def pivot_cells(log: str, prefix: str, column: str, value_expr: str = "1") -> str:
    return f"SELECT uid, '{prefix}_' || category, total::DOUBLE FROM ({_pivot(log, column, value_expr)})"


def top_partner_cells(log: str, name: str, partner_col: str, weight_expr: str) -> str:
    return f"""SELECT uid, '{name}', (max(weight) FILTER ({partner_col} IS NOT NULL))::DOUBLE
    FROM (SELECT uid, {partner_col}, coalesce({weight_expr}, 0) AS weight FROM {log} GROUP BY ALL)
    GROUP BY uid"""


def union_all(*selects: str) -> str:
    return "\nUNION ALL\n".join(selects)


def _contact_cells(
    log: str, pivot_cols: tuple[str, ...], extra_features: dict[str, str]
) -> str:
    fixed_features = {
        f"{log}_opp_num_unique_count": distinct_with_null("opp_num"),
        f"{log}_opp_num_count": "count(opp_num)",
        f"{log}_opp_head_unique_count": distinct_with_null("opp_head"),
    }
    return union_all(
        aggregate_cells(log, fixed_features | extra_features),
        *(pivot_cells(log, f"{log}_{column}", column) for column in pivot_cols),
        pivot_cells(log, f"{log}_time", "night"),
        top_partner_cells(log, f"{log}_max_num", "opp_num", "count(opp_head)"),
    )


def _usage_cells() -> str:
    fixed_features = {
        "wa_name_unique_count": distinct_with_null("wa_name"),
        "wa_name_count": "count(wa_name)",
    }
    for counter in ("visit_cnt", "visit_dura", "up_flow", "down_flow"):
        fixed_features |= summary_features(f"wa_{counter}", counter)
    return union_all(
        aggregate_cells("wa", fixed_features),
        top_partner_cells("wa", "wa_max_num", "wa_name", "sum(visit_cnt)"),
        pivot_cells("wa", "wa_type", "wa_type", "visit_cnt"),
    )


_CALL_DURATION_FEATURES = summary_features("voice_dura", "duration")

FEATURES = f"""{LOGS},
voice_cells AS ({_contact_cells("voice", ("opp_len", "call_type", "in_out"), _CALL_DURATION_FEATURES)}),
sms_cells AS ({_contact_cells("sms", ("opp_len", "in_out"), {})}),
wa_cells AS ({_usage_cells()}),
cells AS (FROM voice_cells UNION ALL FROM sms_cells UNION ALL FROM wa_cells)"""

_PIVOT_COLUMNS = {
    "voice_opp_len": "opp_len",
    "voice_call_type": "call_type",
    "voice_in_out": "in_out",
    "voice_time": "night",
    "sms_opp_len": "opp_len",
    "sms_in_out": "in_out",
    "sms_time": "night",
    "wa_type": "wa_type",
}

# Fixed features and pivots, in matrix column order.
_SLOTS = [
    "voice_opp_num_unique_count",
    "voice_opp_num_count",
    "voice_opp_head_unique_count",
    "voice_opp_len",
    "voice_call_type",
    "voice_in_out",
    *_CALL_DURATION_FEATURES,
    "voice_time",
    "voice_max_num",
    "sms_opp_num_unique_count",
    "sms_opp_num_count",
    "sms_opp_head_unique_count",
    "sms_opp_len",
    "sms_in_out",
    "sms_time",
    "sms_max_num",
    "wa_name_unique_count",
    "wa_name_count",
    *summary_features("wa_visit_cnt", "visit_cnt"),
    *summary_features("wa_visit_dura", "visit_dura"),
    *summary_features("wa_up_flow", "up_flow"),
    *summary_features("wa_down_flow", "down_flow"),
    "wa_max_num",
    "wa_type",
]

_CATEGORY_OCCURRENCES = union_all(
    *(
        f"SELECT '{name}' AS slot, {column} AS category, side FROM {name.partition('_')[0]}"
        for name, column in _PIVOT_COLUMNS.items()
    )
)

MATRICES = f"""{FEATURES},
slots AS (
    SELECT slot, category, if(min(side) = max(side), min(side), 'both') AS seen_in
    FROM ({_CATEGORY_OCCURRENCES}) WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT unnest({[slot for slot in _SLOTS if slot not in _PIVOT_COLUMNS]}), NULL, NULL
),
layout AS (
    SELECT (row_number() OVER (ORDER BY list_position({_SLOTS}, slot), category))::INTEGER
           AS position,
           concat_ws('_', slot, category) AS feature, category, seen_in
    FROM slots
),
matrix_users AS (
    SELECT 'train' AS side, uid, label FROM roster WHERE uid IS NOT NULL
    UNION ALL
    SELECT 'score', uid, NULL FROM scoring_users
),
matrix AS (
    SELECT side, uid, label, feature, value
    FROM (SELECT *, unnest((SELECT list(feature) FROM layout)) AS feature FROM matrix_users)
    LEFT JOIN cells USING (uid, feature)
),
design AS (
    SELECT side, uid, label, list(coalesce(value, 0) ORDER BY position) AS features,
           (count(*) - count(value))::INTEGER AS imputed
    FROM matrix JOIN layout USING (feature) GROUP BY ALL
),
training_cells AS (
    SELECT uid, label, feature, round(coalesce(value, 0), 6) AS value
    FROM matrix WHERE side = 'train'
)"""

FOLDS = """
folds AS (
    SELECT uid, label, (ntile(5) OVER (PARTITION BY label ORDER BY uid) - 1)::INTEGER AS fold
    FROM roster
)"""


def auc_by(group_cols: str, scores: str) -> str:
    """Build a query for the rank-sum AUC of ``value`` against ``label`` per group.

    The query returns the grouping columns, ``positives``, ``negatives`` and ``auc``.
    """
    return f"""SELECT {group_cols},
           count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY value)
                    + (count(*) OVER (PARTITION BY {group_cols}, value) - 1) / 2 AS mid_rank
          FROM {scores})
    GROUP BY {group_cols}"""

"""DuckDB SQL equivalents of the queries in :mod:`usagerank.queries.matrices`."""

from usagerank.queries.shared_sql import FOLDS, LOGS, MATRICES


def _with_empty_side(split: str, query: str) -> str:
    """Build SQL that runs ``query`` over the matrices, treating one split's logs as empty."""
    empty_ctes = ", ".join(
        f"{channel}_{split} AS (FROM main.{channel}_{split} WHERE false)"
        for channel in ("voice", "sms", "wa")
    )
    return f"WITH {empty_ctes}, {MATRICES} {query}"


MATRIX_CELLS = f"WITH {MATRICES} FROM matrix"
MATRIX_LAYOUT = f"WITH {MATRICES} FROM layout"
PACKED_ROWS = f"WITH {MATRICES} FROM design"

FROZEN_LAYOUT_CELLS = f"""WITH frozen AS ({_with_empty_side("score", "FROM layout")}),
scoring_cells AS ({_with_empty_side("train", "FROM cells")}),
users AS (SELECT DISTINCT uid FROM wa_score WHERE uid IS NOT NULL)
SELECT uid, position, feature, coalesce(value, 0) AS value
FROM (SELECT uid, unnest((SELECT list(feature) FROM frozen)) AS feature FROM users)
JOIN frozen USING (feature) LEFT JOIN scoring_cells USING (uid, feature)"""

COHORT_STATISTICS = f"""WITH {MATRICES}
SELECT if(side = 'score', 'score', 'label_' || label) AS cohort, feature, count(*) AS users,
       count(*) - count(value) AS null_count, stddev_samp(value) AS value_std,
       max(value) AS value_max, min(value) AS value_min, median(value) AS value_median,
       avg(value) AS value_mean
FROM matrix GROUP BY ALL"""

ROWS_BY_FOLD_AND_ROLE = f"""WITH {MATRICES}, {FOLDS}
SELECT fold, uid, if(fold = own_fold, 'holdout', 'fit') AS role, label, features
FROM (SELECT uid, fold AS own_fold, unnest([0, 1, 2, 3, 4]) AS fold FROM folds)
JOIN design USING (uid) WHERE side = 'train'"""

FEATURES_OF_ALL_USERS = f"""WITH {MATRICES}
SELECT uid, feature, value, last_load_day
FROM (SELECT uid, max(load_day) AS last_load_day,
             unnest((SELECT list(feature) FROM layout)) AS feature
      FROM activity GROUP BY uid)
LEFT JOIN cells USING (uid, feature)"""

SPARSE_CELLS = f"""WITH {LOGS},
totals AS (
    SELECT uid, rank, block, category, sum(amount)::BIGINT AS value FROM (
        SELECT uid, 1 AS rank, 'voice_opp_num' AS block, opp_num AS category, 1 AS amount FROM voice
        UNION ALL SELECT uid, 2, 'voice_opp_head', opp_head, 1 FROM voice
        UNION ALL SELECT uid, 3, 'sms_opp_num', opp_num, 1 FROM sms
        UNION ALL SELECT uid, 4, 'sms_opp_head', opp_head, 1 FROM sms
        UNION ALL SELECT uid, 5, 'wa_name', wa_name, coalesce(visit_cnt, 0) FROM wa
    ) WHERE category IS NOT NULL GROUP BY ALL
),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY rank, category) AS position FROM totals)
SELECT side, uid, label, position, block, category, value
FROM (SELECT 'train' AS side, * FROM roster UNION ALL SELECT 'score', uid, NULL FROM scoring_users)
LEFT JOIN (FROM numbered WHERE value <> 0) USING (uid)"""

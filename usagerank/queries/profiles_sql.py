"""DuckDB SQL equivalents of the queries in :mod:`usagerank.queries.profiles`."""

from usagerank.queries.shared_sql import FOLDS, LOGS, distinct_with_null

CALLS_OF_LABELLED_USERS = f"""WITH {LOGS}
FROM roster LEFT JOIN (
    SELECT uid, {distinct_with_null("opp_num")} AS partners, count(opp_num) AS partner_calls,
           sum(duration)::BIGINT AS total_seconds, median(duration::DOUBLE) AS median_seconds,
           count(*) FILTER (night = 0) AS day_calls, count(*) FILTER (night = 1) AS night_calls
    FROM voice GROUP BY uid
) USING (uid)"""

ACTIVITY_BY_WEEK = f"""WITH {LOGS}
SELECT uid, coalesce((own_day + 6) // 7, -1) AS week_index,
       count(*) FILTER (channel = 'voice') AS calls, count(*) FILTER (channel = 'sms') AS messages,
       count(*) FILTER (channel = 'wa') AS usage_rows, count(*) FILTER (night = 1) AS night_rows,
       count(DISTINCT [opp_num]) FILTER (channel = 'voice') AS call_partners,
       count(DISTINCT [opp_num]) FILTER (channel = 'sms') AS message_partners,
       count(DISTINCT [wa_name]) FILTER (channel = 'wa') AS sites,
       sum(duration)::BIGINT AS call_seconds, sum(visit_cnt)::BIGINT AS visits
FROM activity GROUP BY ALL"""

EXTERNAL_NUMBERS = f"""WITH {LOGS}
SELECT opp_num, count(*) FILTER (channel = 'voice') AS calls,
       count(*) FILTER (channel = 'sms') AS messages, count(*) FILTER (night = 1) AS night_rows,
       count(DISTINCT uid) AS users, count(DISTINCT uid) FILTER (label >= 0) AS labelled_users,
       count(DISTINCT uid) FILTER (label = 1) AS positive_users, max(user_rows) AS top_user_rows,
       median(duration::DOUBLE) AS median_seconds
FROM (SELECT *, count(*) OVER (PARTITION BY opp_num, uid) AS user_rows FROM contacts)
LEFT JOIN roster USING (uid) WHERE opp_num IS NOT NULL GROUP BY opp_num"""

SITES = f"""WITH {LOGS}
SELECT wa_name, count(*) AS row_count, count(DISTINCT uid) AS users,
       count(DISTINCT uid) FILTER (label = 1) AS positive_users, sum(visit_cnt)::BIGINT AS visits,
       median(up_flow::DOUBLE) AS up_median, median(down_flow::DOUBLE) AS down_median,
       max(coalesce(user_visits, 0))::BIGINT AS top_user_visits
FROM (SELECT *, sum(visit_cnt) OVER (PARTITION BY wa_name, uid) AS user_visits FROM wa)
LEFT JOIN roster USING (uid) WHERE wa_name IS NOT NULL GROUP BY wa_name"""

PEER_RATES = f"""WITH {LOGS}, {FOLDS},
users AS (
    SELECT unnest(['voice', 'sms', 'wa']) AS channel, uid, label, fold
    FROM folds FULL JOIN scoring_users USING (uid)
),
pairs AS (
    SELECT DISTINCT channel, uid, coalesce(opp_num, wa_name) AS partner FROM activity
    WHERE coalesce(opp_num, wa_name) IS NOT NULL
),
peers AS (
    SELECT channel, partner, fold AS peer_fold, count(*) AS size, sum(label) AS positives
    FROM pairs JOIN folds USING (uid) GROUP BY ALL
),
rated AS (
    SELECT channel, uid, partner,
           sum(positives) FILTER (peer_fold IS DISTINCT FROM fold)
           / sum(size) FILTER (peer_fold IS DISTINCT FROM fold) AS rate
    FROM pairs JOIN users USING (channel, uid) LEFT JOIN peers USING (channel, partner) GROUP BY ALL
)
SELECT channel, uid, label, fold, count(partner) AS partners, count(rate) AS rated_partners,
       avg(rate) AS mean_rate, max(rate) AS max_rate
FROM users LEFT JOIN rated USING (channel, uid) GROUP BY ALL"""

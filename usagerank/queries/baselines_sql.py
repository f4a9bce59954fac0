"""DuckDB SQL equivalents of the queries in :mod:`usagerank.queries.baselines`."""

from usagerank.queries.shared_sql import FOLDS, LOGS, auc_by

# One prediction per user, channel, bucket width and held-out fold.
_PREDICTIONS = f"""{LOGS}, {FOLDS},
users AS (FROM folds UNION ALL BY NAME FROM scoring_users),
outgoing AS (SELECT uid, channel, count(*) AS sent FROM contacts WHERE in_out = 0 GROUP BY ALL),
counted AS (
    SELECT uid, label, fold, channel, coalesce(sent, 0) AS sent,
           unnest([1, 2, 4, 8]) AS bucket_width
    FROM (SELECT *, unnest(['voice', 'sms']) AS channel FROM users)
    LEFT JOIN outgoing USING (uid, channel)
),
predictions AS (
    SELECT *, coalesce(
        sum(fit_label) OVER bucket / nullif(count(fit_label) OVER bucket, 0),
        sum(fit_label) OVER model / nullif(count(fit_label) OVER model, 0)) AS value
    FROM (SELECT *, CASE WHEN fold <> held_out THEN label END AS fit_label
          FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS held_out FROM counted))
    WINDOW model AS (PARTITION BY channel, bucket_width, held_out),
           bucket AS (PARTITION BY channel, bucket_width, held_out, sent // bucket_width)
)"""

_MEANS = """avg(value) FILTER (channel = 'voice') AS p_voice,
       avg(value) FILTER (channel = 'sms') AS p_sms"""

OUT_OF_FOLD_RATES = f"""WITH {_PREDICTIONS}
SELECT uid, label, fold, {_MEANS}
FROM predictions WHERE bucket_width = 1 AND fold = held_out GROUP BY ALL"""

MEAN_RATES = f"""WITH {_PREDICTIONS}
SELECT uid, {_MEANS} FROM predictions WHERE bucket_width = 1 AND fold IS NULL GROUP BY ALL"""

RATE_GRID_SCORES = f"""WITH {_PREDICTIONS},
aucs AS ({auc_by("channel, bucket_width, fold", "predictions WHERE fold = held_out")}),
grid (grid_index, channel, bucket_width) AS (
    VALUES (0, 'voice', 1), (1, 'voice', 2), (2, 'voice', 4), (3, 'voice', 8),
           (4, 'sms', 1), (5, 'sms', 2), (6, 'sms', 4), (7, 'sms', 8)
),
means AS (
    SELECT grid_index, channel, bucket_width, count(auc)::INTEGER AS folds_used,
           avg(auc) AS mean_auc
    FROM grid LEFT JOIN aucs USING (channel, bucket_width) GROUP BY ALL
)
SELECT *, grid_index IS NOT DISTINCT FROM (
    SELECT min(grid_index) FROM means WHERE mean_auc >= (SELECT max(mean_auc) FROM means) - 1e-9
) AS is_best
FROM means"""


def _split_gain(feature: str) -> str:
    """Build SQL for the gain of splitting a row's node at its value; null for an invalid split."""
    left_window = f"OVER (PARTITION BY node ORDER BY {feature})"
    g = f"sum(g) {left_window}"
    h = f"sum(h) {left_window}"
    return f"""CASE WHEN is_fit AND least({h}, node_h - {h}) >= 11 - 1e-10 THEN
        pow({g}, 2) / ({h} + 1) + pow(node_g - {g}, 2) / (node_h - {h} + 1)
        - pow(node_g, 2) / (node_h + 1) END AS {feature}_gain"""


def _best_split_threshold(feature: str) -> str:
    """Build SQL for the feature's lowest threshold among the highest-gain splits of a node."""
    is_best = f"{feature}_gain > 1e-6 AND {feature}_gain >= best * (1 - 1e-9)"
    return f"min({feature}) FILTER ({is_best}) OVER (PARTITION BY node)"


def _mean_loss(log_odds: str, predicate: str, over_clause: str = "") -> str:
    loss = f"users * ln(1 + exp({log_odds} * (1 - 2 * label)))"
    return f"sum({loss}) FILTER ({predicate}) {over_clause} / sum(users) FILTER ({predicate}) {over_clause}"


def _boosting_steps(fit_predicate: str, continue_predicate: str) -> str:
    """Build the ``steps`` CTE: a row per user group, tree and depth. Depth 6 adds leaf values."""
    return f"""WITH RECURSIVE {LOGS}, {FOLDS},
counted AS (
    SELECT uid, label, {fit_predicate} AS is_fit,
           count(*) FILTER (channel = 'voice' AND in_out = 0) AS sent_calls,
           count(*) FILTER (channel = 'sms' AND in_out = 0) AS sent_messages
    FROM folds LEFT JOIN contacts USING (uid) GROUP BY ALL
),
steps (sent_calls, sent_messages, label, is_fit, users, trees, depth, node, log_odds, fall) AS (
    SELECT sent_calls, sent_messages, label, is_fit, count(*), 0, 0, 1, 0::DOUBLE, 1::DOUBLE
    FROM counted GROUP BY sent_calls, sent_messages, label, is_fit
    UNION ALL
    SELECT sent_calls, sent_messages, label, is_fit, users, trees + depth // 6, (depth + 1) % 7,
           if(depth = 6, 1, 2 * node + coalesce(sent_calls > {_best_split_threshold("sent_calls")},
               sent_messages > {_best_split_threshold("sent_messages")}, false)::INTEGER),
           moved,
           if(depth = 6, {_mean_loss("log_odds", "NOT is_fit", "OVER ()")}
               - {_mean_loss("moved", "NOT is_fit", "OVER ()")}, fall)
    FROM (SELECT *, max(greatest(sent_calls_gain, sent_messages_gain)) OVER (PARTITION BY node)
                    AS best
    FROM (SELECT *, {_split_gain("sent_calls")}, {_split_gain("sent_messages")},
                 log_odds - if(depth = 6, 0.01 * node_g / (node_h + 1), 0) AS moved
    FROM (SELECT *, sum(g) OVER (PARTITION BY node) AS node_g,
                 sum(h) OVER (PARTITION BY node) AS node_h
    FROM (SELECT *, 1 / (1 + exp(-log_odds)) AS p, if(is_fit, users * (p - label), 0) AS g,
                 if(is_fit, users * p * (1 - p), 0) AS h
    FROM steps WHERE {continue_predicate}))))
)"""


BOOSTED_PROBABILITIES = f"""{_boosting_steps("true", "trees < 5")}
SELECT uid, label, 1 / (1 + exp(-log_odds)) AS prob
FROM counted JOIN steps USING (sent_calls, sent_messages, label) WHERE trees = 5"""

LOSS_AFTER_EACH_TREE = f"""{_boosting_steps("fold <> 0", "trees < 1000 AND fall >= 0.0005")}
SELECT trees AS round_index, {_mean_loss("log_odds", "is_fit")} AS fit_loss,
       {_mean_loss("log_odds", "NOT is_fit")} AS holdout_loss
FROM steps WHERE depth = 0 AND trees > 0 GROUP BY trees HAVING min(is_fit) < max(is_fit)"""

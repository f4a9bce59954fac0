"""DuckDB SQL equivalents of the queries in :mod:`usagerank.queries.validation`."""

from usagerank.queries.shared_sql import FOLDS, LOGS, MATRICES, auc_by

STRATIFIED_FOLDS = f"WITH {FOLDS} FROM folds"

AUC_BY_FEATURE_AND_FOLD = f"""WITH {MATRICES}, {FOLDS}
{auc_by("feature, fold", "training_cells JOIN folds USING (uid, label)")}"""

UPLOAD_ROC_CURVE = f"""WITH {LOGS},
scores AS (
    SELECT label, coalesce(median(up_flow::DOUBLE), 0) AS threshold
    FROM roster LEFT JOIN wa USING (uid) GROUP BY uid, label
)
SELECT DISTINCT threshold,
       (sum(label) OVER downwards)::BIGINT AS true_positives,
       (sum(1 - label) OVER downwards)::BIGINT AS false_positives,
       true_positives / nullif(sum(label) OVER (), 0) AS tpr,
       false_positives / nullif(sum(1 - label) OVER (), 0) AS fpr
FROM scores WINDOW downwards AS (ORDER BY threshold DESC)"""

TRAIN_SCORE_KS_DISTANCE = f"""WITH {MATRICES},
gaps AS (
    SELECT feature, sum(train) OVER upwards / nullif(sum(train) OVER whole, 0)
                    - sum(1 - train) OVER upwards / nullif(sum(1 - train) OVER whole, 0) AS gap
    FROM (SELECT *, (side = 'train')::INTEGER AS train FROM matrix)
    WINDOW upwards AS (PARTITION BY feature ORDER BY round(coalesce(value, 0), 6)),
           whole AS (PARTITION BY feature)
)
SELECT feature, max(abs(gap)) AS distance FROM layout LEFT JOIN gaps USING (feature) GROUP BY ALL"""

BEST_SPLITS = f"""WITH {MATRICES},
sides AS (
    SELECT DISTINCT feature, value AS threshold, count(*) OVER upwards AS left_users,
           sum(0.5::DOUBLE - label) OVER upwards AS gl, left_users / 4 AS hl,
           sum(0.5::DOUBLE - label) OVER whole - gl AS gr, count(*) OVER whole / 4 - hl AS hr
    FROM training_cells
    WINDOW upwards AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
),
gains AS (
    SELECT *, gl ^ 2 / (hl + 1) + gr ^ 2 / (hr + 1) - (gl + gr) ^ 2 / (hl + hr + 1) AS gain
    FROM sides WHERE hl >= 11 AND hr >= 11 AND gain > 1e-6
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature) * (1 - 1e-9)
)
SELECT DISTINCT ON (feature) feature, threshold, gain, left_users,
       -0.01 * gl / (hl + 1) AS left_value, -0.01 * gr / (hr + 1) AS right_value
FROM layout LEFT JOIN gains USING (feature) ORDER BY feature, threshold"""

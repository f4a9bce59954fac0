"""Target-encoded features based on the labels of other users who share a user's partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, get, lit, when

from usagerank.operators.folds import FOLDS
from usagerank.operators.skew import lookup_join
from usagerank.runtime import materialize


def peer_rates(
    users: DataFrame, log: DataFrame, partner_col: str, folds: int = FOLDS
) -> DataFrame:
    """Add ``partners``, ``rated_partners``, ``mean_rate`` and ``max_rate`` columns to ``users``.

    A partner's rate is the positive rate among the labelled users linked to it. Rates are computed
    out of fold to avoid target leakage in training. Users without a fold get rates from all labels.
    """
    pairs = materialize(
        log.select("uid", col(partner_col).alias("partner")).dropna().distinct()
    )
    labelled_pairs = materialize(lookup_join(pairs, users, ["uid"], "inner"))
    oof_rates = [avg(when(col("fold") != k, col("label"))) for k in range(folds + 1)]
    partner_rates = labelled_pairs.groupBy("partner").agg(
        array(*oof_rates).alias("rates")
    )
    rate = get("rates", coalesce("fold", lit(folds)))
    user_stats = (
        lookup_join(labelled_pairs, partner_rates, ["partner"])
        .groupBy("uid")
        .agg(
            count("*").alias("partners"),
            count(rate).alias("rated_partners"),
            avg(rate).alias("mean_rate"),
            F.max(rate).alias("max_rate"),
        )
    )
    return users.join(user_stats, "uid", "left").fillna(
        0, ["partners", "rated_partners"]
    )

"""The telecom preset: feature definitions and model stacking configuration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from usagerank.functions.packed_time import (
    call_duration,
    parse_day_index,
    decode_packed_time,
    night_flag,
)
from usagerank.learning.boosting import Boosting
from usagerank.learning.forest import RandomForest
from usagerank.learning.stacking import Stack
from usagerank.operators.blocks import (
    Cardinality,
    FeatureSpec,
    Pivot,
    Summary,
    TopPartnerCount,
    TopPartnerSum,
)
from usagerank.sources.schemas import USAGE_COUNTERS

# Names used in reports for each log's per-user row count.
ROW_COUNT_NAMES = {"voice": "calls", "sms": "messages", "wa": "usage_rows"}

# The 21 feature blocks, in matrix column order.
SPECS = {
    "voice": FeatureSpec(
        "uid",
        (
            Cardinality("voice_opp_num", "opp_num"),
            Cardinality("voice_opp_head", "opp_head", with_count=False),
            Pivot("voice_opp_len", "opp_len"),
            Pivot("voice_call_type", "call_type"),
            Pivot("voice_in_out", "in_out"),
            Summary("voice_dura", "duration"),
            Pivot("voice_time", "night"),
            TopPartnerCount("voice_max_num", "opp_num", counted="opp_head"),
        ),
    ),
    "sms": FeatureSpec(
        "uid",
        (
            Cardinality("sms_opp_num", "opp_num"),
            Cardinality("sms_opp_head", "opp_head", with_count=False),
            Pivot("sms_opp_len", "opp_len"),
            Pivot("sms_in_out", "in_out"),
            Pivot("sms_time", "night"),
            TopPartnerCount("sms_max_num", "opp_num", counted="opp_head"),
        ),
    ),
    "wa": FeatureSpec(
        "uid",
        (
            Cardinality("wa_name", "wa_name"),
            *(Summary(f"wa_{counter}", counter) for counter in USAGE_COUNTERS),
            TopPartnerSum("wa_max_num", "wa_name", summed="visit_cnt"),
            Pivot("wa_type", "wa_type", summed="visit_cnt"),
        ),
        # Gateway traffic or a corrupt counter can overflow a 64-bit sum.
        wide_sums=True,
    ),
}

# Hyperparameters for the two base models and the final model (meta-learner).
FOREST = RandomForest(trees=590, max_depth=14, min_leaf_rows=10, seed=10)
BOOSTED_TREES = Boosting(
    trees=60,
    learning_rate=0.1,
    max_depth=13,
    second_order=False,
    l2=0.0,
    min_leaf_rows=85,
    min_split_rows=590,
    rows_per_tree=0.9,
    features_per_split=15,
    max_bins=64,
    seed=10,
)
FINAL_MODEL = Boosting(
    trees=5,
    learning_rate=0.01,
    max_depth=6,
    l2=1.0,
    min_leaf_hessian=11.0,
    rows_per_tree=0.8,
    features_per_tree=0.7,
    seed=1337,
)

STACK = Stack(
    base={"p_forest": FOREST, "p_boost": BOOSTED_TREES}, final_grid=(FINAL_MODEL,)
)


def event_day(channel: str) -> Column:
    """Return the event day index for this channel's rows, or null if it cannot be parsed."""
    if channel == "wa":
        return parse_day_index(col("date"))
    return decode_packed_time("start_time").day_index


def with_time_columns(log: DataFrame) -> DataFrame:
    """Add ``night`` to calls and messages, and ``duration`` to calls."""
    if "start_time" in log.columns:
        log = log.withColumn("night", night_flag("start_time"))
    if "end_time" in log.columns:
        log = log.withColumn("duration", call_duration("start_time", "end_time"))
    return log

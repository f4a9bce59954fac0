"""Sketch-based estimates of expensive aggregates, using bounded memory per key and one shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

# 2**13 HyperLogLog buckets use at most about 8 KB and give a standard error of about 1.2%. Error
# is negligible at low cardinality, where the sketch is stored as a list.
HLL_BITS = 13

# The rank error of the approximate median is at most 0.1% of the row count.
MEDIAN_ACCURACY = 1000

# This many counters keep the count error below 0.2% of the key's row count.
TRACKED_PARTNERS = 1500


def distinct_sketch(col: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch. Values are hashed first so null and '' are counted."""
    return hll_sketch_agg(xxhash64(col), HLL_BITS)


def estimate_distinct(col: Column | str) -> Column:
    return hll_sketch_estimate(distinct_sketch(col))


def estimate_from_sketches(sketch_col: Column | str) -> Column:
    """Merge stored HyperLogLog sketches and estimate their combined distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_median(col: Column | str) -> Column:
    return percentile_approx(col, 0.5, MEDIAN_ACCURACY).cast("double")


def estimate_top_partner(
    df: DataFrame, keys: Sequence[str], partner_col: str
) -> DataFrame:
    """Return ``(keys, row_count, partner, max_estimate)`` using a frequent-items sketch.

    The sketch returns no items when no partner's count exceeds its error bound. All partners are
    then approximately tied, so the first one in sort order is used.
    """
    agg_df = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        call_function(
            "approx_top_k", F.col(partner_col), lit(1), lit(TRACKED_PARTNERS)
        ).alias("leaders"),
        F.min(partner_col).alias("first_partner"),
    )
    top_partner = get("leaders", 0)
    return agg_df.select(
        *keys,
        "row_count",
        coalesce(top_partner["item"], "first_partner").alias("partner"),
        coalesce(top_partner["count"], lit(1)).alias("max_estimate"),
    )

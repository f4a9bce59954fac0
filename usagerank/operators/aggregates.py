"""Exact per-key aggregations that handle data skew.

Distinct counts, medians and top partners depend on every row in a group, so :func:`aggregate`
uses two plans. Non-skewed keys are shuffled once, and all their measures are computed together.
Heavy (skewed) keys are never processed in a single task: their rows are pre-aggregated before each
shuffle and partitioned by value, so only fixed-size partial results are merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    lit,
    map_from_entries,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from usagerank.operators.ordering import running_totals
from usagerank.operators.reshape import column, quoted
from usagerank.operators.skew import HeavyKeys
from usagerank.runtime import materialize


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate expression with a fixed-size partial result, such as sum, min/max or moments."""

    name: str
    expression: Column


@dataclass(frozen=True)
class DistinctCount:
    """The number of distinct values in a column, counting null as a value."""

    name: str
    column: str


@dataclass(frozen=True)
class Median:
    """The exact median of the non-null values, averaging the middle two for an even count."""

    name: str
    column: str


@dataclass(frozen=True)
class TopTotal:
    """The maximum sum of ``weight`` for any non-null value of a column. Null weights count as 0."""

    name: str
    column: str
    weight: Column


@dataclass(frozen=True)
class CategoryTotals:
    """An array with the sum of ``weight`` for each category in ``values``, or 0 if it is absent.

    The array is null for a key whose category column is entirely null. Each row contributes to
    only one sum, so the per-row cost is independent of the number of categories.
    """

    name: str
    column: str
    weight: Column
    values: Sequence[Any]


Measure = MergeableAggregate | DistinctCount | Median | TopTotal | CategoryTotals


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def all_mergeable(measures: Sequence[Measure]) -> bool:
    """Return whether Spark's built-in partial aggregation is enough to handle heavy keys."""
    return all(isinstance(measure, MergeableAggregate) for measure in measures)


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    heavy_keys: HeavyKeys | None = None,
) -> DataFrame:
    """Return one row per key with the measures in the given order. Null keys are dropped.

    Pass ``heavy_keys`` to skip skew detection when they are already known. Rows with heavy keys
    may be materialized, so prune ``df`` to the required columns first.
    """
    df = drop_nulls(df, *keys)
    if not measures:
        return df.select(*keys).distinct()
    if all_mergeable(measures):
        return df.groupBy(*keys).agg(*(m.expression.alias(m.name) for m in measures))

    heavy_keys = heavy_keys or HeavyKeys.find(df, keys)
    # Measure names can come from the data, so both plans use positional column aliases.
    aliased = [
        replace(measure, name=f"_{index}") for index, measure in enumerate(measures)
    ]
    if not heavy_keys.complete:
        result_df = _aggregate_heavy_keys(df, keys, aliased)
    elif heavy_keys.hashes:
        light_df, heavy_df = heavy_keys.split(df)
        result_df = _aggregate_whole_groups(light_df, keys, aliased).unionByName(
            _aggregate_heavy_keys(heavy_df, keys, aliased)
        )
    else:
        result_df = _aggregate_whole_groups(df, keys, aliased)
    return result_df.toDF(*keys, *(measure.name for measure in measures))


def aggregate_in_stages(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Run the multi-stage plan for heavy keys. Call directly if all groups are known to be large."""
    df = drop_nulls(df, *keys)
    mergeable = [m for m in measures if isinstance(m, MergeableAggregate)]
    medians = [m for m in measures if isinstance(m, Median)]
    by_value = [
        m for m in measures if isinstance(m, DistinctCount | TopTotal | CategoryTotals)
    ]

    measure_dfs = [
        _aggregate_by_value(df, keys, name, [m for m in by_value if m.column == name])
        for name in dict.fromkeys(measure.column for measure in by_value)
    ]
    if mergeable:
        measure_dfs.append(
            df.groupBy(*keys).agg(*(m.expression.alias(m.name) for m in mergeable))
        )
    if medians:
        measure_dfs.append(_ranked_medians(df, keys, medians))
    joined_df = reduce(lambda left, right: left.join(right, list(keys)), measure_dfs)
    return joined_df.select(*keys, *(measure.name for measure in measures))


def partner_totals(
    df: DataFrame, keys: Sequence[str], partner: str, weight: Column
) -> DataFrame:
    """Sum ``weight`` per non-null key and partner, returning ``(keys, partner, weight)``."""
    return (
        drop_nulls(df, *keys, partner)
        .groupBy(*keys, column(partner).alias("partner"))
        .agg(F.sum(_null_to_zero(weight)).alias("weight"))
    )


def top_partner(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest-weight :func:`partner_totals` row for each key.

    Ties go to the partner that sorts first. ``total_weight`` and ``partners`` hold the weight sum
    and the count over all of the key's partners.
    """
    top_entry = F.min(struct(bitwise_not("weight").alias("rank"), "partner"))
    return totals_df.groupBy(*keys).agg(
        top_entry["partner"].alias("partner"),
        F.max("weight").alias("weight"),
        F.sum("weight").alias("total_weight"),
        count("*").alias("partners"),
    )


def _aggregate_heavy_keys(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate heavy keys, materializing the input if multiple stages would rescan it."""
    stages = {
        type(m) if isinstance(m, MergeableAggregate | Median) else m.column
        for m in measures
    }
    return aggregate_in_stages(
        materialize(df) if len(stages) > 1 else df, keys, measures
    )


def _aggregate_whole_groups(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate groups that are known to be small, using a single shuffle.

    A small group's rows are scattered across the input files, so map-side aggregation would only
    widen them. The narrow rows are shuffled once, and all remaining work is partition-local.
    """
    df = df.repartition(*keys)
    agg_exprs = []
    for measure in measures:
        match measure:
            case MergeableAggregate(_, expression):
                agg_expr = expression
            case DistinctCount(_, name):
                has_null = F.max(column(name).isNull().cast("bigint"))
                agg_expr = size(collect_set(column(name))) + has_null
            case Median(_, name):
                values = sort_array(collect_list(column(name).cast("double")))
                last_index = count(column(name)).cast("int") - 1
                lower = shiftright(last_index, 1)
                upper = shiftright(last_index + 1, 1)
                agg_expr = get(values, lower) / 2 + get(values, upper) / 2
            case TopTotal(total_col, name, weight) | CategoryTotals(
                total_col, name, weight, _
            ):
                total = F.sum(_null_to_zero(weight)).over(
                    Window.partitionBy(*keys, column(name))
                )
                df = df.withColumn(total_col, total)
                agg_expr = _measure_from_value_totals(measure, column(name))
        agg_exprs.append(agg_expr.alias(measure.name))
    return df.groupBy(*keys).agg(*agg_exprs)


def _aggregate_by_value(
    df: DataFrame, keys: Sequence[str], value_col: str, measures: Sequence[Measure]
) -> DataFrame:
    weighted = [
        measure for measure in measures if not isinstance(measure, DistinctCount)
    ]
    totals = [
        F.sum(_null_to_zero(measure.weight)).alias(measure.name) for measure in weighted
    ]
    per_value_df = df.groupBy(*keys, column(value_col).alias("_value")).agg(
        count("*"), *totals
    )
    agg_exprs = [
        (
            count("*").alias(measure.name)
            if isinstance(measure, DistinctCount)
            else _measure_from_value_totals(measure, col("_value")).alias(measure.name)
        )
        for measure in measures
    ]
    return per_value_df.groupBy(*keys).agg(*agg_exprs)


def _measure_from_value_totals(
    measure: TopTotal | CategoryTotals, value: Column
) -> Column:
    """Build the aggregate expression from the per-value totals in the ``measure.name`` column."""
    total = col(measure.name)
    if isinstance(measure, TopTotal):
        return F.max(when(value.isNotNull(), total))

    categories = list(map(lit, measure.values))

    def to_ordered_array(totals: Column) -> Column:
        return transform(
            array(*categories), lambda category: _null_to_zero(totals[category])
        )

    entries = collect_set(when(value.isin(*categories), struct(value, total)))
    # Wrap the map in a single-element array so it is built once instead of once per category.
    ordered_totals = transform(array(map_from_entries(entries)), to_ordered_array)[0]
    return when(count(value) > 0, ordered_totals)


def _ranked_medians(
    df: DataFrame, keys: Sequence[str], medians: Sequence[Median]
) -> DataFrame:
    """Compute exact medians from distributed cumulative counts of the distinct values.

    Nulls are kept with a count of 0, so keys with only null values still appear in the output.
    """
    values = array(*(column(median.column).cast("double") for median in medians))
    counts_df = (
        df.select(*keys, posexplode(values).alias("_measure", "_value"))
        .groupBy(*keys, "_measure", "_value")
        .agg(count("_value").alias("copies"))
    )
    ranked_df = running_totals(counts_df, [*keys, "_measure"], ["_value"], ["copies"])
    running = col("running_copies")
    total = col("total_copies")
    middle_df = ranked_df.where(
        (2 * running >= total) & (2 * (running - col("copies")) <= total)
    )

    def build_median_expr(index: int) -> Column:
        value = when(col("_measure") == index, col("_value"))
        return F.min(value) / 2 + F.max(value) / 2

    return middle_df.groupBy(*keys).agg(
        *(
            build_median_expr(index).alias(median.name)
            for index, median in enumerate(medians)
        )
    )


def _null_to_zero(weight: Column) -> Column:
    return coalesce(weight, lit(0))

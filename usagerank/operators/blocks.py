"""Feature blocks: declarative aggregations that turn an activity log into a wide feature table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    concat_ws,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, LongType, NumericType, StructType

from usagerank.errors import InvalidInput
from usagerank.operators import skew
from usagerank.operators.aggregates import (
    DistinctCount,
    Measure,
    Median,
    MergeableAggregate,
    TopTotal,
    CategoryTotals,
    aggregate,
    drop_nulls,
)
from usagerank.operators.reshape import (
    column,
    multi_column_expr,
    melt,
    quoted,
    union_all,
)
from usagerank.operators.sketches import estimate_distinct, estimate_median
from usagerank.operators.skew import HeavyKeys
from usagerank.runtime import materialize

Categories = Mapping[str, Sequence[Any]]
"""Maps each pivot name to its categories in ascending order."""

Summand = Callable[[str], Column]
"""Maps a column name to that column, cast to the type used for summation."""

# Up to this many categories, one conditional sum for each is faster than grouping by category.
MAX_CONDITIONAL_SUMS = 24

# The statistics of a summary block, in column order.
STATISTICS = ("std", "max", "min", "median", "mean", "sum")


@dataclass(frozen=True)
class Block(ABC):
    """Features derived from one log column. Feature names are prefixed with the block name."""

    name: str
    column: str

    def inputs(self) -> dict[str, bool]:
        """Map each input column to whether it must be numeric."""
        return {self.column: False}

    @abstractmethod
    def features(self, categories: Categories) -> list[str]:
        """Return the block's feature names in output order."""

    @abstractmethod
    def measures(self, categories: Categories, summand: Summand) -> list[Measure]:
        """Return the measures that compute the block's features."""


@dataclass(frozen=True)
class Cardinality(Block):
    """The distinct count, counting null as a value, and optionally the non-null count."""

    with_count: bool = True
    estimate: bool = False
    """Approximate the distinct count with a sketch."""

    def features(self, categories: Categories) -> list[str]:
        suffixes = ["unique_count", "count"] if self.with_count else ["unique_count"]
        return [f"{self.name}_{suffix}" for suffix in suffixes]

    def measures(self, categories: Categories, summand: Summand) -> list[Measure]:
        distinct_name, *count_names = self.features(categories)
        return [
            (
                MergeableAggregate(
                    distinct_name, estimate_distinct(column(self.column))
                )
                if self.estimate
                else DistinctCount(distinct_name, self.column)
            ),
            *(
                MergeableAggregate(name, F.count(column(self.column)))
                for name in count_names
            ),
        ]


@dataclass(frozen=True)
class Pivot(Block):
    """The row count, or the sum of ``summed``, for each category.

    Empty cells are 0, except for keys with no non-null category, whose cells are all null.
    """

    summed: str | None = None

    def inputs(self) -> dict[str, bool]:
        return {self.column: False, **({self.summed: True} if self.summed else {})}

    def features(self, categories: Categories) -> list[str]:
        return [f"{self.name}_{category}" for category in categories[self.name]]

    def measures(self, categories: Categories, summand: Summand) -> list[Measure]:
        category = column(self.column)
        amount = self.amount(summand)
        if len(categories[self.name]) > MAX_CONDITIONAL_SUMS:
            return [
                CategoryTotals(self.name, self.column, amount, categories[self.name])
            ]
        default = when(category.isNotNull(), 0)
        return [
            MergeableAggregate(
                name, F.sum(when(category == value, amount).otherwise(default))
            )
            for name, value in zip(self.features(categories), categories[self.name])
        ]

    def amount(self, summand: Summand) -> Column:
        """Return a row's contribution to its category total."""
        return coalesce(summand(self.summed), lit(0)) if self.summed else lit(1)

    def own_table(
        self, wide_df: DataFrame, key: str, categories: Categories
    ) -> DataFrame:
        """Select the key and this pivot's columns, for keys with a non-null category.

        Missing cells in ``wide_df`` must already be filled; see :meth:`fill_gaps`.
        """
        pivot_cols = list(map(quoted, self.features(categories)))
        has_category = f"{pivot_cols[0]} IS NOT NULL" if pivot_cols else "false"
        return wide_df.where(has_category).selectExpr(quoted(key), *pivot_cols)

    def long_form(
        self, wide_df: DataFrame, key: str, categories: Categories
    ) -> DataFrame:
        """Unpivot :meth:`own_table` to ``(key, category, total)``.

        Categories and totals must be integers.
        """
        columns_sql = ", ".join(map(quoted, self.features(categories)))
        categories_sql = (
            f"CAST(array({', '.join(map(str, categories[self.name]))}) AS array<int>)"
        )
        return (
            self.own_table(wide_df, key, categories)
            .selectExpr(
                quoted(key), f"CAST(array({columns_sql}) AS array<bigint>) AS _cells"
            )
            .selectExpr(quoted(key), "posexplode_outer(_cells) AS (_index, total)")
            .selectExpr(quoted(key), f"{categories_sql}[_index] AS category", "total")
        )

    def fill_gaps(self, wide_df: DataFrame, categories: Categories) -> DataFrame:
        """Fill nulls with 0 for categories discovered after a row was computed."""
        pivot_cols = {name: column(name) for name in self.features(categories)}
        fill_value = when(coalesce(*pivot_cols.values(), lit(None)).isNotNull(), 0)
        filled_cols = {name: coalesce(col, "_zero") for name, col in pivot_cols.items()}
        return (
            wide_df.withColumn("_zero", fill_value)
            .withColumns(filled_cols)
            .drop("_zero")
        )


@dataclass(frozen=True)
class Summary(Block):
    """Six summary statistics over the non-null values.

    All are null if there are no such values. ``std`` is the sample standard deviation.
    """

    estimate: bool = False
    """Approximate the median with a sketch."""

    def inputs(self) -> dict[str, bool]:
        return {self.column: True}

    def features(self, categories: Categories) -> list[str]:
        return [f"{self.name}_{statistic}" for statistic in STATISTICS]

    def measures(self, categories: Categories, summand: Summand) -> list[Measure]:
        value = column(self.column)
        total = F.sum(summand(self.column))
        mergeable = {
            "std": stddev_samp(value),
            "max": F.max(value),
            "min": F.min(value),
            "mean": try_divide(total.cast("double"), F.count(value)),
            "sum": total,
        }
        if self.estimate:
            mergeable["median"] = estimate_median(value)
        return [
            (
                MergeableAggregate(name, mergeable[statistic])
                if statistic in mergeable
                else Median(name, self.column)
            )
            for name, statistic in zip(self.features(categories), STATISTICS)
        ]


@dataclass(frozen=True)
class TopPartnerCount(Block):
    """The maximum per-partner count of non-null ``counted`` values, or null with no partners."""

    counted: str

    def inputs(self) -> dict[str, bool]:
        return {self.column: False, self.counted: False}

    def features(self, categories: Categories) -> list[str]:
        return [self.name]

    def measures(self, categories: Categories, summand: Summand) -> list[Measure]:
        return [
            TopTotal(
                self.name, self.column, column(self.counted).isNotNull().cast("int")
            )
        ]


@dataclass(frozen=True)
class TopPartnerSum(Block):
    """The maximum per-partner sum of ``summed``, or null with no partners."""

    summed: str

    def inputs(self) -> dict[str, bool]:
        return {self.column: False, self.summed: True}

    def features(self, categories: Categories) -> list[str]:
        return [self.name]

    def measures(self, categories: Categories, summand: Summand) -> list[Measure]:
        return [TopTotal(self.name, self.column, summand(self.summed))]


OPERATORS: dict[str, type[Block]] = {
    "cardinality": Cardinality,
    "pivot": Pivot,
    "summary": Summary,
    "top_partner_count": TopPartnerCount,
    "top_partner_sum": TopPartnerSum,
}


@dataclass(frozen=True)
class FeatureSpec:
    """A log's grouping key and the feature blocks to compute for each group."""

    key: str
    blocks: tuple[Block, ...]
    wide_sums: bool = False
    """Sum 64-bit integers as exact decimals to avoid overflow, and return the sums as doubles."""

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> FeatureSpec:
        """Build from ``{"key": ..., "blocks": [{"operator": ..., "name": ..., ...}]}``."""
        blocks = []
        for entry in config["blocks"]:
            arguments = dict(entry)
            operator = arguments.pop("operator", None)
            if operator not in OPERATORS:
                raise InvalidInput(
                    f"unknown operator {operator!r}; known are {list(OPERATORS)}"
                )
            try:
                blocks.append(OPERATORS[operator](**arguments))
            except TypeError as error:
                raise InvalidInput(
                    f"bad arguments in block {entry}: {error}"
                ) from error
        return cls(config["key"], tuple(blocks))

    @property
    def pivots(self) -> list[Pivot]:
        return [block for block in self.blocks if isinstance(block, Pivot)]

    @property
    def columns(self) -> list[str]:
        """The log columns that the spec reads."""
        names = (name for block in self.blocks for name in block.inputs())
        return list(dict.fromkeys([self.key, *names]))

    def only(self, *names: str) -> FeatureSpec:
        """Return a copy of the spec with only the named blocks."""
        by_name = {block.name: block for block in self.blocks}
        return replace(self, blocks=tuple(by_name[name] for name in names))

    def features(self, categories: Categories) -> list[str]:
        return [name for block in self.blocks for name in block.features(categories)]

    def check(self, schema: StructType) -> None:
        """Validate the spec against a log schema, raising ``InvalidInput`` on failure."""
        if not self.blocks:
            raise InvalidInput("a feature spec needs at least one block")
        required = [
            (self.key, False),
            *(item for b in self.blocks for item in b.inputs().items()),
        ]
        for name, must_be_numeric in required:
            if name not in schema.names:
                raise InvalidInput(
                    f"unknown column {name!r}; the log has {schema.names}"
                )
            if must_be_numeric and not isinstance(schema[name].dataType, NumericType):
                raise InvalidInput(f"column {name!r} is not numeric")
        _require_unique("block", [block.name for block in self.blocks])

    def find_categories(self, df: DataFrame) -> Categories:
        return (
            self._discover(self._usable_rows(df), find_heavy=False)[0]
            if self.pivots
            else {}
        )

    def discover(self, df: DataFrame) -> tuple[Categories, HeavyKeys]:
        """Find the pivot categories and heavy keys for :meth:`compute` in a single pass."""
        return self._discover(self._usable_rows(df), find_heavy=True)

    def other_categories(
        self, df: DataFrame, known_categories: Categories
    ) -> DataFrame:
        """Return ``(block, category, row_count)`` for unknown categories, at any cardinality."""
        unknown = [
            when(
                ~column(pivot.column).isin(*known_categories[pivot.name]),
                column(pivot.column),
            )
            for pivot in self.pivots
        ]
        return (
            self._usable_rows(df)
            .select(
                *(
                    category.alias(pivot.name)
                    for category, pivot in zip(unknown, self.pivots)
                )
            )
            .unpivot([], None, "block", "category")
            .dropna()
            .groupBy("block", "category")
            .agg(F.count("*").alias("row_count"))
        )

    def compute(
        self,
        df: DataFrame,
        categories: Categories | None = None,
        heavy_keys: HeavyKeys | None = None,
    ) -> DataFrame:
        """Return one row per non-null key, with the key followed by the features in order.

        Pivots produce one column per entry in ``categories``, which defaults to all categories in
        the log. Rows in other categories get no pivot column but contribute to all other features.
        The log is scanned once to find categories and heavy keys, once to aggregate it, and once
        more if there are heavy keys.
        """
        valid_df = self._usable_rows(df)
        if categories is None and self.pivots:
            categories, detected_keys = self._discover(
                valid_df, find_heavy=heavy_keys is None
            )
            heavy_keys = heavy_keys or detected_keys
        features = self.features(categories)
        _require_unique("feature", [self.key, *features])

        declared = [
            m for b in self.blocks for m in b.measures(categories, self._summand(df))
        ]
        measures = [
            replace(measure, name=f"_{index}") for index, measure in enumerate(declared)
        ]
        agg_df = aggregate(valid_df, [self.key], measures, heavy_keys)
        exprs = []
        for measure, (name, dtype) in zip(measures, agg_df.dtypes[1:]):
            template = "double({})" if self.wide_sums and "decimal" in dtype else "{}"
            if isinstance(measure, CategoryTotals):
                exprs += [
                    template.format(f"{name}[{i}]") for i in range(len(measure.values))
                ]
            else:
                exprs.append(template.format(name))
        if any(isinstance(measure, CategoryTotals) for measure in measures):
            return agg_df.selectExpr(
                quoted(self.key), multi_column_expr(exprs, features)
            )
        return agg_df.selectExpr(quoted(self.key), *exprs).toDF(self.key, *features)

    def cells(self, df: DataFrame) -> DataFrame:
        """Return the features of :meth:`compute` in long format: ``(key, feature, value)``.

        Categories are never pivoted or collected to the driver, so any cardinality is supported.
        """
        valid_df, feature_dfs = self._usable_rows(df), []
        non_pivot_spec = replace(
            self, blocks=tuple(b for b in self.blocks if b not in self.pivots)
        )
        if non_pivot_spec.blocks:
            feature_dfs.append(melt(non_pivot_spec.compute(df), [self.key]))
        if self.pivots:
            totals_df = materialize(self._pivot_totals(valid_df))
            feature = concat_ws("_", "block", "category").alias("feature")
            names_df = (
                totals_df.select("block", "category")
                .dropna()
                .distinct()
                .groupBy(feature)
                .count()
            )
            is_reserved = F.col("feature").isin(self.key, *non_pivot_spec.features({}))
            if duplicate := names_df.where((F.col("count") > 1) | is_reserved).first():
                raise InvalidInput(f"repeated feature names: {[duplicate['feature']]}")
            dense_df = complete_pivots(totals_df).select("key", feature, "total")
            feature_dfs.append(dense_df.toDF(self.key, "feature", "value"))
        return union_all(feature_dfs)

    def _pivot_totals(self, df: DataFrame) -> DataFrame:
        """Return ``(key, category, block, total)`` for observed categories, including null."""

        def sum_by_column(name: str) -> DataFrame:
            totals = [
                struct(
                    lit(pivot.name).alias("block"),
                    F.sum(pivot.amount(self._summand(df)))
                    .cast("double")
                    .alias("total"),
                )
                for pivot in self.pivots
                if pivot.column == name
            ]
            keys = column(self.key).alias("key"), column(name).cast("string").alias(
                "category"
            )
            return df.groupBy(*keys).agg(inline(array(*totals)))

        return union_all(
            map(sum_by_column, dict.fromkeys(pivot.column for pivot in self.pivots))
        )

    def _discover(
        self, df: DataFrame, find_heavy: bool
    ) -> tuple[Categories, HeavyKeys]:
        """Find all pivot categories and, optionally, the heavy keys in a single pass."""
        names = list(dict.fromkeys(pivot.column for pivot in self.pivots))
        probe, min_hits = HeavyKeys.probe(df, [self.key])
        probed_df = df.withColumn(
            "_hash", probe if find_heavy else lit(None).cast("long")
        )
        columns = [column(name) for name in (*names, "_hash")]
        is_category = isnull("_hash")
        # Only the heavy keys are ranked together. Each category gets its own window partition.
        window = Window.partitionBy(is_category, *columns[:-1])
        rank_window = window.orderBy(desc("_rows"), "_hash")
        collected_rows = (
            probed_df.groupingSets([[col] for col in columns], *columns)
            .agg(F.count("*").alias("_rows"))
            .where(is_category | (F.col("_rows") >= min_hits))
            .withColumn("_place", row_number().over(rank_window))
            .where(is_category | (F.col("_place") <= skew.MAX_HEAVY_KEYS + 1))
            .collect()
        )
        collected_rows.sort(key=lambda row: row["_place"])

        def get_values(name: str) -> list:
            return [row[name] for row in collected_rows if row[name] is not None]

        categories = {
            pivot.name: sorted(get_values(pivot.column)) for pivot in self.pivots
        }
        return categories, HeavyKeys.of([self.key], get_values("_hash"))

    def _summand(self, df: DataFrame) -> Summand:
        upcast = {
            f.name
            for f in df.schema
            if self.wide_sums and isinstance(f.dataType, LongType)
        }
        return lambda name: (
            column(name).cast("decimal(28,0)") if name in upcast else column(name)
        )

    def _usable_rows(self, df: DataFrame) -> DataFrame:
        """Select the required columns, replace NaN and infinity with null, and drop null keys."""
        self.check(df.schema)
        df = df.select(*map(column, self.columns))
        # Adding zero normalises -0.0 to 0.0, so both fall into the same category.
        finite_cols = {
            field.name: when(
                F.abs(column(field.name)) < float("inf"), column(field.name) + 0
            )
            for field in df.schema
            if isinstance(field.dataType, FloatType | DoubleType)
        }
        return drop_nulls(df.withColumns(finite_cols), self.key)


def complete_pivots(totals_df: DataFrame) -> DataFrame:
    """Densify ``(key, block, category, total)`` so each key has every category of its blocks.

    Missing totals are filled with 0, or with null if the key has no non-null category in the block.
    """
    categories_df = materialize(
        totals_df.select("block", "category").dropna().distinct()
    )
    if categories_df.count() <= skew.MAX_BROADCAST_ROWS:
        categories_df = broadcast(categories_df)
    fill_value = when(F.count("category") > 0, 0).alias("gap")
    return (
        totals_df.groupBy("key", "block")
        .agg(fill_value)
        .join(categories_df, "block")
        .join(totals_df, ["key", "block", "category"], "left")
        .select("key", "block", "category", coalesce("total", "gap").alias("total"))
    )


def _require_unique(kind: str, names: Sequence[str]) -> None:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise InvalidInput(f"repeated {kind} names: {duplicates}")

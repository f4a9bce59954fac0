"""Distributed ranks and running totals over groups of any size.

A window partitioned by group processes each group in a single task. To avoid this, rows are first
range-partitioned into evenly sized partitions. Window functions run within each partition, and the
totals of the preceding partitions are then added as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from usagerank.runtime import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_W`` and ``total_W`` for each weight column W.

    ``running_W`` is the cumulative sum within the group, including the current row. Group columns
    must be non-null, and ``order_by`` must be unique within a group, so aggregate ties first.
    """
    # Range boundaries are sampled. Materialize the partitions so that all downstream stages and
    # their retries see the same boundaries.
    ranged_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {"_range": spark_partition_id(), "_everything": lit(0)}
        )
    )
    group_cols = list(group_cols) or ["_everything"]
    keys = ["_range", *group_cols]

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        ranged_df.groupBy(*keys)
        .agg(*(F.sum(w).alias(w) for w in weight_cols))
        .select(
            *keys,
            *(
                F.sum(w).over(preceding_window).alias(f"_before_{w}")
                for w in weight_cols
            ),
            *(F.sum(w).over(group_window).alias(f"total_{w}") for w in weight_cols),
        )
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = ranged_df.withColumns(
        {f"_within_{w}": F.sum(w).over(window) for w in weight_cols}
    )
    # The window has already sorted the rows for a sort-merge join. Without the hint, Spark may get
    # their size statistics before those of the offsets and broadcast every row through the driver.
    return partial_df.join(offsets_df.hint("merge"), keys).select(
        *df.columns,
        *(
            (col(f"_within_{w}") + coalesce(f"_before_{w}", lit(0))).alias(
                f"running_{w}"
            )
            for w in weight_cols
        ),
        *(f"total_{w}" for w in weight_cols),
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_size``."""
    weighted_df = df.withColumn("rows", lit(1))
    return (
        running_totals(weighted_df, group_cols, order_by, ["rows"])
        .withColumnsRenamed({"running_rows": "position", "total_rows": "group_size"})
        .drop("rows")
    )

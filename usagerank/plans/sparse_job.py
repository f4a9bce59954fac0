"""Build sparse matrices with one column per partner, number prefix and site."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit

from usagerank.operators.aggregates import drop_nulls
from usagerank.operators.ordering import with_position
from usagerank.operators.reshape import union_all
from usagerank.operators.skew import lookup_join
from usagerank.plans.features import union_rosters
from usagerank.runtime import map_concurrently, materialize
from usagerank.sources.inputs import Inputs, Source, open_inputs
from usagerank.sources.schemas import CHANNELS, DATASET_SPLITS
from usagerank.sources.tables import table_path, write_table

# Maps each feature block to its (channel, category column), in matrix column order.
BLOCKS = {
    "voice_opp_num": ("voice", "opp_num"),
    "voice_opp_head": ("voice", "opp_head"),
    "sms_opp_num": ("sms", "opp_num"),
    "sms_opp_head": ("sms", "opp_head"),
    "wa_name": ("wa", "wa_name"),
}


@dataclass(frozen=True)
class SparseFiles:
    """Output paths of the column index and the training and scoring matrices."""

    folder: str

    @property
    def columns(self) -> str:
        """Path to the column index ``(position, block, category)``, with 1-based positions."""
        return table_path(self.folder, "columns")

    def matrix(self, side: str) -> str:
        """Path to non-zero cells by ``uid`` and ``position``. Users with none get one null cell."""
        return table_path(self.folder, f"{side}_matrix")

    def cells(self, spark: SparkSession) -> DataFrame:
        """Read the cells of both matrices, joined with their block and category."""
        column_index = spark.read.parquet(self.columns)
        cells = union_rosters(
            *(spark.read.parquet(self.matrix(side)) for side in DATASET_SPLITS)
        )
        joined_df = lookup_join(
            cells, column_index, ["position"], table_size=column_index.count()
        )
        return joined_df.select(
            "side", "uid", "label", "position", "block", "category", "value"
        )


def run_sparse_job(spark: SparkSession, source: Source, output_dir: str) -> SparseFiles:
    """Write both matrices from the combined logs, overwriting any existing outputs.

    Each cell holds a user's call or message count for a category, or their total visits to a site.
    Category indexing is distributed, so there is no limit on the number of categories.
    """
    inputs = open_inputs(spark, source, output_dir)
    outputs = SparseFiles(output_dir)
    totals = materialize(
        union_all(_block_totals(inputs, channel) for channel in CHANNELS)
    )
    block_order = array_position(lit(list(BLOCKS)), col("block"))
    categories = totals.select("block", "category").distinct()
    indexed_categories = with_position(categories, [block_order, "category"])
    write_table(
        indexed_categories.select("position", "block", "category"), outputs.columns
    )
    column_index = spark.read.parquet(outputs.columns)

    nonzero_df = totals.where(col("value") != 0)
    indexed_df = lookup_join(
        nonzero_df, column_index, ["block", "category"], table_size=column_index.count()
    )
    cells = materialize(indexed_df.select("uid", "position", "value"))
    rosters = {
        "train": drop_nulls(inputs.roster(), "uid"),
        "score": inputs.scoring_roster(),
    }

    def write_matrix(side: str) -> None:
        # Spark can split skewed partitions of cells in an inner join, but not in a left join.
        unmatched_users = rosters[side].join(
            cells.select("uid").distinct(), "uid", "left_anti"
        )
        matrix = union_all([rosters[side].join(cells, "uid"), unmatched_users])
        write_table(matrix, outputs.matrix(side))

    map_concurrently(spark, write_matrix, DATASET_SPLITS)
    return outputs


def _block_totals(inputs: Inputs, channel: str) -> DataFrame:
    """Aggregate one channel's log into ``(uid, block, category, value)`` rows."""
    block_cols = [
        col(name).alias(block)
        for block, (log, name) in BLOCKS.items()
        if log == channel
    ]
    visits = coalesce("visit_cnt", lit(0)).cast("decimal(28,0)")
    return (
        inputs.user_log(channel)
        .withColumn("amount", visits if channel == "wa" else lit(1))
        .unpivot(["uid", "amount"], block_cols, "block", "category")
        .dropna()
        .groupBy("uid", "block", "category")
        .agg(F.sum("amount").cast("bigint").alias("value"))
    )

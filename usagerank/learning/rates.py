"""A baseline model that predicts the positive rate among users in the same bucket of one column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    try_divide,
)

from usagerank.learning.base import NO_FOLD, FittedModels, Learner
from usagerank.operators.skew import lookup_join
from usagerank.runtime import materialize
from usagerank.sources import files
from usagerank.sources.tables import write_table


@dataclass(frozen=True)
class RateModel(Learner):
    """Learns the positive rate of users bucketed by ``floor(column / bucket_width)``."""

    column: str
    bucket_width: int = 1

    def bucket(self) -> Column:
        return floor(col(self.column) / self.bucket_width)

    def fit(self, rows: DataFrame, held_out: Sequence[int] = (NO_FOLD,)) -> RateTables:
        """Compute the per-bucket rates for all folds from a single aggregation."""
        is_training = [
            lit(True) if fold == NO_FOLD else col("fold") != fold for fold in held_out
        ]
        model_indices = range(len(held_out))
        counts_df = materialize(
            rows.groupBy(self.bucket().alias("_bucket")).agg(
                *(count_if(is_training[i]).alias(f"users_{i}") for i in model_indices),
                *(
                    count_if(is_training[i] & (col("label") == 1)).alias(f"hits_{i}")
                    for i in model_indices
                ),
            )
        )
        overall_rate_exprs = (
            try_divide(F.sum(f"hits_{i}"), F.sum(f"users_{i}")) for i in model_indices
        )
        num_buckets, *overall_rates = counts_df.agg(
            count("*"), *overall_rate_exprs
        ).first()
        bucket_rates = array(
            *(try_divide(f"hits_{i}", f"users_{i}") for i in model_indices)
        )
        rates_df = counts_df.select("_bucket", bucket_rates.alias("_rates"))
        return RateTables(tuple(held_out), self, rates_df, num_buckets, overall_rates)


@dataclass(frozen=True)
class RateTables(FittedModels):
    """Positive rates per bucket. Unseen buckets fall back to the overall training rate."""

    kind = "rates"

    held_out: tuple[int, ...]
    settings: RateModel
    table: DataFrame
    buckets: int
    overall: Sequence[float | None]

    def score_each(self, rows: DataFrame, output_column: str) -> DataFrame:
        bucketed_df = rows.withColumn("_bucket", self.settings.bucket())
        joined_df = lookup_join(
            bucketed_df, self.table, ["_bucket"], table_size=self.buckets
        )
        rates = (
            coalesce(col("_rates")[model_index], lit(overall_rate))
            for model_index, overall_rate in enumerate(self.overall)
        )
        return joined_df.select(*rows.columns, array(*rates).alias(output_column))

    def save(self, spark: SparkSession, folder: str) -> None:
        write_table(self.table, files.join(folder, "rates"))
        metadata = {
            "held_out": self.held_out,
            "settings": asdict(self.settings),
            "buckets": self.buckets,
            "overall": self.overall,
        }
        files.write_json(spark, files.join(folder, "models.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RateTables:
        metadata = files.read_json(spark, files.join(folder, "models.json"))
        return cls(
            tuple(metadata["held_out"]),
            RateModel(**metadata["settings"]),
            spark.read.parquet(files.join(folder, "rates")),
            metadata["buckets"],
            metadata["overall"],
        )

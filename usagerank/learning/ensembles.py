"""Fitted forests and boosted models: scoring, feature importance and persistence."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    arrow_udf,
    get,
    lit,
    size,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from usagerank.learning.base import FittedModels
from usagerank.learning.batches import rebatch, to_matrix
from usagerank.learning.binning import Binning
from usagerank.learning.columns import BinColumns
from usagerank.learning.tree_files import (
    TreeFile,
    iter_tree_groups,
    required_file_count,
    from_table,
    read_range_partitioned,
    list_tree_files,
    to_table,
)
from usagerank.learning.trees import Trees, sigmoid
from usagerank.operators.reshape import column
from usagerank.runtime import map_concurrently, materialize, new_run_dir
from usagerank.shipping import distribute_package
from usagerank.sources import files
from usagerank.sources.tables import write_table

# Maximum size of the trees held by one scoring task. Larger models are applied in multiple passes.
MAX_SHARE_BYTES = 64 << 20

# File-backed trees are read once per batch of this many rows.
ROWS_PER_READING = 100_000


class Ensemble(NamedTuple):
    """A tree ensemble. Forests average leaf values; boosting adds them to the base log-odds."""

    binning: Binning
    groups: Sequence[Trees] | Sequence[TreeFile]
    base_log_odds: float | None
    gains: Sequence[float]
    """Total split gain for each binned column."""

    @property
    def tree_weight(self) -> float:
        return (
            1.0
            if self.base_log_odds is not None
            else 1 / sum(t.size for t in self.groups)
        )

    @property
    def file_count(self) -> int:
        """Number of tree files, or 0 if the trees are in memory."""
        return sum(isinstance(group, TreeFile) for group in self.groups)


@dataclass(frozen=True)
class TreeModels(FittedModels):
    """Fitted tree ensembles that score rows in Arrow batches."""

    kind = "trees"

    held_out: tuple[int, ...]
    models: Sequence[Ensemble]

    def score_each(self, rows: DataFrame, output: str) -> DataFrame:
        return self._score(rows, output, lit(None).cast("int"))

    def score_out_of_fold(self, rows: DataFrame, output: str = "prob") -> DataFrame:
        model_index = (
            array_position(lit(list(self.held_out)), F.col("fold")) - 1
        ).cast("int")
        return self._score(rows, output, model_index).withColumn(
            output, get(output, model_index)
        )

    def shares(self) -> Iterator[list[Ensemble]]:
        """Yield the trees in order, as size-bounded shards that hold a partial copy of each model."""
        shard = [model._replace(groups=[]) for model in self.models]
        shard_bytes = 0
        for index, model in enumerate(self.models):
            for trees in model.groups:
                if shard_bytes and shard_bytes + trees.nbytes > MAX_SHARE_BYTES:
                    yield shard
                    shard = [model._replace(groups=[]) for model in self.models]
                    shard_bytes = 0
                shard[index].groups.append(trees)
                shard_bytes += trees.nbytes
        yield shard

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add columns for per-feature ``contributions``, the ``baseline`` and their sum, ``score``.

        The score is the models' mean probability for a forest, or mean log-odds for boosting. Each
        split on a row's decision path attributes the change in the tree's mean output to its feature.
        """
        weights = [model.tree_weight / len(self.models) for model in self.models]
        baseline = sum(
            (model.base_log_odds or 0) / len(self.models)
            + weight * sum(trees.root_total for trees in model.groups)
            for model, weight in zip(self.models, weights)
        )
        add_fn = partial(_add_contributions, weights)
        rows, last_shard, sums = self._all_but_last_share(
            rows, "contributions", size("features"), add_fn
        )
        return add_fn(rows, "contributions", last_shard, sums).withColumns(
            {
                "baseline": lit(baseline),
                "score": aggregate(
                    "contributions", lit(baseline), lambda acc, x: acc + x
                ),
            }
        )

    def _score(self, rows: DataFrame, output: str, only: Column) -> DataFrame:
        """Add per-model probabilities. Where ``only`` is non-null, only that index is valid."""
        add_fn = partial(_add_leaves, only)
        rows, last_shard, sums = self._all_but_last_share(
            rows, output, lit(len(self.models)), add_fn
        )
        links = [(model.tree_weight, model.base_log_odds) for model in self.models]
        return add_fn(rows, output, last_shard, sums, links)

    def _all_but_last_share(
        self,
        rows: DataFrame,
        output: str,
        width: Column,
        add_fn: Callable[..., DataFrame],
    ) -> tuple[DataFrame, list[Ensemble], Column]:
        """Apply ``add_fn`` to all but the last shard. Return the rows, last shard and partial sums.

        The sums are materialized between shards so that no task holds two shards at once.
        """
        distribute_package(rows.sparkSession)
        *earlier_shards, last_shard = self.shares()
        sums = array_repeat(lit(0.0), width)
        for shard in earlier_shards:
            rows = materialize(add_fn(rows, output, shard, sums))
            sums = F.col(output)
        return rows, last_shard, sums

    def importance(self) -> list[float]:
        """Return each feature's fraction of total split gain, or zeros if there are no splits."""
        gains = np.sum(
            [model.binning.by_feature(model.gains) for model in self.models], axis=0
        )
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write ``models.json`` and one Parquet table of trees per model."""

        def save_trees(index: int) -> None:
            model = self.models[index]
            if model.file_count:
                trees_df = read_range_partitioned(
                    spark, model.groups[0].folder, model.file_count
                )
            else:
                trees_df = spark.createDataFrame(to_table(model.groups))
            write_table(trees_df, files.join(model_dir, f"trees_{index}"))

        map_concurrently(spark, save_trees, range(len(self.models)))
        metadata = {
            "held_out": self.held_out,
            "cuts": [
                [cuts.tolist() for cuts in model.binning.cuts] for model in self.models
            ],
            "file_counts": [model.file_count for model in self.models],
            "missing": self.models[0].binning.missing,
            "models": [
                {"base_log_odds": m.base_log_odds, "gains": m.gains}
                for m in self.models
            ],
        }
        files.write_json(spark, files.join(model_dir, "models.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TreeModels:
        metadata = files.read_json(spark, files.join(model_dir, "models.json"))
        file_counts = metadata.get("file_counts", [0] * len(metadata["models"]))

        def load_model(index: int) -> Ensemble:
            trees_path = files.join(model_dir, f"trees_{index}")
            if num_files := file_counts[index] or required_file_count(
                spark, trees_path
            ):
                # Copy to shared storage: the saved model may be accessible only to Spark's readers.
                shared_dir = new_run_dir(spark, "trees")
                write_table(
                    read_range_partitioned(spark, trees_path, num_files), shared_dir
                )
                groups = list_tree_files(spark, shared_dir)
            else:
                groups = list(
                    from_table(
                        spark.read.parquet(trees_path).toArrow().sort_by("group")
                    )
                )
            binning = Binning(metadata["cuts"][index], metadata.get("missing"))
            return Ensemble(binning, groups, **metadata["models"][index])

        models = map_concurrently(spark, load_model, range(len(metadata["models"])))
        return cls(tuple(metadata["held_out"]), models)


def _add_leaves(
    only: Column,
    rows: DataFrame,
    output: str,
    share: Sequence[Ensemble],
    sums: Column,
    links: Sequence[tuple[float, float | None]] = (),
) -> DataFrame:
    """Add a shard's leaf values to each model's sum. ``links`` convert sums to probabilities."""

    def accumulate(
        features: pa.Array, model_indices: pa.Array, partial_sums: pa.Array
    ) -> pa.Array:
        values = to_matrix(features)
        totals = to_matrix(partial_sums).copy()
        for index, model in enumerate(share):
            mask = model_indices.fill_null(index).to_numpy() == index
            if mask.any():
                columns = BinColumns(
                    model.binning.bins_of(values if mask.all() else values[mask])
                )
                leaf_sums = map(columns.total, iter_tree_groups(model.groups))
                totals[mask, index] = sum(leaf_sums, totals[mask, index])
        for scores, (weight, base) in zip(totals.T, links):
            scores[:] = (
                np.minimum(weight * scores, 1)
                if base is None
                else sigmoid(base + scores)
            )
        return _to_lists(totals)

    return _with_sums(rows, output, share, accumulate, only, sums)


def _add_contributions(
    weights: Sequence[float],
    rows: DataFrame,
    output: str,
    share: Sequence[Ensemble],
    sums: Column,
) -> DataFrame:
    def accumulate(features: pa.Array, partial_sums: pa.Array) -> pa.Array:
        totals = to_matrix(partial_sums)
        for model, weight in zip(share, weights):
            bins = model.binning.apply(features)
            contributions = np.zeros(bins.size)
            for trees in iter_tree_groups(model.groups):
                trees.add_credits(bins, contributions)
            totals = totals + weight * model.binning.by_feature(
                contributions.reshape(bins.shape)
            )
        return _to_lists(totals)

    return _with_sums(rows, output, share, accumulate, sums)


def _with_sums(
    rows: DataFrame,
    output: str,
    share: Sequence[Ensemble],
    func: Callable[..., pa.Array],
    *inputs: Column,
) -> DataFrame:
    """Set ``output`` to ``func(features, *inputs)``, using large batches for file-backed trees."""
    if not any(model.file_count for model in share):
        return rows.withColumn(
            output, arrow_udf(func, "array<double>")("features", *inputs)
        )
    base_schema = rows.drop(output).schema
    batch_size = ROWS_PER_READING
    schema = StructType([*base_schema, StructField(output, ArrayType(DoubleType()))])

    def append_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, batch_size):
            base_cols = batch.columns[: len(base_schema)]
            args = batch.columns[len(base_schema) :]
            yield pa.record_batch(
                [*base_cols, func(batch["features"], *args)], names=schema.names
            )

    input_cols = (col.alias(f"_input_{index}") for index, col in enumerate(inputs))
    return rows.select(*map(column, base_schema.names), *input_cols).mapInArrow(
        append_output, schema
    )


def _to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())

"""Snapshots of a long-running boosting fit, used to resume an interrupted job."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from usagerank.learning.base import NO_FOLD
from usagerank.learning.binning import with_fold
from usagerank.learning.ensembles import Ensemble, TreeModels
from usagerank.sources import files


def compute_digest(df: DataFrame) -> str:
    """Compute a checksum of the training rows that is independent of order and partitioning."""
    row_hash = xxhash64("uid", "label", "fold", "features").cast("decimal(28,0)")
    row_count, hash_sum = with_fold(df).agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}:{hash_sum}"


@dataclass(frozen=True)
class SnapshotStore:
    """The snapshots of one fit. Each is a saved model that is valid only once committed."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(
        cls, spark: SparkSession, base_dir: str, *key_parts: object
    ) -> SnapshotStore:
        """Return the store for ``key_parts``. Fits with different keys never share snapshots."""
        key_hash = hashlib.sha256(repr(key_parts).encode()).hexdigest()[:32]
        return cls(spark, files.join(base_dir, key_hash))

    def save(self, model: Ensemble, losses: Sequence[Sequence[float]]) -> None:
        num_trees = sum(group.size for group in model.groups)
        path = files.join(self.folder, f"{num_trees:09}-{uuid.uuid4().hex}")
        TreeModels((NO_FOLD,), [model]).save(self.spark, path)
        files.commit(self.spark, path, {"losses": losses})

    def latest(self, max_trees: int) -> tuple[Ensemble, list[list[float]]] | None:
        """Load the model and losses of the largest committed snapshot within ``max_trees``."""
        for name in reversed(files.list_dir(self.spark, self.folder)):
            path = files.join(self.folder, name)
            if (
                files.is_committed(self.spark, path)
                and int(name.partition("-")[0]) <= max_trees
            ):
                (model,) = TreeModels.load(self.spark, path).models
                return model, files.read_commit_record(self.spark, path)["losses"]
        return None

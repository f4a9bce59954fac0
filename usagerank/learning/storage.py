"""Save and load fitted models of any supported type."""

from __future__ import annotations

from pyspark.sql import SparkSession

from usagerank.learning.base import FittedModels
from usagerank.learning.ensembles import TreeModels
from usagerank.learning.rates import RateTables
from usagerank.learning.spark_ml import SparkMlModels
from usagerank.sources import files

MODEL_CLASSES: dict[str, type[FittedModels]] = {
    model_class.kind: model_class
    for model_class in (TreeModels, RateTables, SparkMlModels)
}


def save_fitted(spark: SparkSession, models: FittedModels, path: str) -> None:
    models.save(spark, path)
    files.write_json(spark, files.join(path, "kind.json"), models.kind)


def load_fitted(spark: SparkSession, path: str) -> FittedModels:
    return MODEL_CLASSES[files.read_json(spark, files.join(path, "kind.json"))].load(
        spark, path
    )

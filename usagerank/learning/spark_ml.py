"""Learner adapter for any probabilistic ``pyspark.ml`` classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from usagerank.learning.base import NO_FOLD, FittedModels, Learner
from usagerank.runtime import map_concurrently
from usagerank.sources import files


@dataclass(frozen=True)
class SparkMlLearner(Learner):
    """Fits a copy of ``estimator`` per fold, overriding its column params."""

    estimator: ProbabilisticClassifier

    def __repr__(self) -> str:
        """Format the params, omitting the estimator's random uid to stay stable across restarts."""
        explicit_params = filter(self.estimator.isSet, self.estimator.params)
        settings = {
            param.name: self.estimator.getOrDefault(param) for param in explicit_params
        }
        return f"SparkMlLearner({type(self.estimator).__name__}, {settings})"

    def fit(self, df: DataFrame, held_out: Sequence[int] = (NO_FOLD,)) -> SparkMlModels:
        vector_df = _with_vector(df)

        def fit_excluding_fold(fold: int) -> Model:
            column_params = {
                self.estimator.featuresCol: "_vector",
                self.estimator.labelCol: "label",
                self.estimator.probabilityCol: f"_probability_{fold}",
                self.estimator.rawPredictionCol: f"_raw_{fold}",
                self.estimator.predictionCol: f"_prediction_{fold}",
            }
            train_df = (
                vector_df if fold == NO_FOLD else vector_df.where(col("fold") != fold)
            )
            return self.estimator.fit(train_df, column_params)

        models = map_concurrently(df.sparkSession, fit_excluding_fold, held_out)
        return SparkMlModels(tuple(held_out), PipelineModel(models))


@dataclass(frozen=True)
class SparkMlModels(FittedModels):
    kind = "spark_ml"

    held_out: tuple[int, ...]
    models: PipelineModel

    def score_each(self, df: DataFrame, output_col: str) -> DataFrame:
        scores = (
            vector_to_array(col(f"_probability_{fold}"))[1] for fold in self.held_out
        )
        scored_df = self.models.transform(_with_vector(df))
        return scored_df.select(*df.columns, array(*scores).alias(output_col))

    def save(self, spark: SparkSession, path: str) -> None:
        stages_path = files.join(path, "stages")
        files.set_aside(spark, stages_path)
        self.models.write().session(spark).save(stages_path)
        files.write_json(
            spark, files.join(path, "models.json"), {"held_out": self.held_out}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SparkMlModels:
        held_out = files.read_json(spark, files.join(path, "models.json"))["held_out"]
        models = PipelineModel.read().session(spark).load(files.join(path, "stages"))
        return cls(tuple(held_out), models)


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_vector", array_to_vector(col("features")))

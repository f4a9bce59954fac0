"""Test caching, shuffle cleanup and recovery during level-wise forest training."""

from pathlib import Path

from tests.support import simulate_executor_loss, collect_rows
from usagerank.learning import forest


def test_every_level_reads_from_deserialized_cache(spark, monkeypatch):
    df = spark.range(0, 200, 1, 2).selectExpr(
        "string(id) AS uid",
        "array(double(id)) AS features",
        "int(id % 70 < 30) AS label",
    )
    original_grow = forest._grow_one_level
    storage_levels = []

    def spy_grow(shards, *args):
        storage_levels.append(shards.getStorageLevel())
        return original_grow(shards, *args)

    monkeypatch.setattr(forest, "_grow_one_level", spy_grow)
    forest.RandomForest(trees=2, max_depth=2).fit(df)
    assert len(storage_levels) == 2 and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


def test_finished_levels_remove_shuffle_files_and_recompute_after_executor_loss(
    spark, monkeypatch
):
    df = spark.range(0, 200, 1, 2).selectExpr(
        "string(id) AS uid",
        "array(double(id)) AS features",
        "int(id % 40 < 20) AS label",
    )
    learner = forest.RandomForest(trees=2, max_depth=4)
    original_grow = forest._grow_one_level
    shuffle_files_per_level = []
    expected = sorted(collect_rows(learner.fit(df).score(df)))
    disk_manager = (
        getattr(spark._jvm, "org.apache.spark.SparkEnv")
        .get()
        .blockManager()
        .diskBlockManager()
    )

    def spy_grow(*args):
        local_dirs = map(Path, disk_manager.localDirsString())
        shuffle_files_per_level.append(
            {
                file
                for local_dir in local_dirs
                for file in local_dir.glob("*/shuffle_*.data")
            }
        )
        if len(shuffle_files_per_level) == 3:
            simulate_executor_loss(spark)
        return original_grow(*args)

    monkeypatch.setattr(forest, "_grow_one_level", spy_grow)
    assert sorted(collect_rows(learner.fit(df).score(df))) == expected
    assert (
        len(shuffle_files_per_level) == 4
        and shuffle_files_per_level[1] | shuffle_files_per_level[2]
        <= shuffle_files_per_level[0]
    )

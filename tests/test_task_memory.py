"""Tests that tree learners use bounded memory per task, regardless of the number of users."""

import numpy as np

from tests.support import session_settings
from tests.test_columns import make_random_shard, make_tree_builder
from usagerank.learning import forest, shards
from usagerank.learning.binning import Binning
from usagerank.shipping import distribute_package


def test_shard_size_is_bounded_for_wide_rows(spark):
    distribute_package(spark)
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "string(id) AS uid", "0 AS label", "array_repeat(double(id), 100) AS features"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000}
    ):
        shards_rdd = shards.pack_shards(df, [Binning([[5]] * 100)] * 10, 1)
        sizes = shards_rdd.map(
            lambda shard: sum(bins.nbytes for bins in shard.bins)
        ).collect()
    assert sum(sizes) == 20_000 * 1000 and max(sizes) < 10 << 20


def test_shard_histograms_are_merged_in_bounded_batches(monkeypatch):
    shard, binning = make_random_shard(2000, [32, 8, 2, 16, 5])
    reference, builders, original_add, merge_sizes = (
        make_tree_builder(binning, 2, 4),
        [make_tree_builder(binning, 2, 4)],
        forest._add,
        [],
    )
    sub_shards = [
        shards.Shard(shard.bins[n::11], shard.label[n::11], None, shard.key[n::11])
        for n in range(11)
    ]

    def spy_add(*histograms):
        merge_sizes.append(len(histograms))
        return original_add(*histograms)

    monkeypatch.setattr(forest, "_add", spy_add)
    while not reference.finished:
        reference.split_by(*reference.histograms(shard))
        partials = [
            partial
            for item in enumerate(sub_shards)
            for partial in forest._build_histograms((builders, item))
        ]
        (builders,) = forest._apply_batch_splits(partials)
    assert all(map(np.array_equal, builders[0].trees, reference.trees))
    assert max(merge_sizes) == forest.MAX_PENDING_HISTOGRAMS

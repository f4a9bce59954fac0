"""Test boosting's passes over the data and its assignment of branches to partitions."""

import gc
import weakref
from contextlib import closing

import numpy as np

from usagerank.learning import boosting, passes
from usagerank.learning.base import NO_FOLD, fit_all
from usagerank.learning.binning import fit_binnings
from usagerank.learning.boosting import Boosting
from usagerank.learning.trees import Trees
from usagerank.runtime import materialize


def test_all_models_grow_branches_in_one_pass(spark, monkeypatch):
    # A split on the first feature halves the rows; a split on the second separates one eighth.
    df = spark.range(0, 800, 1, 2).selectExpr(
        "string(id) AS uid",
        "array(double(id < 400), double(id < 100), double(id % 2)) AS features",
        "int(id < 400 + 40 * (id % 2)) AS label",
    )
    original_total = passes.ShardPasses.total
    branch_models_per_pass = []

    def spy_total(self, requests):
        branch_models_per_pass.append(
            [
                model_id
                for model_id, request in requests.items()
                if request.tables.func is boosting._rows_by_node
            ]
        )
        return original_total(self, requests)

    monkeypatch.setattr(passes.ShardPasses, "total", spy_total)
    monkeypatch.setattr(boosting, "MAX_BRANCH_ROWS", 500)
    learners = [
        Boosting(trees=1, rows_per_tree=0.9, columns=(feature, 2)) for feature in (0, 1)
    ]
    fit_all(learners, materialize(df), [NO_FOLD])
    assert list(filter(None, branch_models_per_pass)) == [[0, 1]]


def test_branches_are_balanced_across_partitions_by_row_count():
    branch_sizes = [[10, 90, 20], [30, 50]]
    requests = {
        model_id: passes.AggregationRequest(None, [None] * len(sizes), rows=sizes)
        for model_id, sizes in enumerate(branch_sizes)
    }
    rows_per_partition = [0, 0]
    for (model_id, branch_id), partition_id in passes._assign_partitions(
        requests, 2
    ).items():
        rows_per_partition[partition_id] += branch_sizes[model_id][branch_id]
    assert rows_per_partition == [100, 100]


def test_every_pass_reads_from_deserialized_cache(spark, monkeypatch):
    df = spark.range(0, 200, 1, 2).selectExpr(
        "string(id) AS uid", "array(double(id)) AS features", "int(id < 70) AS label"
    )
    original_total = passes.ShardPasses.total
    storage_levels = []

    def spy_total(self, requests):
        storage_levels.append(self.state.getStorageLevel())
        return original_total(self, requests)

    monkeypatch.setattr(passes.ShardPasses, "total", spy_total)
    monkeypatch.setattr(passes, "PASSES_PER_UPDATE", 1)
    Boosting(trees=2, rows_per_tree=0.9).fit(df)
    assert len(storage_levels) > 1 and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


def test_passes_release_applied_trees(spark, monkeypatch):
    df = spark.range(0, 10, 1, 2).selectExpr(
        "string(id) AS uid", "array(double(id)) AS features", "0 AS label"
    )
    monkeypatch.setattr(passes, "PASSES_PER_UPDATE", 1)
    model = passes.ModelState(0, [])
    binnings = fit_binnings(df, 4, [NO_FOLD])
    value_refs = []
    request = passes.AggregationRequest(lambda _, sums: [sums.sum()], [float], 1)
    with closing(
        passes.open_passes(df, binnings, [model], samples_users=True)
    ) as pass_runner:
        for num_trees in (1, 2, 3):
            model.trees.append(Trees(1, 0, *np.zeros((3, 1), int), np.ones(1)))
            value_refs.append(weakref.ref(model.trees[-1].value))
            assert pass_runner.total({0: request}) == {0: [10 * num_trees]}
        gc.collect()
        assert [ref() for ref in value_refs] == [None] * 3

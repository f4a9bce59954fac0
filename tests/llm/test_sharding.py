"""Tests for vector bin packing: load balance, group co-location, slot order and shard output."""

import random
from hashlib import md5

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_rows
from usagerank.llm.sharding import VectorPacking, write_shards
from usagerank.operators.reshape import create_small_dataframe


def assign(spark, rows, packing, num_partitions=3):
    df = create_small_dataframe(
        spark, rows, "doc_id long, text string, length long, n_words long"
    )
    df = with_conflicting_columns(df.repartition(num_partitions))
    return packing.assign(
        df, group="text", size="length", tokens="n_words", order="doc_id"
    )


def make_varied_rows(count):
    """Generate rows with independent byte and token counts, plus 10% duplicates."""
    rng = random.Random(0)
    docs = [
        (f"t{i}", int(rng.lognormvariate(6, 1)), rng.randint(1, 400))
        for i in range(count)
    ]
    return [(i, *doc) for i, doc in enumerate(docs + rng.choices(docs, k=count // 10))]


def shard_loads(assigned: pd.DataFrame) -> pd.DataFrame:
    return assigned.groupby("shard").agg(
        {"length": "sum", "n_words": "sum", "slot": "count"}
    )


def test_multi_lane_packing_is_balanced_and_independent_of_row_order(spark):
    rows = make_varied_rows(12_000)
    packing = VectorPacking(shards=6, lane_groups=3000)
    actual, reordered = (
        assign(spark, input_rows, packing, num_partitions)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
        for input_rows, num_partitions in ((rows, 3), (rows[::-1], 7))
    )
    assert actual.equals(reordered) and len(actual) == len(rows)
    skew = (shard_loads(actual).max() - shard_loads(actual).min()) / shard_loads(
        actual
    ).mean()
    assert skew["length"] < 0.002 and skew["n_words"] < 0.02 and skew["slot"] < 0.02
    assert actual.groupby("text")["shard"].nunique().max() == 1
    assert (actual["slot"] == actual.groupby("shard").cumcount()).all()


@pytest.mark.parametrize(
    "bytes_per_token", [3, None], ids=["tokens follow bytes", "no tokens"]
)
def test_row_counts_are_balanced_with_skewed_document_sizes(spark, bytes_per_token):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(7, 1.2)) for _ in range(10_000)] + [200_000] * 3
    rows = [
        (i, f"t{i}", size, bytes_per_token and size // bytes_per_token)
        for i, size in enumerate(sizes)
    ]
    loads = shard_loads(
        assign(spark, rows, VectorPacking(shards=24)).toArrow().to_pandas()
    )
    skew = (loads.max() - loads.min()) / loads.mean()
    assert skew["length"] < 0.005 and skew["slot"] < 0.02


def reference_shard_assignment(rows, num_shards):
    """Assign texts, largest demand first, to the feasible shard with the highest dot product."""
    groups = {}
    for _, text, size, num_words in rows:
        groups[text] = [
            a + b for a, b in zip(groups.get(text, (0, 0, 0)), (size, num_words, 1))
        ]
    capacity = [sum(column) / num_shards for column in zip(*groups.values())]
    demands = {
        text: [a / b for a, b in zip(totals, capacity)]
        for text, totals in groups.items()
    }
    remaining = [[1.0, 1.0, 1.0] for _ in range(num_shards)]
    assignments = {}
    for text in sorted(
        demands, key=lambda t: (-sum(demands[t]), md5(t.encode()).digest())
    ):
        demand = demands[text]
        required = min(demand[0], max(available[0] for available in remaining))
        feasible = [
            shard for shard in range(num_shards) if remaining[shard][0] >= required
        ]
        best = max(
            feasible,
            key=lambda shard: sum(a * b for a, b in zip(remaining[shard], demand)),
        )
        remaining[best], assignments[text] = [
            a - b for a, b in zip(remaining[best], demand)
        ], best
    return assignments


def test_shard_assignment_matches_greedy_reference(spark):
    # Exercise tie-breaking: the appended groups have equal demand, and all shards start equal.
    rows = make_varied_rows(200) + [(-i, f"tie{i}", 500, 50) for i in range(1, 30)]
    assigned_df = assign(spark, rows, VectorPacking(shards=5)).select("text", "shard")
    assert set(collect_rows(assigned_df)) == set(
        reference_shard_assignment(rows, 5).items()
    )


@pytest.mark.parametrize("hot_size", [8, 2000], ids=["many rows", "many bytes"])
def test_hot_key_stays_in_one_shard_and_other_shards_are_balanced(spark, hot_size):
    rows = make_varied_rows(2000) + [(-i, "hot", hot_size, 1) for i in range(1, 1100)]
    actual = assign(spark, rows, VectorPacking(shards=8)).toArrow().to_pandas()
    (hot_shard,) = set(actual["shard"][actual["text"] == "hot"])
    sizes = shard_loads(actual)["length"]
    if hot_size * 1099 > sizes.mean():
        assert sizes.pop(hot_shard) == hot_size * 1099
    assert sizes.max() - sizes.min() < 0.01 * sizes.mean()


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (None, None, None, None),
        (1, None, 8, 0),
        (2, "", 8, 0),
        (4, "x" * 10**6, 10**6, 1),
    ]
    rows += [(3, "twice", 13, 1)] * 2
    assigned_df = assign(spark, rows, VectorPacking(shards=24))
    actual = assigned_df.toArrow().to_pandas()
    assert len(actual) == 6 and set(actual["a.b"]) == set(actual["row"]) == {"extra"}
    assert actual.groupby("text", dropna=False)["shard"].nunique().max() == 1

    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard, count in actual["shard"].value_counts().items():
        written = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert written["slot"].to_pylist() == list(range(count))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(assign(spark, [], VectorPacking())) == []

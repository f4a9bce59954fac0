"""Test norm-bucket top-k search against brute-force scoring of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, simulate_executor_loss, collect_rows
from usagerank.llm import norm_buckets
from usagerank.llm.norm_buckets import TopKScores, Vectors, lowest_score, search_page
from usagerank.llm.top_k_search import NormBucketSearch
from usagerank.operators.reshape import create_small_dataframe

INT64_MAX = 2**63 - 1


def table(spark, rows, element_type="long"):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        )
    )


def dot_product(left, right):
    score = sum(a * b for a, b in zip(left, right))
    return max(-INT64_MAX, min(INT64_MAX, score)) if isinstance(score, int) else score


def brute_force_top_k(queries, candidates, k, exclude_self=True):
    results = []
    for query_id, query in queries:
        scored = [
            (dot_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if len(vector) == len(query) and not (exclude_self and vec_id == query_id)
        ]
        scored.sort(key=lambda pair: (-pair[0], pair[1]))
        results += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.usefixtures("large_table_joins")
def test_page_pruning_preserves_results_with_executor_loss(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_meet = NormBucketSearch._meet
    probe_counts = []
    vectors = np.rint(rng.normal(size=(900, 6)) * rng.lognormal(2, 1, (900, 1))).astype(
        int
    )
    vectors[::3] = vectors[1]
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist()))

    def probe_with_executor_loss(search, queries, *args):
        probe_counts.append(queries.count())
        matches = original_meet(search, queries, *args)
        simulate_executor_loss(spark)
        return matches

    monkeypatch.setattr(NormBucketSearch, "_meet", probe_with_executor_loss)
    search = NormBucketSearch(k=5, bucket_rows=8, task_values=7 * 30)
    result_df = search.search(
        table(spark, rows[:60]), table(spark, rows).repartition(3)
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:60], rows, 5))
    assert probe_counts[0] == 60 and 0 < probe_counts[1] < 60 * 29 / 3


@pytest.mark.parametrize("kind", [np.int64, np.float64])
@pytest.mark.parametrize(("dimensions", "spread"), [(2, 0.0), (3, 0.02), (24, 1.0)])
def test_norm_and_coordinate_pruning_skip_most_dot_products(
    monkeypatch, kind, dimensions, spread
):
    rng = np.random.default_rng(1)
    original_products = norm_buckets._products
    product_counts = Counter()
    values = rng.normal(size=(8000, dimensions))
    values *= (5000 * rng.lognormal(0, spread, 8000) / np.linalg.norm(values, axis=1))[
        :, None
    ]
    page = Vectors.of(np.arange(8000), np.rint(values).astype(kind))

    def products_spy(*args):
        scores = original_products(*args)
        product_counts["length" if scores.ndim == 2 else "coordinates"] += scores.size
        return scores

    monkeypatch.setattr(norm_buckets, "_products", products_spy)
    top_k = TopKScores(4, np.full(300, lowest_score(np.dtype(kind))), np.full(300, -1))
    search_page(page.take(slice(300)), page, top_k, bucket_rows=512, skip_own=True)

    scores = (page.values[:300] @ page.values.T).astype(float)
    np.fill_diagonal(scores, -np.inf)
    assert (top_k.ids == np.argsort(-scores, axis=1, kind="stable")[:, :4]).all()
    assert (top_k.scores == np.take_along_axis(scores, top_k.ids, axis=1)).all()
    assert product_counts.total() < scores.size / 3
    assert spread or product_counts["coordinates"] > 0


def test_handles_edge_case_rows_ties_and_scores_beyond_double_precision(spark):
    invalid = [(None, [1, 1]), (1, None), (2, [1, None])]
    valid = [
        (3, []),
        (4, []),
        (5, [0, 0]),
        (6, [1, 2, 3]),
        *[(7, [-2, 1])] * 2,
        (7, [9, 9]),
    ]
    valid += [(i, [1, -1]) for i in range(20, 10, -1)] + [
        (-INT64_MAX, [1, -1]),
        (INT64_MAX, [1, -1]),
    ]
    valid += [
        (30, [2**30 + 1, 1]),
        (31, [2**30 + 1, 2]),
        (32, [INT64_MAX, 0]),
        (33, [-INT64_MAX, 3]),
    ]
    df = table(spark, invalid + valid)
    distinct_rows = valid[:4] + valid[5:]
    for k, exclude_self in ((3, True), (50, False)):
        result_df = NormBucketSearch(k, bucket_rows=2).search(
            df, df, skip_own=exclude_self
        )
        assert sorted(collect_rows(result_df)) == sorted(
            brute_force_top_k(distinct_rows, valid, k, exclude_self)
        )


def test_handles_double_vectors_and_empty_inputs(spark):
    valid = [
        (1, [0.5, -1.5]),
        (2, [1e-200, 1e-200]),
        (3, [1e100, 0.0]),
        (4, [0.0, 0.0]),
    ]
    df = table(spark, [*valid, (5, [math.nan, 1.0]), (6, [-math.inf, 1.0])], "double")
    search = NormBucketSearch(k=2, bucket_rows=1)
    assert_same_rows(search.search(df, df), brute_force_top_k(valid, valid, 2))
    assert collect_rows(search.search(df, df.limit(0))) == []
    assert collect_rows(search.search(df.limit(0), df)) == []


def search_in_memory(queries, candidates, k, bucket_rows):
    inputs = [Vectors.of(*map(np.array, zip(*rows))) for rows in (queries, candidates)]
    min_thresholds = np.full(len(queries), -INT64_MAX - 1)
    top_k = TopKScores(k, min_thresholds, min_thresholds)
    search_page(*inputs, top_k, bucket_rows, skip_own=True)
    return [
        (queries[row][0], int(i), int(score)) for row, score, i in zip(*top_k.won())
    ]


@pytest.mark.parametrize(
    "size", [0, 3, 1440, 1460, 2**12, 2**25 - 9, 2**25, 2**30 - 9, 2**30]
)
def test_near_ties_rank_correctly_at_dtype_precision_limits(size):
    rng = np.random.default_rng(size)
    vectors = rng.choice([-size, size], (120, 1)) + rng.integers(-2, 3, (120, 4))
    rows = list(zip(rng.permutation(120).tolist(), vectors.tolist()))
    expected = [
        (query, i, score)
        for query, _, i, score in brute_force_top_k(rows[:30], rows, 7)
    ]
    assert search_in_memory(rows[:30], rows, 7, bucket_rows=32) == expected


def test_only_lowest_ids_of_duplicate_vectors_are_searched(monkeypatch):
    # Both groups have the same norm, and the first group's smallest id occurs more than k times.
    rows = [(i, [3, 4, 0] if i % 2 else [0, 4, 3]) for i in range(900, 0, -1)]
    rows += [(1, [3, 4, 0])] * 4
    queries = rows[895:900]
    original_search = norm_buckets.Bucket.search
    searched_ids = []

    def search_spy(bucket, *args):
        searched_ids.extend(bucket.vectors.ids)
        return original_search(bucket, *args)

    monkeypatch.setattr(norm_buckets.Bucket, "search", search_spy)
    expected = [
        (query, i, score) for query, _, i, score in brute_force_top_k(queries, rows, 3)
    ]
    assert search_in_memory(queries, rows, 3, bucket_rows=5) == expected
    assert set(searched_ids) == set(range(1, 9))

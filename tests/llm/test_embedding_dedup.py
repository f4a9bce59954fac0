"""Test projection forest deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpora import brute_force_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from usagerank.llm import dense_clusters
from usagerank.llm.embedding_dedup import ProjectionForest
from usagerank.llm.spill_trees import SpillTrees
from usagerank.operators.reshape import create_small_dataframe


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema).repartition(3)
    )


def make_vector_with_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("cell_rows", [1000, 110], ids=["one cell", "trunks"])
def test_links_match_brute_force_with_deep_trees_and_tiled_cluster(spark, cell_rows):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(200, 24)))
    vectors += [
        3 * make_vector_with_cosine(rng, vectors[i % 60], rng.uniform(0.9, 1))
        for i in range(120)
    ]
    vectors += [
        make_vector_with_cosine(rng, vectors[0], 0.999) for _ in range(150)
    ] + vectors[:10]
    rows = [
        (7 * i % 480, list(vector), int(i % 7 == 3)) for i, vector in enumerate(vectors)
    ]

    normalized = [
        (i, (np.array(vector) / np.linalg.norm(vector), label))
        for i, vector, label in rows
    ]
    components = brute_force_components(
        normalized, lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.93
    )
    expected = [
        (i, n_links, min_id, i == min_id)
        for (i, _), (n_links, min_id) in zip(normalized, components)
    ]
    forest = ProjectionForest(
        0.93, 0.99999, leaf_rows=30, tile_rows=50, cell_values=24 * cell_rows
    )
    assert_same_rows(
        forest.link(make_embeddings_df(spark, rows), group="label"), expected
    )


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(2000, 64))
    cosines = np.where(np.arange(2000) < 1500, 0.930001, 0.929999)
    neighbours = [
        make_vector_with_cosine(rng, vector, cosine)
        for vector, cosine in zip(originals, cosines)
    ]
    rows = [(i, list(vector), 0) for i, vector in enumerate([*originals, *neighbours])]
    dropped = collect_rows(
        ProjectionForest().link(make_embeddings_df(spark, rows)).where("NOT kept")
    )
    assert all(
        i - 2000 == min_id < 1500 and n_links == 1 for i, n_links, min_id, _ in dropped
    )
    assert len(dropped) >= 0.995 * 1500


def make_clustered_vectors(rng, count):
    """Generate unit vectors with mean cosine similarity 0.8. The last 500 are near-duplicates of the first 500."""
    vectors = np.array(
        [
            make_vector_with_cosine(rng, np.ones(64), math.sqrt(0.8))
            for _ in range(count - 500)
        ]
    )
    return np.vstack(
        [
            vectors,
            [make_vector_with_cosine(rng, vector, 0.9301) for vector in vectors[:500]],
        ]
    )


def test_search_prunes_most_pairs_of_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    original_close_pairs = SpillTrees._close_pairs
    comparison_counts = []

    def spy_close_pairs(trees, vectors, leaves):
        comparison_counts.append(leaves.size * (leaves.shape[1] - 1))
        return original_close_pairs(trees, vectors, leaves)

    monkeypatch.setattr(SpillTrees, "_close_pairs", spy_close_pairs)
    forest = ProjectionForest()
    links = forest._trees.find_links(
        make_clustered_vectors(rng, 20_000), forest.recall, range(16, 513), rng
    )
    assert np.count_nonzero(np.diff(links.pairs, axis=0) == 19_500) >= 0.97 * 500
    assert sum(comparison_counts) < 0.15 * 20_000**2


def test_partitioning_balances_cells_and_preserves_recall(spark, monkeypatch):
    vectors = make_clustered_vectors(np.random.default_rng(3), 4000)
    original_cells = ProjectionForest._cells
    sizes = []

    def spy_cells(*args):
        assignments_df = original_cells(*args)
        sizes.extend(
            size for _, size in assignments_df.groupBy("cell").count().collect()
        )
        return assignments_df

    monkeypatch.setattr(ProjectionForest, "_cells", spy_cells)
    embeddings_df = make_embeddings_df(
        spark, [(i, list(vector), 0) for i, vector in enumerate(vectors)]
    )
    result_df = ProjectionForest(cell_values=64 * 600, sample_rows=500).link(
        embeddings_df
    )
    true_link_count = np.count_nonzero(vectors @ vectors.T >= 0.93) - len(vectors)
    assert (
        0.95 * true_link_count
        <= result_df.groupBy().sum("n_links").first()[0]
        <= true_link_count
    )
    assert 450 < min(sizes) and max(sizes) < 700


@pytest.mark.usefixtures("large_table_joins")
def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    original_ring_pairs = dense_clusters._ring_pairs
    comparison_counts = []

    def spy_ring_pairs(*args):
        pairs_df = original_ring_pairs(*args)
        comparison_counts.append(pairs_df.where("NOT whole").count())
        return pairs_df

    monkeypatch.setattr(dense_clusters, "_ring_pairs", spy_ring_pairs)
    vectors = [make_vector_with_cosine(rng, np.ones(16), 0.998) for _ in range(900)]
    vectors += [scale * np.ones(16) for scale in range(1, 601)]
    embeddings_df = make_embeddings_df(
        spark, [(i, list(vector), 0) for i, vector in enumerate(vectors)]
    )
    result_df = ProjectionForest(tile_rows=100, cell_values=16 * 500).link(
        embeddings_df
    )
    assert_same_rows(result_df, [(i, 1499, 0, i == 0) for i in range(1500)])
    assert comparison_counts == [0]


def test_invalid_vectors_are_unlinked_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unlinked = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    unlinked += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    unlinked += [(23, [1.0, 2.0, 0.0], 0), (None, [1.0, 2.0], 0)]
    linked = [
        (30, [1e-300, 2e-300], 0),
        (31, [1e300, 2e300], 0),
        *[(32, [1.0, 2.0], 0)] * 2,
    ]
    assert_same_rows(
        ProjectionForest().link(
            make_embeddings_df(spark, unlinked + linked), group="label"
        ),
        [(i, 0, i, True) for i, *_ in unlinked]
        + [(i, 3, 30, i == 30) for i, *_ in linked],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            ProjectionForest().link(make_embeddings_df(spark, []), group="label")
        )
        == []
    )

"""Test the Jaccard similarity join and its R-tree against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    lower_ascii,
    random_text,
)
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    collect_rows,
    session_settings,
)
from usagerank.llm import components
from usagerank.llm.count_tree import CountTree, count_vectors
from usagerank.llm.jaccard_join import JaccardJoin
from usagerank.llm.set_pages import PagedSetSearch
from usagerank.operators.reshape import create_small_dataframe
from usagerank.operators.skew import HEAVY_ROWS_SETTING


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def expected_links(rows, join):
    shingled = [(doc_id, shingles(text, join.width)) for doc_id, text in rows]

    def is_linked(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= join.percent * (len(a) + len(b) - overlap)

    return [
        (doc_id, len(shingle_set), component_id, n_links, doc_id == component_id)
        for (doc_id, shingle_set), (n_links, component_id) in zip(
            shingled, brute_force_components(shingled, is_linked)
        )
    ]


def make_near_duplicate_texts(rng):
    """Generate texts of varying length with variants above and below the thresholds, plus boilerplate."""
    texts, footer = [], random_text(rng, 40)
    for length in (3, 9, 12, 17, 33, 66, 130, 270):
        words = random_text(rng, length).split()
        for _ in range(14):
            variant = words[: rng.randint(int(0.75 * length), length)]
            for _ in range(rng.randint(0, length // 40 + 1)):
                variant[rng.randrange(len(variant))] = random_text(rng, 1)
            texts.append(" ".join(variant))
    texts += [f"{random_text(rng, rng.randint(1, 12))} {footer}" for _ in range(30)]
    window_source = random_text(rng, 160).split()
    return texts + [
        " ".join(window_source[start : start + 100]) for start in range(0, 60, 4)
    ]


@pytest.mark.parametrize(
    ("join", "heavy_rows"),
    [
        (JaccardJoin(3, 90), 10**6),
        (JaccardJoin(5, 80, page_rows=4, page_shingles=400), 8),
    ],
    ids=["whole pages", "tiny pages and heavy seals"],
)
def test_links_match_brute_force(spark, join, heavy_rows):
    rng = random.Random(join.width)
    texts = (
        make_near_duplicate_texts(rng)
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
        + ["A b", "a\tB\n", "É", "é"]
    )
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, "a b"),
        (None, "a b"),
        (900, "twice"),
        (900, "twice"),
    ]
    expected = expected_links(rows, join)
    assert 60 < sum(n_links > 0 for *_, n_links, _ in expected) < len(rows) - 20
    with session_settings(spark, {HEAVY_ROWS_SETTING: heavy_rows}):
        assert_same_rows(join.link(documents(spark, rows)), expected)


@pytest.fixture
def counts(monkeypatch):
    """Record, for each search, how many times a page is assigned to a comparison group."""
    original_meetings = PagedSetSearch._meetings
    assignment_counts = []

    def spy_meetings(*args):
        assignments_df = original_meetings(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(PagedSetSearch, "_meetings", spy_meetings)
    return assignment_counts


def fill_template(template, values):
    return " ".join(
        values.get(position, word) for position, word in enumerate(template)
    )


@pytest.mark.usefixtures("large_table_joins")
def test_templated_text_groups_match_brute_force(spark):
    """Values are common, rare or unique, so links are sparse and depend on tokens of every frequency."""
    rng, texts = random.Random(1), []
    template = [f"t{position}" for position in range(70)]
    for _ in range(500):
        values = {
            position: f"v{rng.randrange(2 ** (position // 9))}"
            for position in range(9, 60, 9)
        }
        edits = {
            rng.randrange(70): rng.choice(["", random_text(rng, 1)]) for _ in range(2)
        }
        texts.append(
            fill_template(template, values | (edits if rng.random() < 0.2 else {}))
        )
    rows = list(enumerate(texts))
    join = JaccardJoin(3, 80, page_rows=32)
    expected = [(*row[:3], row[4]) for row in expected_links(rows, join)]
    assert 50 < sum(is_kept for *_, is_kept in expected) < 450
    assert_same_rows(join.group(documents(spark, rows)), expected)


def test_page_comparisons_scale_linearly_for_unlinked_templated_texts(spark, counts):
    """One template is filled at fixed positions and the other at random positions."""
    rng = random.Random(0)
    join = JaccardJoin(3, 90, page_rows=64)
    totals = []
    fixed_template, random_template = (
        [f"{prefix}{position}" for position in range(302)] for prefix in "ab"
    )
    for size in (400, 1200):
        texts = [
            fill_template(fixed_template, dict.fromkeys(range(15, 290, 32), f"u{i}"))
            for i in range(size)
        ]
        for i in range(size):
            texts.append(
                fill_template(
                    random_template,
                    dict.fromkeys(rng.sample(range(3, 300, 3), 5), f"u{i}"),
                )
            )
        assert (
            join.group(documents(spark, enumerate(texts))).where("NOT kept").isEmpty()
        )
        totals.append(sum(counts) - sum(totals))
    assert 20 < totals[1] <= 4 * totals[0], totals


def test_near_duplicate_group_avoids_all_pairs_page_comparison(spark, counts):
    rng = random.Random(0)
    original = random_text(rng, 60)
    texts = [f"{original} {random_text(rng, 2)}" for _ in range(400)]
    # These texts match only the original, which sorts many pages before them.
    texts += [f"{original} {random_text(rng, 14)}" for _ in range(3)] + [original]
    texts += [
        f"{original} {random_text(rng, 16)}" for _ in range(3)
    ] + make_near_duplicate_texts(rng)[:40]

    rows = list(enumerate(texts))
    join = JaccardJoin(page_rows=8)
    expected = [
        (doc_id,) for doc_id, *_, is_kept in expected_links(rows, join) if is_kept
    ]
    assert_same_rows(
        join.deduplicate(documents(spark, rows)).select("doc_id"), expected
    )
    assert sum(counts) < 50 * 50 / 6


def test_deduplicate_keeps_one_row_per_group_after_executor_loss(spark, monkeypatch):
    original_materialize = components.materialize

    def materialize_with_executor_loss(df):
        materialized_df = original_materialize(df)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(components, "materialize", materialize_with_executor_loss)
    # Documents 1 and 2 are exactly at the similarity threshold; document 3 is below it against both.
    expected = [
        (1, "a b c d"),
        (3, "a b c x"),
        (5, None),
        (6, ""),
        (None, "a b c d"),
        (7, "again"),
    ]
    docs_df = documents(
        spark, [*expected, (2, "a b c d e"), (4, "D C B A"), (7, "again")]
    )
    deduplicated_df = JaccardJoin(width=1, percent=80).deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(JaccardJoin().link(documents(spark, []))) == []


def test_count_tree_returns_exactly_the_pairs_passing_overlap_bound():
    rng = np.random.default_rng(0)
    token_sets = [
        rng.integers(-(2**63), 2**63, rng.integers(80, 120)) for _ in range(150)
    ]
    token_sets += [tokens[: -rng.integers(1, 30)] for tokens in token_sets[:50]]
    points = count_vectors(token_sets)
    indices = np.arange(len(token_sets))
    sizes = points.sum(axis=1)
    tree = CountTree.load(points, 80 * sizes, indices)
    actual = np.concatenate(list(tree.search(indices, 180)), axis=1)

    overlap_bounds = np.minimum(points[:, None], points).sum(axis=2)
    is_candidate = 100 * overlap_bounds >= 80 * (
        sizes[:, None] + sizes - overlap_bounds
    )
    assert sorted(map(tuple, actual.T)) == sorted(map(tuple, np.argwhere(is_candidate)))
    assert len(token_sets) < is_candidate.sum() <= len(token_sets) + 100


def test_connected_components_handles_long_path_star_and_self_loops(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, spoke) for spoke in range(200, 300)),
        (7, 7),
        (900, 900),
    ]
    result_df = components.connected_components(
        create_small_dataframe(spark, edges * 2, "a long, b long")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in (*range(201, 300), 500)
    ]
    assert_same_rows(result_df, expected)

"""Test spelling variant grouping against an all-pairs comparison. All words are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, simulate_executor_loss, collect_rows
from usagerank.llm import spelling
from usagerank.llm.spelling import SpellingVariants, extract_words
from usagerank.operators.reshape import create_small_dataframe


def is_within_one_edit(left, right):
    left, right = sorted([left, right], key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    positions = range(len(right)) if len(right) == len(left) + 1 else ()
    return any(right[:pos] + right[pos + 1 :] == left for pos in positions)


def brute_force_spelling_groups(occurrences, settings):
    counts = Counter(
        word for word in occurrences if len(word or "") >= settings.min_length
    )
    counts = {word: n for word, n in counts.items() if n >= settings.min_count}
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = (
            best if best and counts[best] >= settings.min_ratio * counts[word] else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (w, p, find_root(w), counts[w], len(neighbors[w]), counts.get(p))
        for w, p in parents.items()
    ]


def make_occurrences_df(spark, words):
    return with_conflicting_columns(
        create_small_dataframe(spark, [(word,) for word in words], "word string")
    )


@pytest.mark.parametrize(
    "block_words", [10_000, 6], ids=["whole lengths", "divided blocks"]
)
def test_groups_match_brute_force(spark, block_words):
    rng = random.Random(0)
    spellings = [
        "".join(rng.choices("aab😀é", k=rng.randint(1, 6))) for _ in range(500)
    ]
    spellings += [f"common{word}ending" for word in spellings[:150]]
    spellings += [f"x{chr(0x4E00 + i)}" for i in range(200)] + ["xＡ", "x😀"]
    words = [word for word in spellings for _ in range(rng.choice([1, 2, 2, 2, 7, 25]))]
    settings = SpellingVariants(2, 2, 3, block_words, task_letters=1000)
    expected = brute_force_spelling_groups(words, settings)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    assert_same_rows(
        settings.group(make_occurrences_df(spark, [*words, None, None, "", ""])),
        expected,
    )


def test_handles_ties_transpositions_and_long_chains_with_executor_loss(
    spark, monkeypatch
):
    original_materialize = spelling.materialize

    def materialize_with_executor_loss(df):
        materialized_df = original_materialize(df)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(spelling, "materialize", materialize_with_executor_loss)
    counts = {"m" * length: 2 ** (length - 3) for length in range(3, 10)}
    counts |= {"cat": 2, "cta": 50, "c😀t": 4, "cＡt": 4, "dog": 2, "dot": 3}
    settings = SpellingVariants(min_length=3, min_count=1, min_ratio=2)
    actual = collect_rows(
        settings.group(make_occurrences_df(spark, Counter(counts).elements()))
    )
    assert_same_rows(
        actual, brute_force_spelling_groups(Counter(counts).elements(), settings)
    )
    assert ("cat", "cＡt", "cＡt", 2, 2, 4) in actual
    assert {("mmm", "mmmm", "m" * 9, 1, 1, 2), ("dog", None, "dog", 2, 1, None)} < set(
        actual
    )


@pytest.mark.usefixtures("large_table_joins")
def test_common_prefix_does_not_create_oversized_blocks(spark):
    words_df = spark.range(20_000).selectExpr(
        "concat('thesamebeginning', hex(hash(id))) word", "2 n"
    )
    block_sizes_df = (
        SpellingVariants(block_words=100)._blocks(words_df).groupBy("block").count()
    )
    max_block_size, total_rows = block_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_block_size <= 100 and total_rows < 10 * 20_000


def test_handles_edge_case_texts_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉLÉPHANT Éléphant éléphant, ELEPHANT's a×b÷cdef",
        "ab" * 3000 + "c",
    ] * 2
    words = [
        word for text in texts for word in re.findall("[a-zÀ-ÿ]+", lower_ascii(text))
    ]
    settings = SpellingVariants()
    result_df = settings.group(
        extract_words(documents(spark, [(None, text) for text in texts]), 7)
    )
    assert_same_rows(result_df, brute_force_spelling_groups(words, settings))
    assert collect_rows(settings.group(extract_words(documents(spark, [])))) == []

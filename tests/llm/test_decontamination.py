"""Test benchmark decontamination against a brute-force sliding-window scan."""

import random
import re
from itertools import groupby

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from usagerank.llm import decontamination
from usagerank.llm.decontamination import Decontamination
from usagerank.operators import skew
from usagerank.operators.reshape import create_small_dataframe


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def expected_report(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(1, len(words) - 9)) if words else ():
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )

    def build_report_row(doc_id, text):
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(sorted(matched_positions)), lambda p: p[1] - p[0]
            )
        ]
        spans = [{"start": run[0][1], "stop": run[-1][1] + 1} for run in runs]
        return (
            doc_id,
            len(words),
            len(matched_positions),
            spans,
            sorted(matched_ids - {None}),
        )

    return [build_report_row(*row) for row in rows]


@pytest.fixture(scope="module")
def case():
    rng = random.Random(0)
    passages = [random_text(rng, length).split() for length in (25, 25, 11, 10, 7, 12)]
    items = [(i + 8, " ".join(words)) for i, words in enumerate(passages[:5])]
    items += [
        items[0],
        (1, items[0][1]),
        (None, " ".join(passages[5])),
        (2, None),
        (3, "?!"),
    ]
    items += [(4, "Σς"), (5, "Two spaces"), (6, "É"), (7, "no " * 12)]

    texts = [
        *EDGE_CASE_TEXTS,
        "é",
        "É.",
        "no " * 9,
        "NO, " * 15,
        f"{EDGE_CASE_TEXTS[-1]} {items[3][1]}",
    ]
    for words in passages * 8:
        start = rng.randrange(max(1, len(words) - 8))
        excerpt = rng.choice([" ", ", ", "-\n"]).join(
            words[start : start + rng.randint(8, 14)]
        )
        parts = [
            excerpt,
            random_text(rng, rng.randint(0, 5)),
            excerpt.upper(),
            " ".join(words[::-1]),
        ]
        texts.append(" ".join(rng.sample(parts, rng.randint(1, 4))))
    id_edge_cases = [
        (500, items[0][1]),
        (500, items[0][1]),
        (500, "clean"),
        (None, items[1][1]),
    ]
    return [*enumerate(texts), *id_edge_cases, (None, "clean")], items


@pytest.mark.parametrize("broadcast_rows", [skew.MAX_BROADCAST_ROWS, 0])
def test_report_matches_brute_force(spark, case, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", broadcast_rows)
    rows, items = case
    actual = collect_rows(
        Decontamination().report(
            documents(spark, rows), make_benchmark_df(spark, items)
        )
    )
    assert sorted(actual, key=str) == sorted(expected_report(rows, items), key=str)


def test_remove_keeps_exactly_the_clean_rows_and_preserves_schema(spark, case):
    rows, items = case
    docs_df = documents(spark, rows)
    clean_df = Decontamination(shingle=2).remove(
        docs_df, make_benchmark_df(spark, items)
    )
    expected = [
        row
        for row, report_row in zip(rows, expected_report(rows, items))
        if not report_row[2]
    ]
    assert clean_df.dtypes == docs_df.dtypes and 20 < len(expected) < len(rows) - 20
    assert sorted(collect_rows(clean_df.select("doc_id", "text")), key=str) == sorted(
        expected, key=str
    )


def test_report_handles_empty_inputs(spark):
    decontaminator = Decontamination()
    assert (
        collect_rows(
            decontaminator.report(
                documents(spark, []), make_benchmark_df(spark, [(1, "a b")])
            )
        )
        == []
    )
    report_df = decontaminator.report(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_rows(report_df) == [(1, 2, 0, [], [])]

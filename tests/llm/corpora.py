"""Builders for small test corpora, and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from usagerank.operators.reshape import create_small_dataframe

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id key row rows size count label draw group order tie position score words token node "
    "fingerprint kept component_id n_links shard slot host path rule verdict tokens start a.b"
).split()

# Synthetic texts covering the edge cases a corpus can contain.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "x",
    "12 345 !?",
    "  two  spaces   three ",
    "ÀÉ İ Σς ß 梦境 😀 \U0001d4b3 \u00a0\u2003 end\u3000 ",
    "nul\x00byte \ufeff \ufffd ▁mark▁",
    "it's I'll <|endoftext|> a<|endoftext|>b <s> </s> <0x41>",
    "line\nbreak\n\nparagraph \n indented\n",
    "ab" * 3000,
    " " * 2001,
    "a long text " * 30_000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with three partitions and the conflicting columns appended."""
    return with_conflicting_columns(
        create_small_dataframe(
            spark, list(rows), "doc_id long, text string"
        ).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_text(rng: random.Random, num_words: int, alphabet: str = "abcdefgh") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def brute_force_components(
    rows: Sequence[tuple[int | None, Any]], is_linked: Callable[[Any, Any], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the smallest id in its connected component, comparing all pairs."""
    edges = [
        (i, j)
        for (i, (left_id, a)), (j, (right_id, b)) in combinations(enumerate(rows), 2)
        if left_id is not None and right_id is not None and is_linked(a, b)
    ]
    component_ids = [row_id for row_id, _ in rows]
    while any(component_ids[i] != component_ids[j] for i, j in edges):
        for i, j in edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    endpoints = [index for edge in edges for index in edge]
    return [
        (endpoints.count(index), component_id)
        for index, component_id in enumerate(component_ids)
    ]

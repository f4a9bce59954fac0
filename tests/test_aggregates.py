"""Test that exact aggregates and joins return the same rows under every skew-handling plan."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, count

from tests.support import assert_same_rows, collect_rows, session_settings
from usagerank.operators import skew
from usagerank.operators.aggregates import (
    DistinctCount,
    Median,
    MergeableAggregate,
    TopTotal,
    aggregate,
    top_partner,
    partner_totals,
)
from usagerank.operators.reshape import create_small_dataframe
from usagerank.operators.skew import HEAVY_ROWS_SETTING, HeavyKeys, lookup_join

SCHEMA = "key string, partner string, amount bigint"


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(3)
    rows_per_key = {
        "hot": 1500,
        "warm": 301,
        None: 50,
        **{f"k{size}": size for size in range(1, 12)},
    }
    rows = [
        (
            key,
            rng.choice([None, *"abcdef"]),
            rng.choice([None, 0, rng.randint(-900, 500)]),
        )
        for key, size in rows_per_key.items()
        for _ in range(size)
    ]
    bimodal_rows = [("halves", "a", 1), ("halves", "b", 4)] * 100
    return (
        rows
        + bimodal_rows
        + [("nulls", None, None)] * 200
        + [("copies", "a", -2)] * 900
    )


def brute_force_aggregates(rows):
    for key in {row[0] for row in rows} - {None}:
        group_rows = [row for row in rows if row[0] == key]
        amounts = [amount for _, _, amount in group_rows if amount is not None]
        totals = Counter()
        for _, partner, amount in group_rows:
            totals[partner] += amount or 0
        top_total = max(
            (total for partner, total in totals.items() if partner), default=None
        )
        median = float(statistics.median(amounts)) if amounts else None
        yield key, len(totals), median, top_total, len(group_rows)


@pytest.mark.parametrize(
    ("heavy_rows", "listed_keys"),
    [(10**6, 100), (200, 100), (1, 100), (200, 2)],
    ids=["no heavy key", "some heavy keys", "only heavy keys", "too many to list"],
)
def test_all_plans_match_brute_force(
    spark, monkeypatch, skewed_rows, heavy_rows, listed_keys
):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", listed_keys)
    measures = [
        DistinctCount("partners", "partner"),
        Median("median", "amount"),
        TopTotal("top", "partner", col("amount")),
        MergeableAggregate("rows", count("*")),
    ]
    settings = {
        HEAVY_ROWS_SETTING: heavy_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        result_df = aggregate(
            create_small_dataframe(spark, skewed_rows, SCHEMA), ["key"], measures
        )
        assert_same_rows(result_df, brute_force_aggregates(skewed_rows))


def test_detects_heavy_key_with_one_third_of_rows(spark):
    df = spark.range(900_000).selectExpr("IF(id % 3 = 0, -1, id % 1000) AS key")
    light_df, heavy_df = HeavyKeys.find(df, ["key"]).split(df)
    assert collect_rows(heavy_df.groupBy("key").count()) == [(-1, 300_000)]
    assert light_df.count() == 600_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("listed_keys", [100, 1])
def test_lookup_join_matches_standard_join(
    spark, monkeypatch, capsys, skewed_rows, how, listed_keys
):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", listed_keys)
    df = create_small_dataframe(spark, skewed_rows, SCHEMA)
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("k3", 2), ("absent", 3)], "key string, label int"
    )
    with session_settings(spark, {HEAVY_ROWS_SETTING: 50}):
        joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == (listed_keys == 1)


def test_lookup_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_top_partner_breaks_ties_by_utf8_order(spark):
    rows = [("u", "\U0001f3b2", -1), ("u", "～", -1), ("u", "a", -7), ("u", None, 9)]
    totals_df = partner_totals(
        create_small_dataframe(spark, rows, SCHEMA), ["key"], "partner", col("amount")
    )
    assert_same_rows(top_partner(totals_df, ["key"]), [("u", "～", -1, -9, 3)])

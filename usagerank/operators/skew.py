"""Skew-aware joins and detection of heavy keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    rand,
    when,
)

from usagerank.operators.reshape import quoted

HEAVY_ROWS_SETTING = "spark.usagerank.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 100_000
MAX_HEAVY_KEYS = 50_000
MAX_BROADCAST_ROWS = 200_000

# An unlisted key has less than 1 / MAX_HEAVY_KEYS of the rows, so a few salt values are enough.
UNLISTED_KEY_SALTS = 8

# Expected sample count for a key at the threshold; keys are flagged at half this count. The miss
# probability is below 1e-5 at the threshold, and below 1e-23 for a key twice that size.
_EXPECTED_HITS = 64


@dataclass(frozen=True)
class HeavyKeys:
    """The 64-bit hashes of a table's most frequent keys.

    The hashes only select the execution plan for a key's rows. Every plan is exact, so missed keys
    and hash collisions cannot affect results.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    complete: bool = True
    """False if ``hashes`` was truncated to the ``MAX_HEAVY_KEYS`` most frequent keys."""

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HeavyKeys:
        """Probe the key columns for keys with ``spark.usagerank.heavyKeyRows`` rows or more."""
        sampled_hash, min_hits = cls.probe(rows, keys)
        heavy_counts = (
            rows.select(sampled_hash.alias("hash"))
            .dropna()
            .groupBy("hash")
            .count()
            .where(col("count") >= min_hits)
            .orderBy(desc("count"), "hash")
            .limit(MAX_HEAVY_KEYS + 1)
        )
        return cls.of(keys, [row["hash"] for row in heavy_counts.collect()])

    @staticmethod
    def probe(rows: DataFrame, keys: Sequence[str]) -> tuple[Column, float]:
        """Return the key hash (null for unsampled rows) and a heavy key's minimum sample count."""
        threshold = int(
            rows.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS))
        )
        fraction = min(1.0, _EXPECTED_HITS / threshold)
        return when(rand(0) < fraction, expr(_hash_of(keys))), fraction * threshold / 2

    @classmethod
    def of(cls, keys: Sequence[str], ranked_hashes: Sequence[int]) -> HeavyKeys:
        is_complete = len(ranked_hashes) <= MAX_HEAVY_KEYS
        return cls(tuple(keys), tuple(ranked_hashes[:MAX_HEAVY_KEYS]), is_complete)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key and return the non-heavy rows and the heavy rows, in that order."""
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        is_heavy = (
            expr(f"{_hash_of(self.keys)} IN ({hashes_sql})")
            if hashes_sql
            else lit(False)
        )
        return rows.where(~is_heavy), rows.where(is_heavy)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    heavy: HeavyKeys | None = None,
    table_size: int | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup ``table`` with at most one row per join key.

    The whole table is broadcast if its row count, ``table_size``, is given and small enough.
    Otherwise only its heavy-key rows (at most ``MAX_HEAVY_KEYS``) are broadcast. The remaining keys
    use a regular join, which is salted if they still include heavy keys.

    ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if table_size is not None and table_size <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys), how)
    if any(dict(rows.dtypes)[key] != dict(table.dtypes)[key] for key in keys):
        raise TypeError(f"the join keys {list(keys)} need the same types on both sides")
    heavy = heavy or HeavyKeys.find(rows, keys)
    if not heavy.hashes:
        return rows.join(table, list(keys), how)
    non_heavy_rows, heavy_rows = heavy.split(rows)
    _, heavy_table = heavy.split(table)
    join_fn = DataFrame.join if heavy.complete else _salted_join
    return join_fn(non_heavy_rows, table, list(keys), how).unionByName(
        heavy_rows.join(broadcast(heavy_table), list(keys), how)
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join after salting ``rows`` by content hash and replicating ``table`` for each salt value."""
    hashable_cols = [quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype]
    salted_rows = rows.withColumn(
        "_salt", pmod(F.hash(*hashable_cols), lit(UNLISTED_KEY_SALTS))
    )
    replicated_table = table.withColumn(
        "_salt", explode(lit(list(range(UNLISTED_KEY_SALTS))))
    )
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def _hash_of(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"

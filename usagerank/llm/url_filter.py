"""URL filtering with class association rules (Liu, Hsu and Ma, KDD 1998), in native Spark.

FP-growth finds the sets of URL tokens associated with a verdict. Rules are pruned by support,
confidence and redundancy, and an inverted index joins each URL to its few candidate rules.

FP-growth enumerates all 2^n subsets of n frequently co-occurring items, so two optimizations keep
n small without losing any rules. First, tokens that occur in the same examples are merged into one
item. Second, only an example's most frequent items, its *head*, are passed to FP-growth; support
from the remaining items, its *tail*, is added by joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    forall,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from usagerank.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    extract_host,
    match_longest_rule,
    extract_path,
    tokenize_url,
)
from usagerank.operators.reshape import union_all
from usagerank.operators.skew import lookup_join
from usagerank.runtime import materialize

RULES_SCHEMA = "items array<string>, verdict string, confidence double, support double, anchor string"

# Approximate maximum number of rules per row of the inverted index.
_LISTED_RULES = 256


class MinedRules(NamedTuple):
    rules: DataFrame
    """Rules with schema ``RULES_SCHEMA``, where ``anchor`` is a rule's least frequent item."""
    items: DataFrame
    """A ``(token, item)`` mapping. A URL contains an item if it has any of that item's tokens."""


@dataclass(frozen=True)
class RuleMiner:
    """Mines association rules from labelled URLs.

    A rule's support must reach both the fraction ``min_support`` and the count ``min_examples``.
    Its confidence must reach ``min_confidence`` and exceed the base rate of its verdict.
    About ``max_training_rows`` examples are sampled by hashing id and URL, keeping all their tokens.
    ``fp_growth_items`` caps the size of a head and does not affect the resulting rules.
    """

    min_support: float = 0.005
    min_examples: int = 3
    min_confidence: float = 0.9
    max_training_rows: int = 1_000_000
    fp_growth_items: int = 10

    def mine(
        self,
        labelled: DataFrame,
        id_column: str = "page_id",
        url: str = "url",
        verdict: str = "verdict",
    ) -> MinedRules:
        """Return all rules that meet the thresholds and have higher confidence than any sub-rule.

        Rows whose verdict is neither allow nor block are ignored, and duplicate rows are counted
        separately. No rules are returned unless both verdicts are present.
        """
        valid_df = labelled.where(col(verdict).isin(ALLOW, BLOCK))
        is_sampled = (
            pmod(xxhash64(id_column, url), max(1, valid_df.count()))
            < self.max_training_rows
        )
        examples = materialize(
            valid_df.where(is_sampled)
            .groupBy(
                col(verdict).alias("verdict"), tokenize_url(col(url)).alias("tokens")
            )
            .agg(count("*").alias("repeats"))
        )
        total, num_blocked = examples.agg(*_count_aggregates()).fillna(0).first()
        min_count = max(self.min_support * total, self.min_examples)
        if num_blocked in (0, total) or min_count > total:
            return _empty_rules(labelled)

        items = materialize(_frequent_items(examples, min_count))
        baskets = materialize(_count_baskets(examples, items))
        frequent_rules = self._frequent_rules(
            baskets, items, math.ceil(min_count), total
        )
        support_count = col("agreeing")
        candidates = frequent_rules.withColumns(
            {
                "confidence": support_count / col("count"),
                "support": support_count / total,
            }
        )
        base_rate = (
            when(col("verdict") == BLOCK, num_blocked).otherwise(total - num_blocked)
            / total
        )
        is_strong = (col("confidence") >= self.min_confidence) & (
            col("confidence") > base_rate
        )
        rules = candidates.where(is_strong).select(
            "items", "verdict", "confidence", "support", "anchor"
        )
        tokens = items.select(explode("tokens").alias("token"), "item")
        return MinedRules(
            materialize(_drop_redundant_rules(materialize(rules))), tokens
        )

    def _frequent_rules(
        self, baskets: DataFrame, items: DataFrame, min_count: int, total: int
    ) -> DataFrame:
        """Return frequent rules with their match ``count`` and support count, ``agreeing``.

        If tails contribute less than half of the minimum support, FP-growth finds the rule from
        the heads alone. Otherwise the rule is grown from its anchor.
        """
        tail_items = F.slice("items", self.fp_growth_items + 1, size("items"))
        tails = baskets.withColumn("item", explode(tail_items))
        tail_counts = tails.groupBy("item", "verdict").agg(
            F.sum("repeats").alias("repeats")
        )
        max_tail_count = tail_counts.agg(F.max("repeats")).first()[0] or 0
        half_min_count = (min_count + 1) // 2
        head_rules = self._by_fp_growth(
            baskets, min_count - min(max_tail_count, half_min_count - 1), total
        )
        rules = materialize(_with_anchor(head_rules, items))
        if max_tail_count:
            rules = _add_tail_support(tails, rules).where(col("agreeing") >= min_count)
        if max_tail_count >= half_min_count:
            tail_rules = _grow(baskets, self.fp_growth_items, min_count, half_min_count)
            rules = union_all([rules, *tail_rules]).distinct()
        return rules

    def _by_fp_growth(
        self, baskets: DataFrame, min_count: int, total: int
    ) -> DataFrame:
        transactions = baskets.withColumn(
            "repeat", explode(sequence(lit(1), "repeats"))
        )
        head = array_append(F.slice("items", 1, self.fp_growth_items), col("verdict"))
        # FP-growth rounds minSupport up to a count; subtract 0.5 so float error cannot overshoot.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / total)
        verdicts = lit([ALLOW, BLOCK])
        itemsets = materialize(
            fp_growth.fit(
                materialize(transactions.select(head.alias("items")))
            ).freqItemsets.select(
                array_sort(array_except("items", verdicts)).alias("items"),
                get(array_intersect("items", verdicts), 0).alias("verdict"),
                "freq",
            )
        )
        antecedents = itemsets.where(isnull("verdict")).selectExpr(
            "items", "freq AS count"
        )
        return (
            itemsets.dropna()
            .withColumnRenamed("freq", "agreeing")
            .join(antecedents, "items")
        )


def apply_site_rules(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return each row's id, ``url``, ``host``, ``path``, matching site ``rule`` and ``verdict``."""
    url_col = col(url)
    return (
        pages.select(id_column, url_col, extract_host(url_col), extract_path(url_col))
        .toDF(id_column, "url", "host", "path")
        .withColumn("listed", match_longest_rule(col("host"), col("path"), site_rules))
        .select(id_column, "url", "host", "path", "listed.*")
    )


def classify_urls(
    pages: DataFrame,
    mined: MinedRules,
    site_rules: Sequence[SiteRule] = (),
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``evidence`` and ``confidence``.

    The longest matching site ``rule`` takes precedence. Otherwise the best mined rule applies,
    ranked by confidence, then support, then block before allow, then the last ``evidence`` in sort
    order. The evidence is the URL's first token, in sort order, for each of the rule's items.

    Unmatched URLs are allowed. So are URLs that are null or have no ``://``, which get an empty
    host and path. URLs are never truncated, and each row is classified by its own URL regardless
    of its id. Other columns are ignored, and empty input returns no rows.
    """
    site_verdicts = apply_site_rules(pages, site_rules, id_column, url)
    unmatched_urls = site_verdicts.where(col("rule").isNull()).select("url").distinct()
    tokens = unmatched_urls.withColumn("token", explode(tokenize_url(col("url"))))
    url_items = (
        lookup_join(
            tokens, mined.items, ["token"], "inner", table_size=mined.items.count()
        )
        .groupBy("url", "item")
        .agg(F.min("token").alias("token"))
        .groupBy("url")
        .agg(map_from_entries(collect_list(struct("item", "token"))).alias("own"))
        .withColumn("items", map_keys("own"))
    )
    evidence = array_sort(transform("match.items", lambda item: col("own")[item]))
    rank_columns = "match.confidence", "match.support", "match.verdict"
    rank_key = struct(*rank_columns, evidence.alias("tokens"))
    matches = _match_rules(url_items.withColumn("item", explode("items")), mined.rules)
    best_matches = materialize(
        matches.groupBy("url").agg(F.max(rank_key).alias("match"))
    )
    return site_verdicts.join(best_matches, "url", "left").select(
        id_column,
        "host",
        "path",
        "rule",
        coalesce("verdict", "match.verdict", lit(ALLOW)).alias("verdict"),
        array_join("match.tokens", " ").alias("evidence"),
        "match.confidence",
    )


def _match_rules(probes: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each probe to the rules anchored at its ``item`` that are a subset of its ``items``.

    Rules are indexed by their least frequent item only, so frequent items have short posting
    lists. Any list that is still too long is split across several rows.
    """
    num_parts = ceil(count("*") / _LISTED_RULES).alias("parts")
    anchors = rules.groupBy(col("anchor").alias("item")).agg(num_parts)
    num_rules = rules.count()
    index = (
        rules.select(col("anchor").alias("item"), struct("*").alias("rule"))
        .join(anchors, "item")
        .groupBy("item", (pmod(F.hash("rule.items"), "parts") + 1).alias("part"))
        .agg(collect_list("rule").alias("rules"))
    )
    replicated_probes = lookup_join(
        probes, anchors, ["item"], "inner", table_size=num_rules
    ).withColumn("part", explode(expr("sequence(1L, parts)")))

    def is_subset(rule: Column) -> Column:
        return forall(rule["items"], lambda item: array_contains("items", item))

    return lookup_join(
        replicated_probes, index, ["item", "part"], "inner", table_size=num_rules
    ).select(*probes.columns, explode(F.filter("rules", is_subset)).alias("match"))


def _count_aggregates() -> tuple[Column, Column]:
    blocked_count = when(col("verdict") == BLOCK, col("repeats")).otherwise(0)
    return F.sum("repeats").alias("count"), F.sum(blocked_count).alias("blocked")


def _frequent_items(examples: DataFrame, min_count: float) -> DataFrame:
    """Merge frequent ``tokens`` that occur in exactly the same examples into one ``item``.

    Each item is named after its first token in sort order. Sets of examples are compared by their
    size and the sum of their 64-bit hashes.
    """
    return (
        examples.withColumn(
            "example", xxhash64("verdict", "tokens").cast("decimal(20, 0)")
        )
        .withColumn("token", explode("tokens"))
        .groupBy("token")
        .agg(F.sum("repeats").alias("count"), F.sum("example").alias("examples"))
        .where(col("count") >= min_count)
        .groupBy("count", "examples")
        .agg(F.min("token").alias("item"), collect_list("token").alias("tokens"))
        .drop("examples")
    )


def _count_baskets(examples: DataFrame, items: DataFrame) -> DataFrame:
    """Count examples by verdict and ``items`` list (most frequent first, possibly empty)."""
    tokens = examples.select(
        "verdict",
        "repeats",
        xxhash64("tokens").alias("example"),
        explode_outer("tokens").alias("token"),
    )
    item_ranks = items.select(
        col("item").alias("token"), struct("count", "item").alias("ranked")
    )
    return (
        lookup_join(tokens, item_ranks, ["token"], table_size=items.count())
        .groupBy("verdict", "repeats", "example")
        .agg(sort_array(collect_list("ranked"), asc=False)["item"].alias("items"))
        .groupBy("verdict", "items")
        .agg(F.sum("repeats").alias("repeats"))
    )


def _add_tail_support(tails: DataFrame, rules: DataFrame) -> DataFrame:
    """Add counts for the examples that match a rule but have its anchor in their tail."""
    support_count = when(
        col("verdict") == col("match.verdict"), col("repeats")
    ).otherwise(0)
    tail_counts = _match_rules(tails, rules).select(
        "match.items",
        "match.verdict",
        "match.anchor",
        col("repeats").alias("count"),
        support_count.alias("agreeing"),
    )
    sums = (F.sum(name).alias(name) for name in ("count", "agreeing"))
    return (
        rules.unionByName(tail_counts).groupBy("items", "verdict", "anchor").agg(*sums)
    )


def _grow(
    baskets: DataFrame, head_size: int, min_count: int, min_tail_count: int
) -> list[DataFrame]:
    """Return, per rule length, the frequent rules with at least ``min_tail_count`` tail support.

    A rule is extended from its anchor with increasingly frequent items while it has counterexamples.
    """
    occurrences = baskets.select(
        "*", posexplode("items").alias("place", "anchor")
    ).selectExpr(
        "verdict AS label",
        "repeats",
        f"IF(place >= {head_size}, repeats, 0) AS in_tail",
        "array(anchor) AS items",
        "slice(items, 1, place) AS commoner",
    )
    levels: list[DataFrame] = []
    while True:
        label_matches = col("label") == col("verdict")
        rules = (
            occurrences.withColumn("verdict", explode(lit([ALLOW, BLOCK])))
            .groupBy("items", "verdict")
            .agg(
                F.sum("repeats").alias("count"),
                F.sum(when(label_matches, col("repeats"))).alias("agreeing"),
                F.sum(when(label_matches, col("in_tail"))).alias("in_tail"),
            )
            .where(f"agreeing >= {min_count} AND in_tail >= {min_tail_count}")
            .drop("in_tail")
        )
        levels.append(
            materialize(
                _prune_unproductive_rules(rules, levels[-1]) if levels else rules
            )
        )
        frontier = levels[-1].where("agreeing < count").select("items").distinct()
        if not (frontier_size := frontier.count()):
            break
        occurrences = materialize(
            lookup_join(
                occurrences, frontier, ["items"], "left_semi", table_size=frontier_size
            )
        )
        extension_exprs = {
            "items": "array_append(items, item)",
            "commoner": "slice(commoner, 1, place)",
        }
        occurrences = occurrences.select(
            "*", posexplode("commoner").alias("place", "item")
        ).select(
            *(
                expr(extension_exprs.get(name, name)).alias(name)
                for name in occurrences.columns
            )
        )
    output_columns = {"anchor": col("items")[0], "items": array_sort("items")}
    return [level.withColumns(output_columns) for level in levels]


def _prune_unproductive_rules(rules: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep the rules in which each non-anchor item excludes a counterexample of the other items.

    An item that excludes none cannot raise the confidence of this rule or of any superset, so all
    of those rules are redundant.
    """
    sub_rules = previous_level.selectExpr(
        "items AS part", "verdict", "count - agreeing AS against_part"
    )
    return (
        rules.withColumn("item", explode(F.slice("items", 2, size("items"))))
        .withColumn("part", array_remove("items", col("item")))
        .join(sub_rules, ["part", "verdict"])
        .where("count - agreeing < against_part")
        .groupBy(*rules.columns)
        .agg(count("*").alias("useful"))
        .where(col("useful") == size("items") - 1)
        .drop("useful")
    )


def _with_anchor(rules: DataFrame, items: DataFrame) -> DataFrame:
    item_ranks = items.select("item", struct("count", "item").alias("ranked"))
    rule_items = rules.withColumn("item", explode("items"))
    return (
        lookup_join(rule_items, item_ranks, ["item"], "inner", table_size=items.count())
        .groupBy(*rules.columns)
        .agg(F.min("ranked")["item"].alias("anchor"))
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that have a sub-rule with the same verdict and equal or higher confidence."""
    is_subsumed = (
        (size("match.items") < size("items"))
        & (col("match.verdict") == col("verdict"))
        & (col("match.confidence") >= col("confidence"))
    )
    return (
        _match_rules(rules.withColumn("item", explode("items")), rules)
        .groupBy(*rules.columns)
        .agg(bool_or(is_subsumed).alias("redundant"))
        .where(~col("redundant"))
        .drop("redundant")
    )


def _empty_rules(df: DataFrame) -> MinedRules:
    rules = df.limit(0).select(inline(lit(None).cast(f"array<struct<{RULES_SCHEMA}>>")))
    return MinedRules(rules, rules.selectExpr("anchor AS token", "anchor AS item"))

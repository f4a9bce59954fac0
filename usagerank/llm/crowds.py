"""Similarity search in neighbourhoods too large to compare every pair of pages.

These consist of near duplicates and templated text. Each member is stored as its symmetric
difference from the *centre*, the shingles that most members have. Its tokens are then the uncommon
shingles it contains and the common ones it lacks.

Near duplicates are merged cheaply by first comparing each page with just two others. That leaves
the links between different components. With tokens ordered rarest first, a pair's overlap is at
most the number of tokens from its rarest shared token onwards. The members containing each token
therefore form a *block*, excluding those for which this bound is too low for a link. Texts that
fill the same template with different values end up in few blocks or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    size,
    when,
    xxhash64,
)

from usagerank.llm import components
from usagerank.llm.set_pages import PagedSetSearch
from usagerank.operators.ordering import running_totals
from usagerank.operators.skew import lookup_join
from usagerank.runtime import materialize

_MEMBER_COLUMNS = [
    "fingerprint",
    "first_id",
    "copies",
    "component",
    "group",
    "excess",
    "volume",
]

# A block counts as small if this many blocks of its size fit into one page.
_SMALL_BLOCKS_PER_PAGE = 4


def search_large_groups(
    search: PagedSetSearch, large_groups: DataFrame, all_links: bool
) -> DataFrame:
    """Return link summaries for paged duplicate classes that have a ``shingles`` column.

    If ``all_links`` is false, the summaries give correct components but not valid link counts.
    """
    differences = _diff_from_centre(materialize(large_groups)).drop("centre")
    sets = materialize(differences.withColumn("length", size("shingles")))
    members = search.seats(sets.drop("shingles", "page"), col("length").cast("long"))
    if all_links:
        singletons = members.withColumn("component", col("fingerprint.low"))
        return _search_blocks(search, sets, singletons, may_repeat_pairs=False)

    nearby_links = materialize(search.search(sets, search.pages(members), nearby=True))
    component_ids = components.connected_components(
        nearby_links.select("first_id", "root")
    )
    members = materialize(
        members.join(component_ids.toDF("first_id", "component"), "first_id", "left")
        .withColumn("component", coalesce("component", "first_id"))
        .drop("group")
    )
    large_component = when(F.sum("volume") > search.page_tokens, col("component"))
    grouped = _join_skewed_totals(
        members, members.groupBy("component").agg(large_component.alias("group"))
    )
    return nearby_links.union(
        _search_blocks(search, sets, grouped, may_repeat_pairs=True)
    )


def _diff_from_centre(large_groups: DataFrame) -> DataFrame:
    """Replace ``shingles`` with their symmetric difference from the neighbourhood's centre.

    Any centre gives the same links, so it is computed from the median page. It also includes the
    sentinel shingle 0, which no text contains. All members therefore share one token, so every pair
    has a block in common.
    """
    page_keys = ["neighbourhood", "page"]
    pages = materialize(large_groups.groupBy(*page_keys).agg(count("*").alias("rows")))
    median_pages = pages.groupBy("neighbourhood").agg(
        percentile_approx("page", 0.5).alias("page")
    )
    is_majority = 2 * col("count") > col("rows")
    centres = (
        lookup_join(
            large_groups,
            median_pages.join(pages, page_keys),
            page_keys,
            "inner",
            table_size=pages.count(),
        )
        .select("neighbourhood", "rows", explode("shingles").alias("shingle"))
        .groupBy("neighbourhood", "rows", "shingle")
        .count()
        .groupBy("neighbourhood")
        .agg(
            array_append(collect_list(when(is_majority, col("shingle"))), 0).alias(
                "centre"
            )
        )
    )
    added = array_except("shingles", "centre")
    missing = array_except("centre", "shingles")
    page_centres = pages.join(centres, "neighbourhood").drop("rows")
    return large_groups.join(page_centres, page_keys).withColumn(
        "shingles", concat(added, missing)
    )


def _search_blocks(
    search: PagedSetSearch, sets: DataFrame, members: DataFrame, may_repeat_pairs: bool
) -> DataFrame:
    """Return summaries covering at least every link between different ``component`` values."""
    members = materialize(
        members.join(sets.select("fingerprint", "shingles"), "fingerprint")
    )
    memberships = materialize(_block_memberships(search, members))
    if memberships.isEmpty():
        return memberships.selectExpr(
            "fingerprint", "first_id", "first_id AS root", "0L AS links"
        )
    regrouped = (
        _join_skewed_totals(
            memberships, _assign_neighbourhoods(search, memberships, may_repeat_pairs)
        )
        .groupBy(col("destination").alias("neighbourhood"), *_MEMBER_COLUMNS)
        .agg(F.max("capacity").alias("capacity"))
    )
    return search.search(sets, search.pages(regrouped))


def _assign_neighbourhoods(
    search: PagedSetSearch, memberships: DataFrame, may_repeat_pairs: bool
) -> DataFrame:
    """Map each ``block`` to a new neighbourhood, packing small blocks together up to one page.

    If blocks overlap so much that searching them separately costs more, their members stay together.
    """

    def estimate_cost(volume: Column, total_volume: Column) -> Column:
        return volume.cast("double") * ceil(total_volume / search.page_tokens)

    is_blocking_cheaper = F.sum("cost") < estimate_cost(
        F.sum("volume"), F.sum("volume")
    )
    plans = (
        memberships.groupBy("neighbourhood", "fingerprint", "volume")
        .agg(F.sum(estimate_cost(col("volume"), col("total"))).alias("cost"))
        .groupBy("neighbourhood")
        .agg((is_blocking_cheaper & lit(may_repeat_pairs)).alias("by_blocks"))
    )
    small_limit = search.page_tokens // _SMALL_BLOCKS_PER_PAGE
    blocks = memberships.selectExpr(
        "neighbourhood", "block", f"IF(total <= {small_limit}, total, 0) AS packed"
    )
    block_offsets = running_totals(
        blocks.distinct(), ["neighbourhood"], ["block"], ["packed"]
    )
    bin_id = xxhash64(
        "neighbourhood", expr(f"running_packed div {search.page_tokens - small_limit}")
    )
    destination = (
        when(~col("by_blocks"), col("neighbourhood"))
        .when(col("packed") > 0, bin_id)
        .otherwise(col("block"))
    )
    return _join_skewed_totals(block_offsets, plans).select(
        "block", destination.alias("destination")
    )


def _block_memberships(search: PagedSetSearch, members: DataFrame) -> DataFrame:
    """Return one row per member and candidate ``block``, with the block's ``total`` volume.

    Tokens that occur in exactly the same members, such as the shingles of one word, share a block.
    """
    member_columns = ["neighbourhood", *_MEMBER_COLUMNS]
    tolerance = expr(f"size * {100 - search.percent} div {search.percent}")
    postings = members.select(
        *member_columns,
        (col("length") - tolerance).alias("needed"),
        explode("shingles").alias("token"),
    ).withColumn("block", xxhash64("neighbourhood", "token"))
    frequency_window = Window.partitionBy("fingerprint").orderBy(
        desc("holders"), "name"
    )
    capacity = (search.worth * col("rest") - col("excess")).alias("capacity")
    memberships = (
        _filter_multi_component_blocks(
            postings, holders=count("*"), name=bit_xor("fingerprint.low")
        )
        .withColumn("rest", count("*").over(frequency_window))
        .where(col("rest") >= col("needed"))
        .select(*member_columns, col("name").alias("block"), capacity)
        .distinct()
    )
    bounds = {"low": F.min("excess"), "high": F.max("capacity")}
    candidates = _filter_multi_component_blocks(
        materialize(memberships), **bounds
    ).where("capacity >= low AND high >= excess")
    return _filter_multi_component_blocks(
        candidates.drop(*bounds), total=F.sum("volume")
    )


def _filter_multi_component_blocks(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep rows whose block spans multiple components, and add the given per-block aggregates."""
    is_mixed = (F.min("component") < F.max("component")).alias("mixed")
    blocks = rows.groupBy("block").agg(
        is_mixed, *(aggregates[name].alias(name) for name in aggregates)
    )
    return _join_skewed_totals(rows, blocks.where("mixed").drop("mixed"))


def _join_skewed_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner join on the first column of ``totals``, a join key that may be skewed in ``rows``."""
    lookup = components.store_step(totals)
    return lookup_join(
        rows, lookup, lookup.columns[:1], "inner", table_size=lookup.count()
    )

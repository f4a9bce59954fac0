"""Tests for URL parsing, site rules and association rule mining. All URLs are synthetic."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations, compress, product

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from usagerank.llm import url_filter
from usagerank.llm.queries import SITE_RULES
from usagerank.llm.url_filter import MinedRules, RuleMiner, classify_urls
from usagerank.operators.reshape import create_small_dataframe

MINER = RuleMiner(min_support=0.03, min_confidence=0.85)


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string")
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, verdict string")
    )


@pytest.fixture(scope="module")
def examples():
    """Return (url, tokens, verdict) rows. "free" and "pills" are blocked together, not alone."""
    rng, samples = random.Random(0), []
    for _ in range(400):
        host = rng.choice(["free", "shop", "news"])
        topic = rng.choice(["pills", "books", "games"])
        page = rng.choice("123")
        blocked = ((host, topic) == ("free", "pills")) != (rng.random() < 0.02)
        tokens = {
            f"host:{host}",
            "host:test",
            f"path:{topic}",
            "query:p",
            f"query:{page}",
        }
        url = f"https://{host.title()}.test/{topic}?p={page}#pills"
        samples.append((url, tokens, "block" if blocked else "allow"))
    return samples


@pytest.fixture(scope="module")
def rules(spark, examples):
    rows = [(i, url, verdict) for i, (url, _, verdict) in enumerate(examples)]
    return MINER.mine(
        make_labelled_df(spark, [*rows, (None, None, None), (1, "http://x", "unsure")])
    )


def brute_force_rules(examples):
    """Compute the rules expected from ``MINER`` on 400 examples by counting every token subset."""
    itemset_counts = defaultdict(Counter)
    strong_rules = {}
    class_counts = Counter(verdict for *_, verdict in examples)
    for (tokens, verdict), frequency in Counter(
        (frozenset(t), v) for _, t, v in examples
    ).items():
        for antecedent in subsets(sorted(tokens), len(tokens)):
            itemset_counts[antecedent][verdict] += frequency
    for antecedent, verdict_counts in itemset_counts.items():
        for verdict, hits in verdict_counts.items():
            count = verdict_counts.total()
            if (
                hits >= 12
                and hits / count >= 0.85
                and hits * 400 > class_counts[verdict] * count
            ):
                strong_rules[antecedent, verdict] = (hits / count, hits / 400)
    return [
        (" ".join(antecedent), verdict, *metrics)
        for (antecedent, verdict), metrics in strong_rules.items()
        if not any(
            (subset, verdict) in strong_rules
            and strong_rules[subset, verdict][0] >= metrics[0]
            for subset in subsets(antecedent, len(antecedent) - 1)
        )
    ]


def subsets(tokens, max_size):
    return (
        subset
        for size in range(1, max_size + 1)
        for subset in combinations(tokens, size)
    )


def assert_same_rules(mined, expected):
    """Expand each item-level rule into its token combinations and compare with ``expected``."""
    tokens_by_item = defaultdict(list)
    for token, item in collect_rows(mined.items):
        tokens_by_item[item].append(token)
    actual = [
        (" ".join(sorted(combination)), *metrics)
        for items, *metrics, _ in collect_rows(mined.rules)
        for combination in product(*map(tokens_by_item.get, items))
    ]
    assert_same_rows(actual, expected)


def brute_force_verdict(tokens, rules):
    matching_rules = [
        (confidence, support, verdict, antecedent.split())
        for antecedent, verdict, confidence, support in rules
        if tokens.issuperset(antecedent.split())
    ]
    confidence, _, verdict, evidence = max(
        matching_rules, default=(None, None, "allow", [])
    )
    return verdict, " ".join(evidence) or None, confidence


def test_mined_rules_match_brute_force(rules, examples):
    expected = brute_force_rules(examples)
    assert ("host:free path:pills", "block") in [rule[:2] for rule in expected]
    assert_same_rules(rules, expected)


@pytest.mark.parametrize("head", [0, 4])
def test_limiting_fp_growth_items_yields_same_rules(spark, examples, head):
    rows = [(i, url, verdict) for i, (url, _, verdict) in enumerate(examples)]
    mined = replace(MINER, fp_growth_items=head).mine(make_labelled_df(spark, rows))
    assert_same_rules(mined, brute_force_rules(examples))


@pytest.mark.usefixtures("large_table_joins")
def test_mining_uses_only_fp_growth_when_few_urls_are_long(
    spark, examples, monkeypatch
):
    all_tokens = set().union(*(tokens for _, tokens, _ in examples))
    long_url = "http://free.shop.news.test/pills/books/games?p=1&2&3"
    samples = examples[:396] + [
        (long_url, all_tokens, verdict) for verdict in ["block", "allow"] * 2
    ]
    monkeypatch.delattr(url_filter, "_grow")
    df = make_labelled_df(
        spark, [(i, url, verdict) for i, (url, _, verdict) in enumerate(samples)]
    )
    assert_same_rules(
        replace(MINER, fp_growth_items=5).mine(df), brute_force_rules(samples)
    )


def test_indexed_rule_lookup_matches_full_scan(spark, monkeypatch):
    """Use only two confidence and two support values so most verdicts depend on tie-breaking."""
    rng = random.Random(0)
    vocabulary = [f"path:t{i}" for i in range(9)]
    antecedents = rng.sample(list(subsets(vocabulary, 3)), 70)
    rules = [
        (
            list(antecedent),
            *map(rng.choice, (["allow", "block"], [0.9, 1.0], [0.1, 0.2])),
            antecedent[0],
        )
        for antecedent in antecedents
    ]
    items_df = create_small_dataframe(
        spark, [(token, token) for token in vocabulary], "token string, item string"
    )
    url_tokens = [rng.sample(vocabulary, rng.randint(0, 6)) for _ in range(200)]
    urls = [
        "http://a.test/" + "/".join(token[5:] for token in tokens)
        for tokens in url_tokens
    ]
    monkeypatch.setattr(url_filter, "_LISTED_RULES", 3)
    mined = MinedRules(
        create_small_dataframe(spark, rules, url_filter.RULES_SCHEMA), items_df
    )
    classified_df = classify_urls(pages(spark, list(enumerate(urls))), mined).drop(
        "host", "path", "rule"
    )
    reference_rules = [
        (" ".join(antecedent), *fields) for antecedent, *fields, _ in rules
    ]
    expected = [
        (i, *brute_force_verdict(set(tokens), reference_rules))
        for i, tokens in enumerate(url_tokens)
    ]
    assert_same_rows(classified_df, expected)


def test_always_cooccurring_tokens_are_merged_into_one_item(spark):
    groups = ["/".join(f"{letter}{i}" for i in range(40)) for letter in "abc"]
    rows = [
        (
            1,
            "http://x.test/" + "/".join(compress(groups, mask)),
            "block" if all(mask) else "allow",
        )
        for mask in product([0, 1], repeat=3)
    ]
    mined = RuleMiner().mine(make_labelled_df(spark, rows * 5))
    assert collect_rows(mined.rules.select("items")) == [
        (["path:a0", "path:b0", "path:c0"],)
    ]
    classified_df = classify_urls(
        pages(spark, [(1, "http://y/c7/a39/b2/a4"), (2, "http://y/a1/b1")]), mined
    )
    expected = [(1, "block", "path:a39 path:b2 path:c7"), (2, "allow", None)]
    assert_same_rows(classified_df.select("page_id", "verdict", "evidence"), expected)


def test_rules_match_brute_force_with_many_frequent_tokens(spark):
    """Two hosts and two paths are predictive only in pairs; 11 query tokens correlate weakly."""
    rng, examples = random.Random(0), []
    for host, path in list(product(["casino", "news"], ["live/bet", "help"])) * 10:
        verdict = "block" if (host == "casino") == (path == "live/bet") else "allow"
        token_probability = 0.97 if verdict == "block" else 0.8
        query = [f"q{i}" for i in range(11) if rng.random() < token_probability]
        tokens = {f"host:{host}", *(f"path:{segment}" for segment in path.split("/"))}
        tokens |= {f"query:{param}" for param in query}
        examples += [(f"http://{host}/{path}?{'&'.join(query)}", tokens, verdict)] * 10
    mined = MINER.mine(
        make_labelled_df(spark, [(1, url, verdict) for url, _, verdict in examples])
    )
    assert_same_rules(mined, brute_force_rules(examples))
    classified_df = classify_urls(pages(spark, [(1, "http://casino.test/live")]), mined)
    assert collect_rows(classified_df.select("verdict", "evidence")) == [
        ("block", "host:casino path:live")
    ]


def test_uses_longest_matching_site_rule_and_falls_back_to_mined_rules(spark, rules):
    long_path = "/" + "x/" * 50_000 + "pills"
    cases = [
        ("http://a.NET/x?q=/en/", "a.net", "/x", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        (
            "https://free.example.net/en/pills",
            "free.example.net",
            "/en/pills",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://example.com/de/#://b", "example.com", "/de/", "example.com/de/", "block"),
        ("http://É.org/fr/\n1", "É.org", "/fr/\n1", "org/fr/", "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?/x", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "http://www.FREE.io/cheap-Pills",
            "www.free.io",
            "/cheap-Pills",
            None,
            "block",
        ),
        (f"http://free.io{long_path}", "free.io", long_path, None, "block"),
        ("http://free.io/music", "free.io", "/music", None, "allow"),
        ("http://pills.io/free", "pills.io", "/free", None, "allow"),
        ("free.net/pills", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(page_id, *case) for page_id in (1, 1, None) for case in cases]
    classified_df = classify_urls(
        pages(spark, [row[:2] for row in rows]), rules, SITE_RULES
    )
    assert_same_rows(
        classified_df.drop("evidence", "confidence"),
        [(i, *rest) for i, _, *rest in rows],
    )
    assert collect_rows(classify_urls(pages(spark, []), rules, SITE_RULES)) == []


@pytest.mark.parametrize(
    "rows", [[], [(1, "http://a.test/", "block")] * 9], ids=["none", "block"]
)
def test_empty_or_single_class_training_data_defaults_to_allow(spark, rows):
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.test/")]), MINER.mine(make_labelled_df(spark, rows))
    )
    assert collect_rows(classified_df) == [
        (1, "a.test", "/", None, "allow", None, None)
    ]


def test_repeated_long_url_does_not_cause_itemset_explosion(spark):
    long_url = "http://spam.test/" + "/".join(f"w{i}" for i in range(60))
    rows = [(1, long_url, "block")] * 10 + [(2, "http://fine.test/", "allow")] * 20
    mined = RuleMiner().mine(make_labelled_df(spark, [*rows, (3, None, "allow")]))
    blocked_tokens = ["host:spam", *(f"path:w{i}" for i in range(60))]
    expected = [(token, "block", 1.0, 10 / 31) for token in blocked_tokens]
    assert_same_rules(mined, [("host:fine", "allow", 1.0, 20 / 31), *expected])

"""URL parsing and matching against manually curated site allowlists and blocklists."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULE_MATCH_TYPE = "struct<rule: string, verdict: string>"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


class SiteRule(NamedTuple):
    """A verdict for a host and all its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the text from the first ``://`` to ``/``, ``?`` or ``#``, ASCII-lowercased, or ''."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or '' if there is none."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens, each prefixed with its URL component."""

    def extract_tokens(prefix: str, group_index: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(_TOKEN_PATTERN), 0
        )
        return transform(tokens, lambda token: concat(lit(prefix), token))

    return array_distinct(
        concat(
            extract_tokens("host:", 1),
            extract_tokens("path:", 2),
            extract_tokens("query:", 3),
        )
    )


def match_longest_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null. Block wins ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    )
    match_exprs = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(
                _RULE_MATCH_TYPE
            ),
        )
        for rule in sorted_rules
    )
    return coalesce(*match_exprs, lit(None).cast(_RULE_MATCH_TYPE))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)

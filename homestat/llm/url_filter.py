"""Judging URLs by host and path rules and by a weighted vocabulary.

The longest rule that fits decides. Where none fits, an Aho-Corasick automaton finds all terms of
the vocabulary in the URL in one pass: one strict term, or several distinct soft ones, block it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that block a URL alone, and terms of which SOFT_HITS distinct ones do.
STRICT = ("porn", "xxx", "casino", "viagra", "cialis", "escort", "hentai", "torrent", "warez", "phishing", "malware")
SOFT = (
    "adult", "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "deal", "deals", "free", "gambling", "jackpot",
    "loan", "loans", "lottery", "nude", "pharmacy", "pills", "poker", "prize", "replica", "sex", "slots", "track", "win", "winner",
)
SOFT_HITS = 2
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_host(url: Column) -> Column:
    """Between the first :// and the next /, ?, # or end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule whose host is the URL's or above it and whose path begins the URL's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def vocabulary_hits(url: Column, strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> Column:
    """A struct of the numbers of distinct strict and soft terms that stand as words in the URL.

    A term must not touch a letter on either side. A-Z count as a-z; a null URL has none.
    """
    terms = {term: 0 for term in soft} | {term: 1 for term in strict}

    def count(urls: pd.Series) -> pd.DataFrame:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term, kind in terms.items():
            automaton.add_word(term, (term, kind))
        automaton.make_automaton()
        rows = []
        for url in urls:
            text = f" {(url or '').lower()} "
            hits = {
                found for end, found in automaton.iter(text)
                if not text[end + 1].isalpha() and not text[end - len(found[0])].isalpha()
            }
            rows.append((sum(kind for _, kind in hits), sum(not kind for _, kind in hits)))
        return pd.DataFrame(rows, columns=["strict", "soft"])

    count.__annotations__ = {"urls": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(count, "strict int, soft int")(url)


def judge_urls(urls: DataFrame, url_col: str = "url", rules: Mapping[str, str] = RULES, soft_hits: int = SOFT_HITS) -> DataFrame:
    """`urls` with host, path, rule and verdict (allow or block) of each row.

    `rules` maps a host and path start, like `example.com/en/`, to a verdict for that host and its
    subdomains. rule is the longest one that fits, or null; then one strict term or `soft_hits`
    distinct soft ones of the vocabulary block. Null URLs and those without :// have an empty
    host and path, fit no rule and are judged by the vocabulary. All rows stay; columns with
    the new names are replaced.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    rule = fitting_rule(F.col("_judged.host"), F.col("_judged.path"), list(rules))
    by_rule = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    hits = F.col("_judged.hits")
    by_terms = F.when((hits["strict"] > 0) | (hits["soft"] >= soft_hits), "block").otherwise("allow")
    judged = urls.withColumn("_judged", F.struct(host.alias("host"), path.alias("path"), vocabulary_hits(F.col(url_col)).alias("hits")))
    judged = judged.withColumns({"host": F.col("_judged.host"), "path": F.col("_judged.path"), "rule": rule})
    verdict = by_terms if by_rule is None else F.coalesce(by_rule[F.col("rule")], by_terms)
    return judged.withColumn("verdict", verdict).drop("_judged")

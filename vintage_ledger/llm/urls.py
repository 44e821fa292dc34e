"""URL filtering by host rules and a weighted vocabulary."""

from __future__ import annotations

from typing import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One such word is enough to reject a page.
STRICT_TERMS = (
    "blackjack", "camgirl", "casino", "cialis", "escorts", "gambling", "hentai", "jackpot",
    "malware", "milf", "nude", "payday-loan", "phishing", "porn", "porno", "roulette",
    "sexcam", "slots", "spam", "viagra", "warez", "xxx",
)
#: Words that are common on good pages too: several different ones reject a page.
SOFT_TERMS = (
    "adult", "ads", "bet", "bets", "betting", "bonus", "cheap", "crack", "dating", "deal",
    "discount", "farm", "free", "keygen", "lottery", "meds", "pharmacy", "pills", "poker",
    "replica", "serial", "sex", "torrent", "track", "tracker", "win", "winner",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*(/[^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (such as ``example.org/es/``) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = (host == name) | host.endswith(f".{name}")
        found = F.when(fits & path.startswith(slash + start), F.lit(rule)).otherwise(found)
    return found


def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (term, False))
    for term in strict:
        automaton.add_word(term, (term, True))
    automaton.make_automaton()
    return automaton


def _count_terms(strict: tuple[str, ...], soft: tuple[str, ...]):
    """Distinct strict and soft terms that stand as whole words in each text."""
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(strict, soft)
        for texts in batches:
            rows = []
            for text in texts:
                hits: tuple[set[str], set[str]] = (set(), set())
                for last, (term, is_strict) in automaton.iter(text):
                    first = last - len(term) + 1
                    if not (text[first - 1:first].isalpha() or text[last + 1:last + 2].isalpha()):
                        hits[is_strict].add(term)
                rows.append((len(hits[True]), len(hits[False])))
            yield pd.DataFrame(rows, columns=["strict", "soft"])
    return count


def judge_urls(pages: DataFrame, rules: dict[str, str], strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, most_soft: int = 1) -> DataFrame:
    """Allow or block every page by its URL.

    The longest fitting rule decides.  Without one, a page is blocked when its host and path
    hold a strict term, or more than ``most_soft`` different soft ones, as whole words: a
    letter right before or after makes it another word.  ``rules`` maps such prefixes as
    ``example.org/es/`` to ``allow`` or ``block``; like the terms they are a list that people
    keep, so they travel with the plan.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``,
    ``strict_terms`` and ``soft_terms`` for each row.  A null URL, or one without ``://``, has
    an empty host and path and is allowed.
    """
    count = F.pandas_udf(_count_terms(strict, soft), "strict int, soft int")
    host, path = host_and_path(F.col("url").cast("string"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
              .withColumn("terms", count(F.lower(F.concat("host", "path")))))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    bad = (F.col("terms.strict") > 0) | (F.col("terms.soft") > most_soft)
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce(by_rule, F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"))

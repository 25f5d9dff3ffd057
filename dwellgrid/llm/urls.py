"""URL filter: host and path rules first, then a weighted vocabulary of terms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these as a word of its own anywhere in a url rejects the page.
STRICT_TERMS = """
casino porn porno pornhub xxx hentai camgirls escort escorts viagra cialis pharmacy-online jackpot poker slots
bookmaker sportsbook warez keygen torrents phishing malware botnet carding spam
""".split()
#: Several different ones of these reject the page; a single one is common in good urls.
SOFT_TERMS = """
ads adult bet bets betting bonus buy cheap cracked crypto dating deal deals discount download earn farm free
gambling giveaway hack hot loan loans lottery meds money nude offer pill pills promo replica sale sex sexy track
tracker winner win
""".split()


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, all its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: str) -> Column:
    """Between the first "://" and the next "/", "?" or "#", with A-Z lower-cased; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to "?" or "#"; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching_rule(rules: dict[str, list[Rule]], host: str, path: str) -> Rule | None:
    found = None
    while host:
        for rule in rules.get(host, ()):
            if path.startswith(rule.path) and (found is None or len(rule.name) > len(found.name)):
                found = rule
        host = host.partition(".")[2]
    return found


def _terms(automaton: ahocorasick.Automaton, url: str) -> tuple[set[str], set[str]]:
    """Strict and soft terms that stand in a url with no letter or digit beside them."""
    found: tuple[set[str], set[str]] = (set(), set())
    for end, (term, soft) in automaton.iter(url):
        start = end - len(term) + 1
        if not url[start - 1 : start].isalnum() and not url[end + 1 : end + 2].isalnum():
            found[soft].add(term)
    return found


def judge_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    url: str = "url",
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``strict_terms`` and ``soft_terms``.

    The longest fitting rule decides. Without one, a url is blocked if it holds
    one strict term or ``soft_limit`` different soft ones. A null url, or one
    without "://", has an empty host and path and is judged by its terms (null:
    allow). Columns of ``pages`` with the names of new ones are replaced; repeated
    rows stay.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    terms = [(t, False) for t in strict] + [(t, True) for t in soft]

    @F.pandas_udf("rule string, verdict string, strict_terms array<string>, soft_terms array<string>")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, is_soft in terms:
            automaton.add_word(term, (term, is_soft))
        automaton.make_automaton()
        for urls, hosts, paths in batches:
            rows = []
            for address, host, path in zip(urls, hosts, paths):
                rule = _matching_rule(by_host, host, path)
                hard, mild = _terms(automaton, (address or "").lower()) if terms else (set(), set())
                verdict = rule.verdict if rule else "block" if hard or len(mild) >= soft_limit else "allow"
                rows.append((rule and rule.name, verdict, sorted(hard), sorted(mild)))
            yield pd.DataFrame(rows, columns=["rule", "verdict", "strict_terms", "soft_terms"])

    address = F.col(url)
    parts = pages.withColumns({"host": host_of(address), "path": path_of(address)})
    parts = parts.withColumn("judged", judged(address if url not in ("host", "path") else pages[url], "host", "path"))
    names = ["rule", "verdict", "strict_terms", "soft_terms"]
    return parts.withColumns({n: F.col("judged")[n] for n in names}).drop("judged")

"""URL filtering by host rules and by wildcard patterns found through their rarest word.

A pattern is plain text in which ``*`` stands for anything, such as ``/casino-*/``. Between bars,
such as ``|free-bets|``, it is whole words of a host, at any subdomain level. Running
thousands of them on every URL is slow, so each is filed under one literal word that any URL it
matches must contain: the one that is rarest in the URLs at hand. A URL's own words then fetch
the few patterns worth running.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[0-9a-z]+"
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
RESULT = "host string, path string, rule string, verdict string"


@dataclass(frozen=True)
class HostRule:
    """Decides for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Patterns:
    """Wildcard patterns of unwanted URLs by the word each is filed under; ``None`` holds those
    without a whole word, which every URL runs."""

    by_token: dict[str | None, tuple[re.Pattern, ...]]

    def match(self, url: str) -> bool:
        url = url.translate(UPPER)
        found = {None, *re.findall(TOKEN, url)} & self.by_token.keys()
        return any(p.search(url) for token in found for p in self.by_token[token])


#: Address parts of gambling, link farms, advertising, pharmacy spam, adult pages and session traps.
SPAM_PATTERNS = (
    "|casino|", "|casinos|", ".casino.", "/casino/", "|poker|", "/online-poker/",
    "|bets|", "|betting|", "|sportsbook|", "|free-bet|", "|sports-bet|",
    "|spam-farm|", "|link-farm|", "|links-farm|", "|linkfarm|", "|backlinks|", "free-money.",
    "|ads|", "|ad-track|", "|ad-tracker|", "|ad-tracking|", "|adtrack|", "|adtracker|",
    "|adserver|", "/adserver/", "|doubleclick|", "/doubleclick/",
    "cheap-pills.", "-pills.*/", "/viagra", "|xxx|", "|porn|", "|adult-x|", "/porn/",
    "?sessionid=", "&sessionid=", "/cgi-bin/*login", "/wp-login.",
)


def whole_words(pattern: str) -> list[str]:
    """Words that stand complete in every match: bounded by other literal characters."""
    return re.findall(rf"(?<=[^0-9a-z*]){TOKEN}(?=[^0-9a-z*])", pattern)


def compile_pattern(pattern: str) -> re.Pattern:
    in_host = len(pattern) > 2 and pattern[0] == pattern[-1] == "|"
    parts = map(re.escape, (pattern[1:-1] if in_host else pattern).split("*"))
    if in_host:
        return re.compile(rf"//(?:[^/?#]*[^0-9a-z/?#])?{'[^/?#]*'.join(parts)}(?![0-9a-z])")
    return re.compile(".*".join(parts), re.DOTALL)


def index_patterns(patterns: Sequence[str], urls: DataFrame, url: str = "url") -> Patterns:
    """File each pattern under its rarest whole word over all ``urls``.

    One pass counts the patterns' own words only; the result has at most one row for each.
    """
    patterns = [p.translate(UPPER) for p in patterns]
    words = sorted({w for p in patterns for w in whole_words(p)})
    seen = (urls.select(F.explode(F.array_distinct(F.array_intersect(
        F.regexp_extract_all(F.lower(url), F.lit(f"({TOKEN})")), F.lit(words)))).alias("word"))
        .groupBy("word").count()) if words else None
    counts = dict(seen.collect()) if seen is not None else {}
    filed: dict[str | None, tuple[re.Pattern, ...]] = {}
    for p in patterns:
        token = min(whole_words(p), key=lambda w: (counts.get(w, 0), w), default=None)
        filed[token] = (*filed.get(token, ()), compile_pattern(p))
    return Patterns(filed)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(UPPER), slash + path


def judge_urls(url: str | Column, rules: Sequence[HostRule], patterns: Patterns) -> Column:
    """A struct of ``host``, ``path``, ``rule`` and ``verdict`` for each URL.

    The longest host rule that fits decides and is named in ``rule``; without one, a URL is
    blocked if a pattern matches it, else allowed. Null and malformed URLs have an empty host
    and path and are judged by the patterns alone.
    """
    by_host: dict[str, list[HostRule]] = {}
    for r in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        by_host.setdefault(r.host, []).append(r)

    def decide(address: str | None) -> tuple:
        host, path = split_url(address)
        labels = host.split(".")
        fits = [r for i in range(len(labels)) for r in by_host.get(".".join(labels[i:]), ())
                if path.startswith(r.path)] if host else []
        if fits:
            best = max(fits, key=lambda r: len(r.name))
            return host, path, best.name, best.verdict
        return host, path, None, "block" if patterns.match(address or "") else "allow"

    @F.pandas_udf(RESULT)
    def judge(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([decide(u) for u in urls],
                            columns=["host", "path", "rule", "verdict"])

    return judge(F.col(url) if isinstance(url, str) else url)

"""URL judgements: host rules, the pattern index and malformed addresses."""

from __future__ import annotations

import random

from starloom.llm.url_rules import (SPAM_PATTERNS, HostRule, compile_pattern, index_patterns, judge_urls,
                                    whole_words)

RULES = [HostRule("net", "/", "block"), HostRule("a.net", "/en/", "allow")]
PATTERNS = ["/casino-*/", "//ads.", "pills*", "/Free-Money/"]


def test_whole_words_leave_out_cut_ones():
    assert whole_words("/casino-*/") == ["casino"]
    assert whole_words("pills*") == []
    assert whole_words("-pills.*/x/") == ["pills", "x"]


def test_verdicts(spark):
    urls = {
        "http://A.net/en/1?x=/": ("a.net", "/en/1", "a.net/en/", "allow"),
        "http://b.a.net/en/": ("b.a.net", "/en/", "a.net/en/", "allow"),
        "http://ba.net/en/": ("ba.net", "/en/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net#/en/": ("a.net", "", None, "allow"),
        "https://x.org/casino-royal/1": ("x.org", "/casino-royal/1", None, "block"),
        "https://x.org/casinos-royal/1": ("x.org", "/casinos-royal/1", None, "allow"),
        "https://ads.x.org/": ("ads.x.org", "/", None, "block"),
        "https://x.org/cheappills": ("x.org", "/cheappills", None, "block"),
        "https://x.org/FREE-money/": ("x.org", "/FREE-money/", None, "block"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "://": ("", "", None, "allow"),
        "http://É.net/a://b": ("É.net", "/a://b", "net/", "block"),
    }
    pages = spark.createDataFrame([(u, 1) for u in urls] * 2, "url string, host int")
    patterns = index_patterns(PATTERNS, pages)
    got = pages.select("url", judge_urls("url", RULES, patterns).alias("j")).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert tuple(r.j) == urls[r.url], r.url


def test_patterns_are_filed_under_the_rarest_word(spark):
    pages = spark.createDataFrame([("http://a.org/shop/x",)] * 3 + [("http://a.org/b/sale/",)],
                                  "url string")
    filed = index_patterns(["/shop/*/sale/"], pages).by_token
    assert list(filed) == ["sale"]
    assert list(index_patterns(["*"], pages.where("false")).by_token) == [None]


def test_spam_families_at_any_subdomain_level(spark):
    families = ["casino-win", "best-casino", "free-bets", "betting", "ads-track", "ad-tracker", "ads",
                "spam-farm", "link-farm", "cheap-pills", "xxx"]
    bad = {f"https://{sub}{name}.example.com/en/1" for name in families
           for sub in ("", "www.", "a.m.")} | {"https://royal.casino", "http://M.Casino-Win.org?x"}
    good = {"https://uploads.example.com/", "https://m.casinova.example.com/en/",
            "https://alphabets.example.com/", "https://farm.example.com/ads-track/free-bets",
            "https://loads-track.example.com/", "https://example.com/a?b=.casino-win"}
    pages = spark.createDataFrame([(u,) for u in bad | good], "url string")
    patterns = index_patterns(SPAM_PATTERNS, pages)
    got = pages.select("url", judge_urls("url", [], patterns).alias("j")).collect()
    assert {r.url for r in got if r.j.verdict == "block"} == bad


def test_ten_thousand_patterns_judge_like_running_each(spark):
    rnd = random.Random(6)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "ino", "ort", "7")]
    pick = lambda: rnd.choice(words)
    forms = [lambda: f"/{pick()}-{pick()}/", lambda: f"|{pick()}-{pick()}|", lambda: f"{pick()}.*/{pick()}?",
             lambda: f"/{pick()}*{pick()}/", lambda: f"{pick()}{pick()}{pick()}", lambda: f"?{pick()}={pick()}&"]
    patterns = [rnd.choice(forms)() for _ in range(10_000)]
    urls = [f"http://{pick()}-{pick()}.{pick()}.org/{pick()}/{pick()}-{pick()}/{pick()}?{pick()}={pick()}&x"
            for _ in range(150)]
    index = index_patterns(patterns, spark.createDataFrame([(u,) for u in urls], "url string"))
    each = [compile_pattern(p) for p in set(patterns)]
    expected = [any(p.search(u) for p in each) for u in urls]
    assert [index.match(u) for u in urls] == expected and 0 < sum(expected) < len(urls)

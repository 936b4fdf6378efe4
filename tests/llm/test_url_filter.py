import re

import pytest

from martlens.llm import url_filter as u


def _by_definition(url, rules, strict, soft):
    """Host, path, rule and verdict of a URL, straight from the rules and terms."""
    after = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (after[1].lower(), after[2]) if after else ("", "")
    fits = []
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        if after and ("." + host).endswith("." + name) and path.startswith(slash + start):
            fits.append((len(rule), verdict, rule))
    rule, verdict = max(fits)[2:0:-1] if fits else (None, None)
    searched = re.split("[?#]", (url or "").lower())[0]
    hits = lambda terms: {t for t in terms if re.search(rf"(?<![^\W\d_]){re.escape(t)}(?![^\W\d_])", searched)}
    return host, path, rule, verdict or ("block" if hits(strict) or len(hits(soft)) >= u.SOFT_LIMIT else "allow")


URLS = [
    None, "", "example.org/en/1", "casino.example.net", "://", "http://", "http://ORG/", "http://org", "http://shop.ORG/EN?x", "http://notorg/x",
    "https://a.example.org/en/12", "https://example.org/en/2", "https://example.org/es/", "https://badexample.org/es/", "https://example.org?/es/",
    "https://x.example.com/fr/casino", "https://example.com/de/1", "https://example.com/de", "https://example.com/essex/sexton", "https://sex.example.com",
    "https://free.example.com/free/free", "https://free-bets.example.com/", "https://free.example.com/?bets", "https://24casino24.example.com/",
    "https://écasino.example.com/", "ftp://user@example.org:21/en/1", "http://example.com/a://example.org/en/1", "https://example.com/fr/\n/x", "http://a..org//",
]  # made-up addresses


def test_every_url_is_judged_by_definition(spark, scratch):
    spark.createDataFrame(list(enumerate([*URLS, *URLS])), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    found = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in u.page_verdicts(spark, scratch).collect()}
    assert found == {(i, *_by_definition(url, u.RULES, u.STRICT_TERMS, u.SOFT_TERMS)) for i, url in enumerate([*URLS, *URLS])}


def test_no_rules_and_no_terms_allow_everything():
    none = u.url_filter((), (), ())
    assert {u.judge(none, url or "")["verdict"] for url in URLS} == {"allow"}


def test_contrary_rules_block_and_a_longer_one_decides():
    known = u.url_filter([("example.net/a", "allow"), ("example.net/a", "block"), ("example.net/ab", "allow"), ("net", "block")], (), ())
    verdict = lambda url: (u.judge(known, url)["rule"], u.judge(known, url)["verdict"])
    assert verdict("http://example.net/a") == ("example.net/a", "block")
    assert verdict("http://www.example.net/abc") == ("example.net/ab", "allow")
    assert verdict("http://example.net") == ("net", "block")
    with pytest.raises(ValueError):
        u.url_filter([("net", "maybe")])


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, host string, v string").write.parquet(f"{scratch}/pages.parquet")
    assert u.page_verdicts(spark, scratch).count() == 0

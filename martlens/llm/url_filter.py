"""Which web pages to leave out, judged by their URL alone.

Rules for hosts and paths come first; the longest fitting rule decides. All other URLs are searched for
the terms of a vocabulary with an Aho-Corasick automaton, which finds every term in one pass. A term
counts only as a word of its own, so `essex` does not hold `sex`. One strict term rejects a URL; soft
terms are harmless alone, and several different ones are needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.text import LOWER_ASCII, byte_texts

# Terms that reject a URL alone.
STRICT_TERMS = (
    "casino", "escort", "escorts", "hentai", "malware", "milf", "nude", "nudes", "phishing", "porn", "porno",
    "pornography", "roulette", "sex", "slots", "torrent", "torrents", "viagra", "warez", "xxx",
)

# Terms that reject a URL only together.
SOFT_TERMS = (
    "ad", "adult", "ads", "bet", "bets", "betting", "bonus", "cams", "cheap", "cialis", "click", "crack", "dating",
    "deal", "deals", "discount", "download", "free", "gambling", "hot", "jackpot", "keygen", "loan", "loans", "lottery",
    "pharmacy", "pill", "pills", "poker", "popup", "prize", "replica", "serial", "track", "tracker", "tracking", "win", "x",
)

SOFT_LIMIT = 2  # different soft terms that reject a URL

# Parts of hosts and paths that are always or never taken.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


@dataclass(frozen=True)
class UrlFilter:
    """Rules by host and path, and an automaton over the vocabulary.

    The rules and terms are held by the caller and by every worker; a million rules take about 200 MB.
    """

    rules: dict[str, dict[str, str]]  # host, path, verdict
    sizes: dict[str, list[int]]  # host, lengths of its paths
    terms: ahocorasick.Automaton
    soft_limit: int


def url_filter(
    rules: Iterable[tuple[str, str]] = RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> UrlFilter:
    """Prepare a filter. A rule is a host and a path (`net/` or `example.net/en`) with `allow` or `block`.

    Hosts and terms are compared in lower case, paths as they are. If a rule is given with both verdicts,
    it blocks; so does a term that is both strict and soft.
    """
    by_host: dict[str, dict[str, str]] = {}
    for rule, verdict in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"the verdict of a rule is allow or block: {rule} {verdict}")
        host, slash, path = rule.partition("/")
        paths = by_host.setdefault(_lower(host), {})
        paths[slash + path] = max(verdict, paths.get(slash + path, verdict))
    automaton = ahocorasick.Automaton()
    weights = {_lower(term): 1 for term in soft} | {_lower(term): soft_limit for term in strict}
    for term, weight in weights.items():
        if term:
            automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    sizes = {host: sorted({len(path) for path in paths}) for host, paths in by_host.items()}
    return UrlFilter(by_host, sizes, automaton, soft_limit)


def _lower(text: str) -> str:
    return text.encode().translate(LOWER_ASCII).decode()


def split_url(url: str) -> tuple[str, str]:
    """Host in lower case and path; both empty without `://`. The host keeps a port or user name."""
    rest = url.partition("://")[2]
    for mark in "#?":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return _lower(host), slash + path


def fitting_rule(known: UrlFilter, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits the host, or a domain above it, and the start of the path, with its verdict.

    Of several longest ones a blocking rule goes first, then the one of the longest host.
    """
    best = None
    while host:
        for size in known.sizes.get(host, ()):
            verdict = known.rules[host].get(path[:size]) if size <= len(path) else None
            if verdict:
                best = max(best or (0,), (len(host) + size, verdict, len(host), host + path[:size]))
        host = host.partition(".")[2]
    return (best[3], best[1]) if best else None


def term_weight(known: UrlFilter, url: str) -> int:
    """Summed weight of the different terms that stand in the URL as words; a strict one reaches the limit alone.

    What follows `?` or `#` is not searched: it often names where a visitor comes from.
    """
    if not len(known.terms):
        return 0
    text, found = _lower(url.partition("#")[0].partition("?")[0]), {}
    for last, (term, weight) in known.terms.iter(text):
        before, after = last - len(term), last + 1
        if not (before >= 0 and text[before].isalpha()) and not (after < len(text) and text[after].isalpha()):
            found[term] = weight
    return sum(found.values())


def judge(known: UrlFilter, url: str) -> dict:
    host, path = split_url(url)
    rule, verdict = fitting_rule(known, host, path) or (None, None)
    weight = term_weight(known, url)
    return {
        "host": host,
        "path": path,
        "rule": rule,
        "verdict": verdict or ("block" if weight >= known.soft_limit else "allow"),
        "term_weight": weight,
    }


def url_verdict(url: Column, known: UrlFilter, spark: SparkSession) -> Column:
    """Column function: struct of host, path, the deciding rule (null if none), verdict and weight of the terms.

    The verdict is `allow` or `block`. A null URL is an empty one: host and path are empty, and it is
    allowed. Without `://` there is no host or path and so no rule, but terms still count.
    """
    shared = spark.sparkContext.broadcast(known)
    struct = pa.struct([("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string()), ("term_weight", pa.int64())])

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([judge(shared.value, text.decode(errors="replace")) for text in byte_texts(batch)], struct)

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = "host string, path string, rule string, verdict string, term_weight long"
    return F.arrow_udf(read, kind).asNondeterministic()(url.cast("binary"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of a crawl with what its URL says about taking it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", url_verdict(F.col("url"), url_filter(), spark).alias("v")).select("page_id", "v.*")

"""Judge page addresses by host and path rules, then by a weighted vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.sources.tables import read_table

# (host, path, verdict): fits the host and its subdomains where the path starts so.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# One of these words is enough to reject an address.
STRICT_TERMS = ("adult", "casino", "escort", "hentai", "malware", "nsfw", "phishing", "porn", "spam", "viagra", "warez", "xxx")
# Of these, it takes two different ones.
SOFT_TERMS = (
    "bet", "bets", "bonus", "cheap", "dating", "free", "jackpot", "loan", "loans", "lottery", "pills", "poker", "replica", "sex", "slots", "win",
    "ad", "ads", "adserver", "banner", "click", "track", "tracker", "tracking",
)
STRICT_WEIGHT, SOFT_WEIGHT, LIMIT = 2, 1, 2

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class Vocabulary:
    """Finds weighted terms in one pass over the text with an Aho-Corasick automaton.

    A term counts only where no letter or digit stands next to it, and once however
    often it occurs."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str]) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for weight, terms in ((SOFT_WEIGHT, soft), (STRICT_WEIGHT, strict)):
            for term in terms:
                self.automaton.add_word(term.lower(), (term.lower(), weight))
        self.filled = len(self.automaton) > 0
        if self.filled:
            self.automaton.make_automaton()

    def weight(self, text: str) -> int:
        """Sum of the weights of the different terms in ``text``."""
        if not self.filled:
            return 0
        text, hits = text.lower(), {}
        for last, (term, weight) in self.automaton.iter(text):
            first = last - len(term) + 1
            if (first == 0 or not text[first - 1].isalnum()) and not text[last + 1 : last + 2].isalnum():
                hits[term] = weight
        return sum(hits.values())


def find_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule that fits, as (rule text, verdict)."""
    best = None
    labels = host.split(".")
    for k in range(len(labels)):
        domain = ".".join(labels[k:])
        for start, verdict in rules.get(domain, ()):
            if path.startswith(start) and (best is None or len(domain + start) > len(best[0])):
                best = (domain + start, verdict)
    return best


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    key: str = "page_id",
    rules: Iterable[tuple[str, str, str]] = RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
) -> DataFrame:
    """Returns ``key``, host, path, rule and verdict (``allow`` or ``block``) per page.

    The longest fitting rule decides; its text is in ``rule``. Without one, ``rule``
    is null and the vocabulary decides over the whole address, with what follows ``?``
    or ``#``: one strict term blocks, or several different soft ones.

    Each page is judged by itself, so nothing is shuffled; rules and terms are
    arguments that every task gets. A null address, or one without ``://``, has an
    empty host and path and fits no rule; the vocabulary judges the latter as any other,
    and null is allowed. Repeated rows are judged each.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for host, path, verdict in rules:
        by_host.setdefault(host, []).append((path, verdict))
    strict, soft = tuple(strict), tuple(soft)
    chosen = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(strict, soft)
        for frame in frames:
            rows = []
            for address in frame["url"]:
                host, path = split_url(address)
                rule, verdict = find_rule(host, path, by_host) or (None, None)
                if verdict is None:
                    verdict = "block" if vocabulary.weight(address or "") >= LIMIT else "allow"
                rows.append((host, path, rule, verdict))
            judged = pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)
            judged.insert(0, "key", frame["key"].array)
            yield judged

    kind = chosen.schema["key"].dataType.simpleString()
    found = chosen.mapInPandas(judge, f"key {kind}, host string, path string, rule string, verdict string")
    return found.withColumnRenamed("key", key)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each address of ``pages`` may be crawled, and which rule says so."""
    return judge_urls(read_table(spark, folder, "pages"))

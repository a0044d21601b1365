"""URL filtering by host and path rules and a weighted vocabulary.

One Aho-Corasick automaton finds all terms of the vocabulary in a URL at once. A term counts only
where it stands on its own, without a letter or digit next to it. A single strict term condemns a
URL, soft terms only do so when several different ones meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "viagra", "cialis",
                "casino", "warez", "keygen")
SOFT_TERMS = ("adult", "sex", "nude", "dating", "bet", "bets", "betting", "poker", "jackpot",
              "win", "free", "cheap", "pills", "pharmacy", "loans", "crack", "torrent", "bonus")
SOFT_LIMIT = 2

# (verdict, host with its subdomains, start of the path)
Rule = tuple[str, str, str]


class _Vocabulary:
    def __init__(self, strict: Sequence[str], soft: Sequence[str]) -> None:
        self._terms = ahocorasick.Automaton()
        for term, kind in [*((t, "soft") for t in soft), *((t, "strict") for t in strict)]:
            self._terms.add_word(term, (term, kind))
        if len(self._terms):
            self._terms.make_automaton()

    def hits(self, url: str) -> tuple[list[str], list[str]]:
        """Distinct strict and soft terms that stand in ``url`` on their own."""
        found: dict[str, set[str]] = {"strict": set(), "soft": set()}
        url = url.lower()
        for end, (term, kind) in self._terms.iter(url) if len(self._terms) else ():
            start = end + 1 - len(term)
            if not (url[start - 1:start].isalnum() or url[end + 1:end + 2].isalnum()):
                found[kind].add(term)
        return sorted(found["strict"]), sorted(found["soft"])


def _longest_rule(rules: dict[str, list[Rule]], host: str, path: str) -> Rule | None:
    labels = host.split(".")
    hosts = (".".join(labels[k:]) for k in range(len(labels)))
    fits = [r for h in hosts for r in rules.get(h, ()) if path.startswith(r[2])]
    return max(fits, key=lambda r: len(r[1] + r[2]), default=None)


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = (),
                strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
                soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_terms, soft_terms) for the ``url`` of every page.

    The host follows the first ``://`` (A-Z lower-cased), the path follows the host; both are empty
    for a null URL or one without ``://``. The longest fitting rule decides; where none fits, a URL
    is blocked for one strict term or ``soft_limit`` different soft terms and allowed otherwise.
    Repeated rows are each judged; other columns are ignored.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule[1], []).append(rule)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(strict, soft)
        for batch in batches:
            out = []
            urls, hosts, paths = (batch.column(c).to_pylist() for c in ("url", "host", "path"))
            for url, host, path in zip(urls, hosts, paths):
                rule = _longest_rule(by_host, host, path)
                bad, doubtful = vocabulary.hits(url or "")
                blocked = bool(bad) or len(doubtful) >= soft_limit
                out.append((rule and rule[1] + rule[2],
                            rule[0] if rule else "block" if blocked else "allow", bad, doubtful))
            columns = [list(c) for c in zip(*out)] or [[]] * 4
            terms = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), batch.column("path"),
                 pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], terms), pa.array(columns[3], terms)],
                names=["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract("url", parts, k), F.lit("")) for k in (1, 2)]
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", F.translate(part[0], upper, lower).alias("host"),
                        part[1].alias("path")).mapInArrow(
        judge, f"page_id {id_type}, host string, path string, rule string, verdict string, "
               "strict_terms array<string>, soft_terms array<string>")

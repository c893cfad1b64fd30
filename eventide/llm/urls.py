"""Allow or block web addresses by rules on hosts and paths.

The rules form a trie: first the labels of the host from the last to the
first (``org``, ``example``), then the segments of the path. One walk along an
address meets every rule that fits it, so the cost of an address depends on
its own length and not on the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


@dataclass
class _Node:
    labels: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    # A rule's path may end inside a segment: its last piece fits every segment that starts with it.
    endings: dict[str, Rule] = field(default_factory=dict)


def _precedence(rule: Rule) -> tuple[int, int, bool]:
    return len(rule.text), len(rule.host), rule.verdict == BLOCK


class RuleTrie:
    """Finds the longest rule for a host and path; ties go to the longer host, then to blocking."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")) if rule.host else ():
                node = node.labels.setdefault(label, _Node())
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.endings[last] = max(rule, node.endings.get(last, rule), key=_precedence)

    def find(self, host: str, path: str) -> Rule | None:
        segments = path.split("/")
        fitting = (rule for node in self._hosts(host) for rule in self._paths(node, segments))
        return max(fitting, key=_precedence, default=None)

    def _hosts(self, host: str) -> Iterator[_Node]:
        node: _Node | None = self.root
        yield node
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                return
            yield node

    @staticmethod
    def _paths(node: _Node | None, segments: Sequence[str]) -> Iterator[Rule]:
        for segment in segments:
            if len(node.endings) <= len(segment):
                yield from (rule for start, rule in node.endings.items() if segment.startswith(start))
            else:
                yield from (node.endings[segment[:n]] for n in range(len(segment) + 1) if segment[:n] in node.endings)
            node = node.segments.get(segment)
            if node is None:
                return


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, rules: Sequence[Rule], url_col: str = "url", key_cols: Sequence[str] = (),
               default: str = ALLOW) -> DataFrame:
    """``key_cols`` of every row with the host, path, deciding rule and verdict of its address.

    The longest fitting rule decides, counted in characters of host and path;
    where none fits, ``rule`` is null and the verdict is ``default``. A null
    address or one without ``://`` has an empty host and path. Repeated rows
    stay repeated, and other columns of ``df`` are left out, so none can clash.
    The caller holds the rules in memory; each task gets one copy of the trie.
    """
    trie = df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.find(host, path) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame({"rule": [rule and rule.text for rule in found],
                             "verdict": [rule.verdict if rule else default for rule in found]},
                            dtype=object)

    parts = df.select(*key_cols, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    return parts.withColumn("decision", decide("host", "path")).select(
        *key_cols, "host", "path", "decision.rule", "decision.verdict")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, judged by ``SITE_RULES``."""
    return judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES, key_cols=["page_id"])

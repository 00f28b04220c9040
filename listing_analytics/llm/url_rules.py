"""Allow and block rules on hosts and path prefixes, looked up in one trie.

A rule such as ``example.com/en/`` fits its host and every subdomain when the
url's path starts with the rule's path. Hosts are stored label by label from the
right (``com``, ``example``), then the path segment by segment, so one walk down the
trie passes every rule that fits, and the last one met is the longest. The trie is
built once and shipped to the tasks; it grows with the rules, which are a list that
people keep (at most ``MAX_RULES``), not with the urls.

The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z
lower-cased; the path from there to ``?``, ``#`` or the end. A null url or one without
``://`` has an empty host and path, fits no rule and gets the default verdict.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000


@dataclass
class _Node:
    hosts: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    #: rules that end here, by the beginning of the next path segment that they ask for
    rules: dict[str, tuple[str, str]] = field(default_factory=dict)
    longest: int = 0


class RuleTrie:
    """``rules``: (verdict, host and path) pairs; of two equal rules, a block wins."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        rules = sorted(set(rules))  # "allow" before "block", so that the block stays
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are shipped to every task")
        self.root = _Node()
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.hosts.setdefault(label, _Node())
            *whole, rest = (slash + path).split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.rules[rest] = (rule, verdict)
            node.longest = max(node.longest, len(rest))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits and its verdict: the longest host first, then the longest path."""
        best: tuple[str | None, str | None] = (None, None)
        segments = path.split("/")
        node = self.root
        for label in reversed(host.split(".")):
            node = node.hosts.get(label)
            if node is None:
                break
            best = self._down(node, segments) or best
        return best

    @staticmethod
    def _down(node: _Node, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for i, segment in enumerate(segments):
            for size in range(min(node.longest, len(segment)), -1, -1):
                if segment[:size] in node.rules:
                    best = node.rules[segment[:size]]
                    break
            if i == len(segments) - 1 or (node := node.segments.get(segment)) is None:
                break
        return best


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (null if none) and the ``verdict`` of every page."""
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def look_up(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trie.value.find(h, p) for h, p in zip(host, path)], columns=["rule", "verdict"])

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select("page_id", F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, lower).alias("host"),
                         F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))
    found = split.withColumn("found", look_up("host", "path"))
    return found.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))

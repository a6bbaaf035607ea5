"""Allow and block lists for urls, matched in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Node:
    """One label or segment: deeper labels, path segments, and the rule that ends here."""

    hosts: dict[str, Node] = field(default_factory=dict)
    paths: dict[str, Node] = field(default_factory=dict)
    starts: list[tuple[str, tuple[str, str]]] = field(default_factory=list)


def build_trie(rules: Iterable[tuple[str, str, str]]) -> Node:
    """A trie of (verdict, host, path) rules; a path that ends within a segment fits its start."""
    root = Node()
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks, not {verdict!r}")
        node = root
        for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
            node = node.hosts.setdefault(label, Node())
        *whole, last = path.split("/")
        for segment in whole:
            node = node.paths.setdefault(segment, Node())
        node.starts.append((last, (host + path, verdict)))
    return root


def longest_match(root: Node, host: str, path: str) -> tuple[str, str] | tuple[None, None]:
    """The rule with the longest text that fits; equal lengths prefer the longer host.

    Of two rules with the same text, the one that blocks wins.
    """
    best, found = (-1, -1, ""), (None, None)
    segments = path.split("/")
    node: Node | None = root
    for depth, label in enumerate(reversed(host.split(".")), 1):
        node = node.hosts.get(label)
        if node is None:
            break
        inner: Node | None = node
        for segment in segments:
            for start, (rule, verdict) in inner.starts:
                rank = (len(rule), depth, verdict)
                if segment.startswith(start) and rank > best:
                    best, found = rank, (rule, verdict)
            inner = inner.paths.get(segment)
            if inner is None:
                break
    return found


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow", max_rules: int = 1_000_000
) -> DataFrame:
    """Allow or block every page by the longest rule that fits its url.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. The host is what
    follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased;
    the path goes on up to ``?``, ``#`` or the end. A null url, or one without ``://``,
    has an empty host and path. ``rules`` are (verdict, host, path); a rule fits its host
    and all subdomains if the path starts with the rule's. Pages that no rule fits get
    ``default``. The trie is sent to every executor, so more than ``max_rules`` rules are
    refused.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null), ``verdict``.
    """
    rules = list(rules)
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are more than max_rules={max_rules}")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [longest_match(trie.value, h, p) for h, p in zip(host, path)], columns=["rule", "verdict"], dtype=object
        )

    parts = pages.select("page_id", _part("url", 1).alias("host"), _part("url", 2).alias("path"))
    parts = parts.withColumn("host", F.translate("host", UPPER, LOWER)).withColumn("match", match("host", "path"))
    return parts.select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", F.lit(default)).alias("verdict")
    )


def _part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

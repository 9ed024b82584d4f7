"""Allow and block lists for urls, matched in a trie.

An entry names a host and the start of a path. The host's labels are stored in reverse
order, so an entry also covers all subdomains; below a host hang the segments of its
paths. Every url is walked once, whatever the number of entries. The entry with the
longest host wins, among those the one with the longest path. An entry that is
on both lists blocks.

Entries come from configuration, not from data: a list of more than `MAX_RULES` is refused,
because every executor holds the whole trie.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.functions.workers import ensure_on_workers

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class _Node:
    """`below` has the next whole labels or segments, `ends` the verdicts of entries that end within the next segment."""

    below: dict[str, _Node] = field(default_factory=dict)
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)
    paths: _Node | None = None


def _reversed_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


class UrlTrie:
    """Entries (verdict, host, path) in a trie; an empty host covers every url."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root, self.size = _Node(), 0
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"an entry must {ALLOW} or {BLOCK}, not {verdict!r}")
            self.size += 1
            if self.size > MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} entries do not fit on every executor")
            self._add(verdict, host.lower(), path)

    def _add(self, verdict: str, host: str, path: str) -> None:
        node = self.root
        for label in _reversed_labels(host):
            node = node.below.setdefault(label, _Node())
        node.paths = node = node.paths or _Node()
        *segments, end = path.split("/")
        for segment in segments:
            node = node.below.setdefault(segment, _Node())
        if node.ends.get(end, (None, ALLOW))[1] == ALLOW:
            node.ends[end] = (host + path, verdict)

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """The text and verdict of the longest entry that covers a url, if any does."""
        node, found = self.root, None
        labels = iter(_reversed_labels(host))
        while node is not None:
            found = node.paths and _longest_path(node.paths, path) or found
            node = node.below.get(next(labels, None))
        return found


def _longest_path(node: _Node | None, path: str) -> tuple[str, str] | None:
    found, segments = None, path.split("/")
    for depth, segment in enumerate(segments):
        fits = [end for end in node.ends if segment.startswith(end)]
        if fits:
            found = node.ends[max(fits, key=len)]
        node = node.below.get(segment) if depth + 1 < len(segments) else None
        if node is None:
            return found
    return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first `://`, A-Z lower-cased, and the path up to `?` or `#`; both empty without `://` or url."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = ALLOW, url: str = "url") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of `pages` (page_id, url).

    `rule` is the text of the winning entry, null where none fits; the verdict is
    then `default`. Null and empty urls, and those without `://`, have an empty host and path,
    which only an entry without host and path covers. Repeated rows are judged as often as they occur, long urls as a whole,
    an empty table gives an empty result, and other columns are ignored.
    """
    spark = pages.sparkSession
    ensure_on_workers(spark)
    trie = spark.sparkContext.broadcast(UrlTrie(rules))
    found = pa.struct([("rule", pa.string()), ("verdict", pa.string())])

    @F.arrow_udf("rule string, verdict string")
    def longest_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best = [trie.value.longest(h, p) or (None, default) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.array([dict(zip(("rule", "verdict"), b)) for b in best], found)

    host, path = host_and_path(F.col(url))
    return pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "found", longest_rule("host", "path")).select("page_id", "host", "path", "found.rule", "found.verdict")

"""Allow and block lists against a plain search through all entries."""

from __future__ import annotations

import random

import pytest

from opskpi.llm.url_filter import judge_urls

RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "example.com", "/en/old"),
    ("allow", "a.b.example.com", "/"), ("block", "org", ""), ("allow", "org", "/x/y/"), ("allow", "org", "/x"), ("block", "org", "/x"),
]
SCHEMA = "page_id long, url string, rule string, verdict int"


def _plain(host: str, path: str) -> tuple[str | None, str]:
    fits = [(len(h.split(".")), len(p), v == "block", h + p, v) for v, h, p in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[3:] if fits else (None, "allow")


def test_equals_a_plain_search(spark):
    rng = random.Random(5)
    hosts = ["com", "example.com", "www.example.com", "a.b.example.com", "c.a.b.example.com", "myexample.com", "org", "x.org", "example.net", ""]
    parts = ["en", "old", "older", "x", "xy", "y", ""]
    made = [(h, "".join("/" + rng.choice(parts) for _ in range(rng.randrange(4)))) for h in hosts for _ in range(40)]
    rows = [(i, f"http://{h.upper()}{p}{rng.choice(['', '?q=/en/', '#://com/'])}", "old", 7) for i, (h, p) in enumerate(made)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    assert len(found) == len(made)
    for i, (host, path) in enumerate(made):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, *_plain(host, path))


def test_odd_urls_repeated_rows_and_no_rows(spark):
    long = "http://example.com/en/" + "a/" * 50_000
    urls = [None, "", "example.com/en/", "http://", "http://example.com", "x://y://z/en/", long, long]
    pages = spark.createDataFrame([(1, u, None, None) for u in urls], SCHEMA)
    found = sorted((r.host, len(r.path), r.rule, r.verdict) for r in judge_urls(pages, RULES, default="block").collect() if r.rule is None)
    assert found == [("", 0, None, "block")] * 4 + [("example.com", 0, None, "block"), ("y:", len("//z/en/"), None, "block")]
    assert judge_urls(pages, RULES).filter("rule = 'example.com/en/'").count() == 2
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_an_entry_without_host_covers_every_url(spark):
    pages = spark.createDataFrame([(1, None, None, None), (2, "http://a.b/c", None, None)], SCHEMA)
    assert {r.verdict for r in judge_urls(pages, [("block", "", "")]).collect()} == {"block"}


def test_unknown_verdicts_are_refused(spark):
    with pytest.raises(ValueError):
        judge_urls(spark.createDataFrame([], SCHEMA), [("drop", "com", "/")])

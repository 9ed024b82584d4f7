"""Near-duplicate groups against all pairs of shingle sets, and components against a plain search."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from opskpi.llm.components import connected_components
from opskpi.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string"


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def _documents():
    """Made-up texts: chains of edited copies, some around one widespread passage."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=60)
    texts = []
    for group in range(12):
        text = rng.choices(words, k=rng.randrange(30, 90)) + (passage if group % 2 else [])
        for _ in range(12):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(words)
    texts += [None, "", " \n", "One two", "one  TWO", "É two", "é two", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


def _around_one_passage():
    """Made-up texts: one passage in most of them, some with a second one, beside own words of very different number."""
    rng = random.Random(5)
    passage, second = ([f"{name}{i}" for i in range(100)] for name in "ps")
    texts = []
    for n in range(240):
        own = [f"own{n}_{i}" for i in range(rng.choice([4, 10, 17, 21, 26, 30, 45]))]
        start = rng.choice([0, 0, 0, 3, 20])
        texts.append(" ".join(passage[start:] + own + second[:rng.choice([0, 0, 0, 25, 60])]))
    return list(enumerate(texts))


@pytest.mark.parametrize("documents", [_documents, _around_one_passage])
def test_equals_all_pairs(spark, documents):
    docs = documents()
    sets = {i: _set(t) for i, t in docs}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    df = spark.createDataFrame(docs, SCHEMA)
    for name in ("doc", "key", "component", "signature"):
        df = df.withColumn(name, F.lit("clash"))
    rows = near_duplicates(df).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)


def test_no_documents_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b")], SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(1, 1), (1, 1), (2, 1)]


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(4)
    names = rng.sample(range(1000), 200)
    links = list(zip(names[:80], names[1:81])) + [(names[100], n) for n in names[101:150]] + [(names[160], names[160])]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = _components(names, links)
    assert {r.node: r.component for r in found} == {n: expected[n] for n in names[:81] + names[100:150]}

"""Repeated lines against a comparison of every line with every earlier one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from opskpi.llm.line_dedup import MIN_NEAR_CHARS, removed_per_document, repeated_lines, without_repeats

SCHEMA = "doc_id long, text string"


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def _expected(docs):
    seen, removed = [], set()
    for doc, text in sorted((d, t) for d, t in docs if t is not None):
        for pos, line in enumerate(text.split("\n")):
            if line.strip(" \t\r\f\v"):
                long = len(line) > MIN_NEAR_CHARS
                if any(line == e or (long and len(e) > MIN_NEAR_CHARS and _one_edit(line, e)) for e in seen):
                    removed.add((doc, pos))
                seen.append(line)
    return removed


def _edited(rng, line):
    i = rng.randrange(len(line) + 1)
    return rng.choice([line[:i] + "é" + line[i:], line[:i] + line[i + 1:], line[:i] + "🙂" + line[i + 1:]])


def test_equals_comparison_with_all_earlier_lines(spark):
    rng = random.Random(11)
    base = ["".join(rng.choices("ab ", k=rng.randrange(15, 40))) for _ in range(40)]
    pool = base + [_edited(rng, b) for b in base for _ in range(3)]
    pool += [_edited(rng, p) for p in pool] + ["", " \t", "short", "shorx", "a" * 21, "a" * 22, "a" * 23]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 8)))) for i in range(60)] + [(98, None), (99, "")]
    df = spark.createDataFrame(docs, SCHEMA).withColumn("line", F.lit("x")).withColumn("first", F.lit(1))
    found = repeated_lines(df).collect()
    assert {(r.doc_id, r.line) for r in found} == _expected(docs)
    assert len(found) == len({(r.doc_id, r.line) for r in found})
    assert all((r.first_doc_id, r.first_line) < (r.doc_id, r.line) for r in found)


def test_pieces_of_long_lines(spark, monkeypatch):
    """Made-up lines around the lengths at which they are cut into pieces."""
    monkeypatch.setattr("opskpi.llm.line_dedup.MIN_PIECE", 3)
    rng = random.Random(5)
    base = ["".join(rng.choices("aé🙂 ", k=n)) for n in range(5, 60)]
    docs = [(i, line) for i, line in enumerate(rng.sample(base + [_edited(rng, b) for b in base for _ in range(3)], k=4 * len(base)))]
    found = repeated_lines(spark.createDataFrame(docs, SCHEMA), min_near_chars=1).collect()
    monkeypatch.setattr(f"{__name__}.MIN_NEAR_CHARS", 1)
    assert {(r.doc_id, r.line) for r in found} == _expected(docs)


def test_very_long_lines(spark):
    line = "".join(random.Random(1).choices("abcdefgh ", k=500_000))
    docs = [(1, line), (2, line[:300_000] + "X" + line[300_001:]), (3, "Y" + line), (4, line[:10] + "ZZ" + line[12:])]
    assert {(r.doc_id, r.first_doc_id) for r in repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()} == {(2, 1), (3, 1)}


def test_cutting_drops_only_documents_that_lose_everything(spark):
    docs = spark.createDataFrame([(1, "one line\nanother"), (2, "one line"), (3, None), (4, ""), (5, "new\none line")], SCHEMA)
    repeats = repeated_lines(docs)
    assert dict(without_repeats(docs, repeats).collect()) == {1: "one line\nanother", 3: None, 4: "", 5: "new"}
    per_doc = {r.doc_id: (r.n_lines, r.removed_lines) for r in removed_per_document(docs, repeats).collect()}
    assert per_doc[5] == (2, [1]) and per_doc[2] == (1, [0]) and per_doc[1] == (2, [])


def test_no_documents(spark):
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0

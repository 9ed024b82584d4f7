"""Spelling variants against edit distances of all pairs of words."""

from __future__ import annotations

import random

import pytest

from opskpi.llm.spelling import count_words, near_words, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _plain(words: dict[str, int], times_more: int = 10) -> dict[str, tuple]:
    near = {a: sorted((b for b in words if _near(a, b)), key=lambda b: (-words[b], b)) for a in words}
    form = {a: bs[0] if bs and words[bs[0]] >= times_more * words[a] else None for a, bs in near.items()}

    def root(a: str) -> str:
        return root(form[a]) if form[a] else a
    return {a: (words[a], len(near[a]), form[a], words.get(form[a]), root(a)) for a in words}


def _made_up_words(n: int) -> dict[str, int]:
    rng = random.Random(11)
    bases = ["".join(rng.choice(["an", "ter", "é", "io", "n", "st", "aa"]) for _ in range(rng.randrange(3, 9))) for _ in range(n)]
    words = {}
    for base in bases:
        word = base
        for times in (5000, 300, 20, 2):
            words[word] = times + rng.randrange(3)
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + "e" + word[at:], word[:at] + word[at + 1:], word[:at] + "ß" + word[at + 1:]])
    return {w: c for w, c in words.items() if len(w) >= 7}


def test_equals_all_pairs(spark):
    words = _made_up_words(150)
    short, rare = {"abcdef": 9, "abcdeg": 900}, {"rareword": 1, "rareworda": 50}
    rows = [(w, c, "x", 1) for w, c in {**words, **short, **rare}.items()] + [("repeated", 2, "y", 2), ("repeated", 3, "y", 2), (None, 50, "", 0)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long, form string, root int")).collect()
    expected = _plain({**words, "repeated": 5, "rareworda": 50})
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert len(found) == len(expected) and sum(v[2] is not None for v in expected.values()) > 100


def test_no_pair_is_lost_or_repeated_whatever_counts_as_frequent(spark, monkeypatch):
    monkeypatch.setattr("opskpi.llm.spelling.MIN_FREQUENT", 1)
    words = {w: c for w, c in _made_up_words(60).items()} | {"abc": 1, "abd": 1, "abcd": 1, "a" * 9000: 1, "a" * 9001: 1}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    expected = sorted((a, b) for a in words for b in words if (len(a), a) > (len(b), b) and _near(a, b))
    for share in (0.0, 0.05, 1.0):
        found = near_words(table, share).collect()
        assert sorted((r.a, r.b) for r in found) == expected
        assert all(words[r.a] == r.n_a and words[r.b] == r.n_b for r in found)


def test_words_of_texts(spark):
    texts = ["Été ÉTÉ été, naïve×2 日本abc_DEF", None, "", "-- 12", "Abc"]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    assert {r.word: r.n for r in count_words(docs).collect()} == {
        "Été": 1, "ÉtÉ": 1, "été": 1, "naïve×": 1, "abc": 2, "def": 1}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string, n long"), times_more=1)

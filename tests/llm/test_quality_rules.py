"""Text counts against plain loops, and the verdict of the voting rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from opskpi.llm.quality_rules import BAD, GOOD, RULES, estimate, rate_documents

SCHEMA = "doc_id long, text string"
WORD = r"[^\x20\x09-\x0D]+"


def _plain_counts(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_counts_equal_plain_loops(spark):
    rng = random.Random(6)
    parts = ["a", "b", "é漢", "🙂", "#x|", " ", " ", " ", "\n", "\t", "\x0b", " ", "<p>", "a b\n"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randrange(120)))) for i in range(150)] + [(200, None), (201, ""), (202, " \n")]
    rows = rate_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    texts = dict(docs)
    assert len(rows) == len(docs)
    for r in rows:
        n_words, *_, repeated = expected = _plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (r.base_failed and r.kept)


def test_rules_outvote_one_mistaken_rule(spark):
    rng = random.Random(8)

    def text():
        return ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(80)]

    plain = [(i, " ".join(text())) for i in range(200)]
    symbols_only = [(300, " ".join(w + "#" * (i % 9 == 0) for i, w in enumerate(text())))]
    shouted = [(400 + i, " ".join(w.upper() + "!!" + "$" * (k % 3 == 0) for k, w in enumerate(text()))) for i in range(30)]
    kept = {r.doc_id: r.kept for r in rate_documents(spark.createDataFrame(plain + symbols_only + shouted, SCHEMA)).collect()}
    assert all(kept[i] for i, _ in plain + symbols_only)
    assert not any(kept[i] for i, _ in shouted)


def test_a_rule_that_misfires_on_a_third_of_clean_documents_rejects_few():
    rng = np.random.default_rng(3)
    clean = rng.random(20_000) < 0.8
    misfires = np.where(np.array(list(RULES)) == "capitals", 1 / 3, 0.02)
    bad = rng.random((len(clean), len(RULES))) < np.where(clean[:, None], misfires, 0.5)
    votes = np.where(bad, BAD, GOOD) @ 3 ** np.arange(len(RULES))
    kept = estimate(Counter(votes.tolist()))[votes] >= 0.5
    assert kept[clean].mean() > 0.98
    assert kept[~clean].mean() < 0.15


def test_no_documents(spark):
    assert rate_documents(spark.createDataFrame([], SCHEMA)).count() == 0

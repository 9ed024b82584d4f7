"""Both text classifiers on made-up texts: accuracy on rows they never saw, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from opskpi.llm import quality_classifier, toxicity

GOOD = "the river carried cold water past our quiet village while people worked in green fields".split()
BAD = "click buy cheap pills now winner casino bonus free offer idiot stupid trash loser hate".split()


def _tables(spark):
    """Texts that mix both word lists, mostly from their own side; label 1 is made of BAD words."""
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(400):
        label = i % 2
        mine, other = (BAD, GOOD) if label else (GOOD, BAD)
        docs.append((i, " ".join(rng.choice(mine if rng.random() < 0.8 else other) for _ in range(40))))
        labels.append((i, label))
    docs += [(900, None), (901, ""), (902, "x")]
    labels += [(900, 1), (901, 0), (902, None), (None, 1), (5000, 1), (0, 0)]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, mark int")


@pytest.mark.parametrize("method", [quality_classifier, toxicity])
def test_held_out_accuracy(spark, method):
    docs, labels = _tables(spark)
    model = method.train(docs, labels.filter("doc_id % 4 != 3 and doc_id % 4 != 2"), label="mark")
    scores = {r.doc_id: r.score for r in docs.select("doc_id", method.scorer(spark, model)(F.col("text")).alias("score")).collect()}
    assert len(scores) == 403
    assert all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i in range(400) if i % 4 >= 2]
    right = sum((scores[i] >= 0.5) == (i % 2 == 1) for i in held_out)
    assert right >= 0.95 * len(held_out)
    assert scores[900] == scores[901]


@pytest.mark.parametrize("method", [quality_classifier, toxicity])
def test_without_labels_every_text_scores_half(spark, method):
    docs, labels = _tables(spark)
    model = method.train(docs, labels.limit(0), label="mark")
    scores = docs.select(method.scorer(spark, model)(F.col("text")).alias("score")).distinct().collect()
    assert [r.score for r in scores] == [0.5]

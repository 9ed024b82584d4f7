"""Tree encoding against one long pass, and packed sequences against the documents they hold."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from opskpi.llm import bpe, packing
from tests.llm.vocabulary import write_ranks

TEXTS = ["", None, "the thing", "  leading and trailing  ", "it's\n\n\n  odd\t\tspace", "naïve 漢字 🙂🙂 x", "a" * 3000, " " * 500 + "the"]


@pytest.fixture(scope="module")
def ranks(tmp_path_factory) -> str:
    return write_ranks(tmp_path_factory.mktemp("ranks"))


@pytest.fixture(scope="module")
def encoding(ranks):
    with open(ranks, "rb") as f:
        return bpe.tokenizer(f.read())


def test_tree_encoding_equals_one_pass(encoding):
    rng = random.Random(3)
    parts = ["the", " the", "'ll", "'", " ", "  ", "\n", "\t", "12", "9", "é", "漢", "🙂", "...", "!", " sing", " "]

    def leaf(text):
        return np.array(encoding.encode_ordinary(text), "<u4")

    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randrange(200)))
        ids = bpe.encode_text(text, leaf, leaf_chars=rng.choice([2, 7, 40]))
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert bpe.decode_ids(ids, encoding.decode_bytes, leaf_ids=5) == text.encode()


def test_columns_round_trip(spark, ranks, encoding):
    codec = bpe.Bpe(spark, ranks)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = df.select("text", codec.encode(F.col("text")).alias("ids")).select(
        "text", bpe.n_tokens(F.col("ids")).alias("n"), codec.decode(F.col("ids")).alias("decoded")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.n == len(encoding.encode_ordinary(row.text or ""))
        assert bytes(row.decoded) == (row.text or "").encode()


def test_packing_holds_every_token_once(spark, ranks, encoding):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices(["the", "thing", "sand", "x"], k=rng.randrange(40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, node int, length int")
    pieces = packing.pack(docs.repartition(20), ranks, capacity=64, max_carried=16).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert sorted(by_doc) == list(range(len(texts)))
    total = 0
    for doc, parts in by_doc.items():
        ids = np.array([*encoding.encode_ordinary(texts[doc] or ""), 0], "<u4")
        total += len(ids)
        at = 0
        for k, p in enumerate(sorted(parts, key=lambda p: p.piece)):
            assert (p.piece, p.start) == (k, at)
            at += p.length
            assert bytes(p.ids) == ids[p.start:at].tobytes()
        assert at == len(ids)
        assert len(parts) == -(-len(ids) // 64)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
    assert len(by_sequence) <= 1.05 * total / 64 + 1


def test_half_empty_sequences_of_different_partitions_are_joined(spark, ranks, encoding):
    long, short = ("the" + " the" * n for n in (39, 20))
    assert [len(encoding.encode_ordinary(t)) for t in (long, short)] == [40, 21]
    docs = spark.createDataFrame([(i, long if i < 1000 else short) for i in range(2000)], "doc_id long, text string")
    packed = packing.pack(docs.repartitionByRange(2, "doc_id"), ranks, capacity=64, max_carried=4)
    assert packed.count() == 2000
    assert packed.select("sequence_id").distinct().count() < 1050


def test_packing_nothing_and_repeated_rows(spark, ranks):
    docs = spark.createDataFrame([(1, "the"), (1, "the"), (None, "an")], "doc_id long, text string")
    assert packing.pack(docs.limit(0), ranks).count() == 0
    packed = packing.pack(docs, ranks).collect()
    assert sorted(str(p.doc_id) for p in packed) == ["1", "1", "None"]
    assert len({p.sequence_id for p in packed}) == 1

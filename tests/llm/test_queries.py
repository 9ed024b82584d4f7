"""The ready-made queries over small tables with odd rows and clashing column names. The texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from opskpi.llm import bpe, queries
from tests.llm.vocabulary import write_ranks

TEXTS = {1: "the thing is singing", 2: None, 3: "", 4: " the an" * 900, 5: "naïve 漢字 🙂\n\n  x", 6: "the thing is singing", 7: "in" * 5000}
CLASHING = "doc_id long, text string, ids string, start string, score string, held_out int, label string, features int"


@pytest.fixture
def encoding(tmp_path, monkeypatch):
    path = Path(write_ranks(tmp_path)).rename(tmp_path / queries.RANKS)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    return bpe.tokenizer(path.read_bytes())


def _write(spark, folder: str, texts: dict, labels: dict | None = None) -> str:
    rows = [(i, t, "x", "x", "x", 1, "x", 1) for i, t in texts.items()]
    spark.createDataFrame(rows, CLASHING).write.parquet(f"{folder}/documents.parquet")
    marks = [(i, v, v) for i, v in (labels or {}).items()]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_token_digests_and_packed_pieces(spark, tmp_path, encoding):
    folder = _write(spark, f"{tmp_path}/tables", TEXTS)
    ids = {i: encoding.encode_ordinary(t or "") for i, t in TEXTS.items()}
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.token_round_trip(spark, folder).collect()}
    assert found == {i: (len(t), hashlib.sha256(np.array(t, "<u4").tobytes()).hexdigest(), hashlib.sha256((TEXTS[i] or "").encode()).hexdigest())
                     for i, t in ids.items()}

    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        part = np.array([*ids[r.doc_id], 0], "<u4")[r.start:r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(part.tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    for i, parts in pieces.items():
        assert [p for p, *_ in sorted(parts)] == list(range(len(parts))) and sum(n for *_, n in parts) == len(ids[i]) + 1
    assert pieces.keys() == TEXTS.keys() and len(sequences) == -(-sum(len(t) + 1 for t in ids.values()) // 2048)


@pytest.mark.parametrize("query, folds, held_out", [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)])
def test_held_out_labels_never_reach_a_score(spark, tmp_path, query, folds, held_out):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choices(["river", "green", "field"] if i % 2 else ["bonus", "hate", "trash"], k=30)) for i in range(200)} | {900: None, 901: ""}
    is_held_out = {i: zlib.crc32(str(i).encode()) % folds == held_out for i in texts}
    right = {i: i % 2 for i in range(200)}
    turned = {i: 1 - v if is_held_out[i] else v for i, v in right.items()}
    first, second = ({r.doc_id: r for r in query(spark, _write(spark, f"{tmp_path}/{n}", texts, labels)).collect()}
                     for n, labels in (("right", right), ("turned", turned)))
    assert first == second and first.keys() == texts.keys()
    for i, r in first.items():
        assert r.held_out == is_held_out[i] and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    assert all(first[i].predicted == i % 2 for i in range(200) if is_held_out[i])


def test_empty_tables(spark, tmp_path, encoding):
    folder = _write(spark, f"{tmp_path}/tables", {})
    for query in (queries.rule_quality, queries.token_round_trip, queries.packed_sequences, queries.quality_scores, queries.toxicity_scores):
        assert query(spark, folder).count() == 0

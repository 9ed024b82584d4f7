"""Linked vectors against the cosine of every pair."""

from __future__ import annotations

import numpy as np

from opskpi.llm.embedding_duplicates import MIN_COSINE, near_duplicate_vectors
from opskpi.llm.small_world import SmallWorld, audited_width, changed_copies

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_equals_all_pairs_over_several_shards(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(0, 40, 500)] + rng.normal(scale=0.2, size=(500, 16))).astype("f4")
    x[10] = x[11] = x[12]
    labels = rng.integers(0, 3, 500)
    labels[10:13] = 1
    rows = [(i, x[i].tolist(), int(labels[i])) for i in range(500)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(500 + i, v, 1) for i, v in enumerate(odd)] + [(600, x[10].tolist(), None)]

    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    linked = (unit @ unit.T >= MIN_COSINE) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    root = np.arange(500)
    while True:
        new = np.minimum(root, np.where(linked, root, 500).min(axis=1))
        if (new == root).all():
            break
        root = new

    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), shard_rows=64).collect()}
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(500)] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(500)] == root.tolist()
    assert all(r.n_links == 0 and r.component_id == i and r.kept for i, r in found.items() if i >= 500)


def test_recall_over_several_large_shards(spark):
    x = np.random.default_rng(2).normal(size=(2400, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x = np.concatenate([x, changed_copies(x, MIN_COSINE + 1e-3)]).astype("f4")
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    expected = (unit @ unit.T >= MIN_COSINE).sum() - len(x)
    rows = [(i, v, 1) for i, v in enumerate(x.tolist())]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), shard_rows=1200).agg({"n_links": "sum"}).first()[0]
    assert 0.99 * expected <= found <= expected


def test_changed_copies_show_a_poor_graph_that_queries_without_partners_do_not():
    x, far = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in np.random.default_rng(4).normal(size=(2, 1500, 32)))
    world = SmallWorld.build(x)
    world.layers[-1][:, 3:] = -1
    assert audited_width(world, far.astype("f4"), MIN_COSINE) == 32
    assert audited_width(world, changed_copies(x, MIN_COSINE + 1e-3), MIN_COSINE) > 32


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0

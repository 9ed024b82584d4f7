"""Near-duplicate vectors by small-world graphs, one per shard.

Equal vectors of one label are one class first. The classes of a label are spread
over shards of about `shard_rows`, each shard is indexed once, and every class is
looked up in every shard of its label. Each shard is audited when it is indexed: the search
beam widens until changed copies of its own vectors, barely close enough to link, find what
a full comparison finds. So the audit has links to find even where true ones are rare. Each lookup task
starts from that width and audits itself again on a sample of its queries. What it finds
is checked by cosine in double precision. A task returns one link count and one
local root per vector, not its pairs, so a dense group of n vectors costs n rows.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.functions.workers import ensure_on_workers
from opskpi.llm.components import connected_components
from opskpi.llm.small_world import SmallWorld, audited_width, changed_copies
from opskpi.llm.storage import stored

MIN_COSINE = 0.93
SHARD_ROWS = 4096
GROUP = ["label", "dims"]
FLOAT_SLACK = 1e-4
AUDITED = 256


def _unit(embeddings: pd.Series) -> np.ndarray:
    x = np.array(embeddings.tolist(), dtype="f8")
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("id", ignore_index=True)
    unit = _unit(shard["embedding"])
    world = SmallWorld.build(unit)
    some = unit[np.linspace(0, len(unit) - 1, min(len(unit), AUDITED)).astype(int)]
    width = audited_width(world, changed_copies(some, MIN_COSINE + 1e-3), MIN_COSINE, sample=AUDITED)
    packed = io.BytesIO()
    np.savez(packed, width=width, ids=shard["id"], copies=shard["copies"], unit=unit, order=world.order, *world.layers)
    return shard[[*GROUP, "shard"]].head(1).assign(index=packed.getvalue())


def _local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of `n` nodes reaches over links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _look_up(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    if queries.empty or index.empty:
        return pd.DataFrame({"id": [], "links": [], "root": []}).astype("i8")
    saved = np.load(io.BytesIO(index["index"].iloc[0]))
    layers = [saved[f"arr_{i}"] for i in range(sum(name.startswith("arr_") for name in saved.files))]
    unit, ids = saved["unit"], saved["ids"]
    world = SmallWorld(unit[saved["order"]].astype("f4"), saved["order"], layers)
    asked, asked_ids = _unit(queries["embedding"]), queries["id"].to_numpy()
    width = audited_width(world, asked.astype("f4"), MIN_COSINE, int(saved["width"]))
    q, row = world.within(asked.astype("f4"), MIN_COSINE - FLOAT_SLACK, width)
    cosine = np.concatenate([np.einsum("nd,nd->n", asked[q[i:i + 65536]], unit[row[i:i + 65536]])
                             for i in range(0, max(len(q), 1), 65536)])
    true = (cosine >= MIN_COSINE) & (asked_ids[q] != ids[row])
    q, row = q[true], row[true]
    links = np.bincount(q, weights=saved["copies"][row], minlength=len(asked)).astype("i8")
    nodes, at = np.unique(np.concatenate([asked_ids, ids]), return_inverse=True)
    roots = nodes[_local_roots(at[q], at[len(asked) + row], len(nodes))]
    counted = pd.DataFrame({"id": asked_ids, "links": links, "root": roots[at[:len(asked)]]})
    touched = np.unique(row)
    return pd.concat([counted, pd.DataFrame({"id": ids[touched], "links": 0, "root": roots[at[len(asked) + touched]]})])


def near_duplicate_vectors(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept, from vec_id, embedding and label.

    Vectors link when their labels are equal and their cosine is at least
    MIN_COSINE. `component_id` is the smallest id that links can reach. Null labels, and vectors
    that are null, empty, zero or hold a null or non-finite number, link with nothing; so do
    vectors of different length. Repeated rows of one id link with each other like copies.
    """
    ensure_on_workers(vectors.sparkSession)
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(x, lambda v: v != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    key = [F.xxhash64("label", "embedding").alias("k1"), F.xxhash64(F.lit(1), "label", "embedding").alias("k2")]
    members = rows.select("vec_id", F.when(F.col("usable"), key[0]).alias("k1"), F.when(F.col("usable"), key[1]).alias("k2"))
    classes = stored(
        rows.filter("usable").groupBy(*key, "label", F.size("embedding").alias("dims")).agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")), "vector-classes")
    shards = classes.groupBy(*GROUP).agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = classes.join(shards, GROUP).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
    labels = dict(classes.dtypes)
    indexes = stored(
        dealt.select(*GROUP, "shard", "id", "copies", "embedding").groupBy(*GROUP, "shard").applyInPandas(
            _index, f"label {labels['label']}, dims int, shard long, index binary"), "vector-indexes")

    every_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    asked = dealt.select(*GROUP, F.col("shard").alias("block"), "id", "embedding", every_shard.alias("shard"))
    blocks = indexes.join(shards, GROUP).select(*GROUP, "shard", "index", every_shard.alias("block"))
    task = [*GROUP, "block", "shard"]
    found = stored(
        asked.groupBy(*task).cogroup(blocks.groupBy(*task)).applyInPandas(_look_up, "id long, links long, root long"), "vector-links")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    placed = classes.join(counts, "id").join(components, F.col("id") == F.col("node"), "left").select(
        "k1", "k2", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return members.join(placed, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))

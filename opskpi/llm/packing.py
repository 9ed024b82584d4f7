"""Packs tokenised documents into fixed-length training sequences.

Hierarchical residual packing. The scan tokenises every document, cuts only those
longer than a sequence, and writes the token ids of each piece once. Each partition
of that table packs its pieces by best fit (longest first, into the fullest
sequence that still has room). Nearly full sequences are final. All underfull
ones go up a tree: they are dealt at random over as many tasks as their number
needs, so each task sees the sizes of the whole corpus, and best fit runs again.
That ends when one task has seen all that was left, or when packing again saves no
sequence. No task's work grows with the corpus.

Only piece sizes travel up the tree. The token ids are joined to their places at the end.
"""

from __future__ import annotations

import bisect
import functools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.functions.workers import ensure_on_workers
from opskpi.llm.bpe import text_encoder
from opskpi.llm.storage import stored

FAN_IN = 16
TASK_PIECES = 500_000
SCAN_ROWS = 1000
PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACED = "row long, length long, node long, bin long, offset long, final boolean"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the load of each bin, by best fit with the longest items first."""
    bins, offsets, loads = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8"), []
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect.bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room, chosen = capacity, len(loads)
            loads.append(0)
        bins[i], offsets[i] = chosen, loads[chosen]
        loads[chosen] += size
        left = room - size
        if left:
            if left not in by_room:
                bisect.insort(rooms, left)
            by_room.setdefault(left, []).append(chosen)
    return bins, offsets, np.array(loads, "i8")


def place(pieces: pd.DataFrame, node: int, capacity: int, full_share: float) -> pd.DataFrame:
    """Pack one node's pieces; `final` is false for those in underfull sequences."""
    bins, offsets, loads = best_fit(pieces["length"].to_numpy(), capacity)
    return pieces.assign(node=np.int64(node), bin=bins, offset=offsets, final=loads[bins] >= full_share * capacity)


def merge_round(capacity: int, full_share: float) -> Callable:
    """The group function that packs again what came up to one parent node."""

    def merge(key: tuple, items: pd.DataFrame) -> pd.DataFrame:
        return place(items[["row", "length"]].sort_values("row", ignore_index=True), key[0], capacity, full_share)

    return merge


def cut(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and end of each piece: whole sequences, after a first piece that takes the remainder."""
    first = len(ids) % capacity
    edges = ([0] if first else []) + list(range(first, len(ids) + 1, capacity))
    return zip(edges[:-1], edges[1:])


def pack(
    docs: DataFrame,
    rank_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    full_share: float = 0.995,
    max_carried: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: document, piece, start, length, ids, sequence_id and offset.

    `ids` holds the piece's tokens as little-endian unsigned 32-bit integers. The pieces of one
    sequence_id, joined in the order of `offset`, are a training sequence: gapless from
    offset 0 and never longer than `capacity`. Each document is its token ids followed by
    `end_id`, so a null or empty text is one piece of one token. Repeated rows are packed as
    often as they occur; a null id stays null. Other columns are ignored. A task that packs
    again takes about FAN_IN * `max_carried` underfull sequences.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    with open(rank_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks.value)
        for batch in batches:
            for low in range(0, batch.num_rows, SCAN_ROWS):
                rows = []
                some = batch.slice(low, SCAN_ROWS)
                for doc, text in zip(some.column(0).to_pylist(), some.column(1)):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                    rows += [(doc, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(cut(ids, capacity))]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"])

    def pack_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = [batch for batch in batches if len(batch)]
        if pieces:
            yield place(pd.concat(pieces, ignore_index=True), TaskContext.get().partitionId(), capacity, full_share)

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    pieces = stored(texts.mapInArrow(scan, PIECES).withColumn("row", F.monotonically_increasing_id()), "packing-pieces")
    placed = stored(pieces.select("row", "length").mapInPandas(pack_partition, PLACED), "packing")
    level, done = 0, []
    while True:
        done.append(placed.filter("final").withColumn("level", F.lit(level)))
        rest = placed.filter("not final")
        sequences, n_pieces = rest.agg(F.count_if(F.col("offset") == 0), F.count("*")).first()
        if not sequences:
            break
        tasks = math.ceil(max(sequences / (FAN_IN * max_carried), n_pieces / TASK_PIECES))
        parent = F.pmod(F.xxhash64("node", "bin", F.lit(level)), F.lit(tasks)).alias("parent")
        again = stored(
            rest.select("row", "length", parent).repartition(tasks, "parent").groupBy("parent").applyInPandas(
                merge_round(capacity, full_share), PLACED), "packing")
        if again.filter("offset = 0").count() >= sequences:
            done.append(rest.withColumn("level", F.lit(level)))
            break
        level += 1
        if tasks == 1:
            done.append(again.withColumn("level", F.lit(level)))
            break
        placed = again
    every = functools.reduce(DataFrame.unionByName, done)
    sequence = F.shiftleft(F.col("level").cast("long"), 54) + F.shiftleft(F.col("node"), 32) + F.col("bin")
    places = every.select("row", sequence.alias("sequence_id"), "offset")
    return pieces.join(places.hint("shuffle_hash"), "row").select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")

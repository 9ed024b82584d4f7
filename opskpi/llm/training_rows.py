"""Labelled rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket(id_column: str, folds: int) -> Column:
    """A stable fold number from a document id, to hold some labels out of training."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_docs: int) -> DataFrame:
    """`text` and `label` (0 or 1) of at most `max_docs` labelled documents, spread evenly by a hash of their ids.

    Null labels and labels without a document are left out; an id that is labelled
    twice counts once, with its higher label. The chosen ids are broadcast, which
    `max_docs` bounds to a few hundred kilobytes, so no text is shuffled to find them.
    """
    chosen = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

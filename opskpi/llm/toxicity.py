"""Toxicity classifier: logistic regression learned online by FTRL-proximal.

A text's features are its distinct words, word pairs and pairs that skip one
word, hashed to `2 ** HASH_BITS` coordinates. Each coordinate has its own learning
rate, and the L1 penalty leaves most weights exactly zero, so the model is a
short list of coordinates that is cheap to broadcast. Scoring looks only at
features with a weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.functions.workers import ensure_on_workers
from opskpi.llm.training_rows import labelled_texts

HASH_BITS = 20
MAX_TRAINING_DOCS = 20_000
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256))


def word_features(data: bytes) -> np.ndarray:
    """Hashed words, neighbouring pairs and skip pairs of a text; a feature may repeat."""
    words = data.lower().translate(_TO_WORDS).split()
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    skips = h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    every = np.concatenate([h, pairs, skips]) * np.uint64(0xD6E8FEB86659FD93)
    return (every >> np.uint64(64 - HASH_BITS)).astype(np.uint32)


def fit_ftrl(
    rows: list[np.ndarray],
    labels: np.ndarray,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 8.0,
    l2: float = 0.1,
    epochs: int = 4,
) -> tuple[np.ndarray, float]:
    """Weights and intercept after `epochs` passes of FTRL-proximal over distinct features per row."""
    z, n = np.zeros(2**HASH_BITS + 1), np.zeros(2**HASH_BITS + 1)
    always = np.array([2**HASH_BITS], np.uint32)
    penalty = np.append(np.full(2**HASH_BITS, l1), 0.0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at = np.append(rows[i], always)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -40, 40))) - labels[i]
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    final = weights(slice(None))
    return final[:-1], float(final[-1])


@dataclass
class ToxicityModel:
    """The coordinates that have a weight, their weights, and the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        table = np.zeros(2**HASH_BITS, "f4")
        table[self.coordinates] = self.weights
        return table


def score(data: bytes, table: np.ndarray, intercept: float) -> float:
    """Probability from 0 to 1 that a text is toxic; each distinct feature counts once."""
    features = word_features(data)
    features = np.unique(features[table[features] != 0])
    return float(1 / (1 + np.exp(-np.clip(table[features].sum() + intercept, -40, 40))))


def _fit_group(texts: pd.DataFrame) -> pd.DataFrame:
    rows = [np.unique(word_features((t or "").encode())) for t in texts["text"]]
    weights, intercept = fit_ftrl(rows, texts["label"].to_numpy())
    at = np.flatnonzero(weights).astype("u4")
    return pd.DataFrame([(at.tobytes(), weights[at].astype("f4").tobytes(), intercept)])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Fit the model on at most `max_docs` documents of `docs` that `labels` (doc_id, label) marks 0 or 1.

    Without any usable label every text scores 0.5.
    """
    ensure_on_workers(docs.sparkSession)
    fitted = labelled_texts(docs, labels, label, max_docs).groupBy().applyInPandas(
        _fit_group, "coordinates binary, weights binary, intercept double").first()
    if fitted is None:
        return ToxicityModel(np.zeros(0, "u4"), np.zeros(0, "f4"), 0.0)
    return ToxicityModel(np.frombuffer(bytes(fitted.coordinates), "u4"), np.frombuffer(bytes(fitted.weights), "f4"), fitted.intercept)


def scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column expression: probability from 0 to 1 that a text is toxic. A null text scores as an empty one."""
    ensure_on_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        table, intercept = shared.value.dense(), shared.value.intercept
        rows = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts.cast(pa.binary()))
        return pa.array([score(data, table, intercept) for data in rows], pa.float64())

    return toxicity_score

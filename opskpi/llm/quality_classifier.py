"""Quality classifier: naive Bayes features for a support vector machine.

Every byte trigram of a text is an indicator, hashed to `2 ** HASH_BITS`
coordinates and scaled by its log-count ratio between good and bad documents.
A word pair of twice the same word is an indicator of its own, for each share of
the text that such pairs reach.
On these features a linear model with hinge loss is fitted by dual coordinate descent.
Margins become probabilities through a logistic curve fitted to the same rows.

Training uses a bounded number of labelled documents in one task; the weights
(one megabyte) are broadcast and every document is scored where it is read.
"""

from __future__ import annotations

import bisect
import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.functions.workers import ensure_on_workers
from opskpi.llm.training_rows import labelled_texts

HASH_BITS = 18
MAX_TRAINING_DOCS = 10_000
SAME_WORD_SHARES = (0.03, 0.06, 0.12, 0.25, 0.5)
SIZE = 2**HASH_BITS + len(SAME_WORD_SHARES)
_MIX = np.uint32(0x9E3779B1)


def indicators(data: bytes) -> np.ndarray:
    """The distinct coordinates of a text's n-grams."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    codes = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    trigrams = np.unique((codes * _MIX) >> np.uint32(32 - HASH_BITS))
    words = data.split()
    share = sum(map(operator.eq, words, words[1:])) / max(len(words), 1)
    same = np.arange(bisect.bisect_right(SAME_WORD_SHARES, share), dtype=np.uint32)
    return np.concatenate([trigrams, same + np.uint32(2**HASH_BITS)])


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """How much likelier each indicator is on good than on bad documents, as a logarithm."""
    counts = np.zeros((2, SIZE))
    for features, label in zip(rows, good):
        counts[int(label), features] += 1
    per_class = np.maximum(np.array([[len(good) - good.sum()], [good.sum()]]), 1)
    unseen = smoothing / per_class.min()
    rates = counts / per_class + unseen
    return np.log(rates[1] / rates[0])


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, c: float = 1.0, epochs: int = 8) -> np.ndarray:
    """Weights of the hinge-loss model on unit-length rows, by dual coordinate descent."""
    w, alpha = np.zeros(len(ratios)), np.zeros(len(rows))
    scaled = [ratios[f] / max(np.linalg.norm(ratios[f]), 1e-9) for f in rows]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            features, x, y = rows[i], scaled[i], signs[i]
            if len(features):
                new = min(max(alpha[i] + 1 - y * (w[features] @ x), 0.0), c)
                if new != alpha[i]:
                    w[features] += (new - alpha[i]) * y * x
                    alpha[i] = new
    return w


def fit_logistic(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities, with smoothed targets."""
    n_good, n_bad = good.sum(), len(good) - good.sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, theta = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -40, 40)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta + np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * theta)
    return float(theta[0]), float(theta[1])


@dataclass
class QualityModel:
    """`ratios * weights` per coordinate, the norm's ingredients, and the logistic curve."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    intercept: float

    def margin(self, features: np.ndarray) -> float:
        r = self.ratios[features]
        norm = np.sqrt(r @ r)
        return float(self.weights[features] @ r / norm) if norm else 0.0

    def score(self, data: bytes) -> float:
        z = self.slope * self.margin(indicators(data)) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(z, -40, 40))))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """The model for the coordinates of each document and labels 1 (good) or 0."""
    good = labels == 1
    ratios = log_count_ratios(rows, good)
    weights = fit_hinge(rows, np.where(good, 1.0, -1.0), ratios)
    model = QualityModel(weights.astype("f4"), ratios.astype("f4"), 1.0, 0.0)
    if len(rows):
        model.slope, model.intercept = fit_logistic(np.array([model.margin(f) for f in rows]), good)
    return model


def _fit_group(texts: pd.DataFrame) -> pd.DataFrame:
    model = fit([indicators((t or "").encode()) for t in texts["text"]], texts["label"].to_numpy())
    return pd.DataFrame([(model.weights.tobytes(), model.ratios.tobytes(), model.slope, model.intercept)])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Fit the model on at most `max_docs` documents of `docs` that `labels` (doc_id, label) marks 0 or 1.

    Without any usable label every text scores 0.5.
    """
    ensure_on_workers(docs.sparkSession)
    fitted = labelled_texts(docs, labels, label, max_docs).groupBy().applyInPandas(
        _fit_group, "weights binary, ratios binary, slope double, intercept double").first()
    if fitted is None:
        return fit([], np.zeros(0))
    weights, ratios = (np.frombuffer(bytes(b), "f4") for b in (fitted.weights, fitted.ratios))
    return QualityModel(weights, ratios, fitted.slope, fitted.intercept)


def scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A column expression: probability from 0 to 1 that a text is good. A null text scores as an empty one."""
    ensure_on_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        score = shared.value.score
        return pa.array([score(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts.cast(pa.binary())], pa.float64())

    return quality_score

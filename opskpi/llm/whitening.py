"""Whitening of embeddings: rotated and scaled so that their covariance is the identity.

Every number is first turned into an integer (`SCALE` steps to one), so sums do not depend
on how the rows are dealt out. Two passes collect the sums and then the products of
deviations from the (integer) centre; each task returns one row per pair of
dimensions, which Spark adds up. The centre's rounding is corrected exactly.

The eigenvectors of the covariance are computed in single precision and refined
by the Ogita-Aishima iteration, which is nothing but matrix products in a higher
precision and doubles the number of right digits each time. It can't tell
eigenvectors apart whose eigenvalues nearly coincide: such a cluster is solved once more on
its own, shifted to zero, where single precision resolves what was too close before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.functions.workers import ensure_on_workers

SCALE = 64
OFFSET = 1_000_000
MAX_COMPONENTS = 32
MAX_ENTRY = 2.0**40
LARGEST_LONG = 2.0**63
HALF_THE_DIGITS = 1e-9  # a correction this small leaves an error of its square
RESULT = "vec_id {id}, component int, n long, deviation long, whitened double, explained double, identity_error double"


# ------------------------------------------------------------------ eigenvectors

def _refine(a: np.ndarray, x: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues, improved eigenvectors, and the gap below which the iteration can't separate them."""
    identity = np.eye(len(a), dtype=a.dtype)
    size = np.abs(a).sum(axis=0).max()
    for _ in range(steps):
        r = identity - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        close = 2 * (np.sqrt((off * off).sum()) + size * np.sqrt((r * r).sum()))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > close
        e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ e
        if np.abs(e).max() < HALF_THE_DIGITS:
            break
    for _ in range(2):
        x = x @ (1.5 * identity - 0.5 * (x.T @ x))
    return values, x, float(max(close, 64 * np.finfo(a.dtype).eps * size))


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Positions of eigenvalues (rising) that lie within `gap` of their neighbour."""
    cuts = np.flatnonzero(np.diff(values) > gap) + 1
    return [c for c in np.split(np.arange(len(values)), cuts) if len(c) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    a = np.asarray(matrix, dtype=np.longdouble)
    values, x = _solve(a)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return values[order].astype("f8"), x.astype("f8")


def _solve(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.abs(a).max() if a.size else 0
    if len(a) < 2 or size == 0:
        return np.diag(a).copy(), np.eye(len(a), dtype=a.dtype)
    x = np.linalg.eigh((a / size).astype("f4"))[1].astype(a.dtype)
    values, x, gap = _refine(a, x)
    order = np.argsort(values, kind="stable")
    values, x = values[order], x[:, order]
    clusters = _clusters(values, gap)
    for c in clusters:
        block = x[:, c].T @ a @ x[:, c]
        centre = np.trace(block) / len(c)
        inner = (block + block.T) / 2 - centre * np.eye(len(c), dtype=a.dtype)
        if np.abs(inner).max() > 64 * np.finfo(a.dtype).eps * size:
            x[:, c] = x[:, c] @ _solve(inner)[1]
    return _refine(a, x)[:2] if clusters else (values, x)


# ------------------------------------------------------------------ one length of vectors

@dataclass
class Whitening:
    """What whitening needs to know about all vectors of one length."""

    n: int
    sums: np.ndarray
    components: np.ndarray | None = None
    eigenvalues: np.ndarray | None = None
    trace: float = 0.0
    identity_error: float | None = None

    @property
    def centre(self) -> np.ndarray:
        return self.sums // self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """One column per component; NaN where the vectors do not vary."""
        centred = (x - self.centre) - (self.sums - self.n * self.centre) / self.n
        varies = self.eigenvalues > 1e-12 * max(self.trace, 1e-300)
        return centred @ self.components / np.sqrt(np.where(varies, self.eigenvalues, np.nan))

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times n squared; None beyond the range of a long."""
        away = x - self.centre
        fits = ((float(self.n) * away) ** 2).sum(axis=1) < 0.99 * LARGEST_LONG
        d = self.n * away - (self.sums - self.n * self.centre)
        return [v if ok else None for v, ok in zip((d * d).sum(axis=1).tolist(), fits)]


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors, one block for each length in a batch."""
    for batch in batches:
        ids, lists = batch.column(0), batch.column(1)
        sizes, flat = np.diff(lists.offsets), lists.flatten().to_numpy(zero_copy_only=False).astype("f8")
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            yield ids.take(pa.array(rows)), np.floor(SCALE * flat[starts[rows, None] + np.arange(size)]).astype("i8") + OFFSET


def _totals(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per length, the sum of `of` over blocks of vectors. One task adds its own blocks; Spark adds the tasks'."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for _, x in _by_length(batches):
            sums[x.shape[1]] = sums.get(x.shape[1], 0) + of(x).ravel()
        for dims, s in sums.items():
            yield pa.RecordBatch.from_pydict({"dims": np.full(len(s), dims, "i4"), "at": np.arange(len(s), dtype="i4"), "value": s.astype("f8")})

    added = vectors.mapInArrow(partial, "dims int, at int, value double").groupBy("dims", "at").agg(F.sum("value").alias("value"))
    rows = added.toPandas().sort_values(["dims", "at"])
    return {int(d): g["value"].to_numpy() for d, g in rows.groupby("dims")}


def fit(vectors: DataFrame, components: int = MAX_COMPONENTS) -> dict[int, Whitening]:
    """The whitening of each length of vector in `vectors` (id, embedding without nulls)."""
    models = {d: Whitening(int(s[0]), np.rint(s[1:]).astype("i8") + int(s[0]) * OFFSET)
              for d, s in _totals(vectors, lambda x: np.append(len(x), (x - OFFSET).sum(axis=0))).items()}

    def products(x: np.ndarray) -> np.ndarray:
        d = (x - models[x.shape[1]].centre).astype("f8")
        return d.T @ d

    for dims, total in _totals(vectors, products).items():
        m = models[dims]
        left = ((m.sums - m.n * m.centre) / m.n).astype(np.longdouble)
        covariance = total.reshape(dims, dims).astype(np.longdouble) / m.n - np.outer(left, left)
        values, x = eigenvectors(covariance)
        m.components, m.eigenvalues, m.trace = x[:, :components], values[:components], float(np.trace(covariance))

    def whitened_products(x: np.ndarray) -> np.ndarray:
        w = np.nan_to_num(models[x.shape[1]].whiten(x))
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    for dims, total in _totals(vectors, whitened_products).items():
        m, k = models[dims], len(models[dims].eigenvalues)
        mean, varies = total[:k] / m.n, total[k:].reshape(k, k).diagonal() > 0
        off = np.abs(total[k:].reshape(k, k) / m.n - np.outer(mean, mean) - np.eye(k))[np.ix_(varies, varies)]
        m.identity_error = float(off.max()) if off.size else None
    return models


def usable(embedding: str) -> Column:
    """Not null, and without null, infinite, NaN or absurdly large numbers."""
    return F.coalesce(F.forall(embedding, lambda v: v.isNotNull() & (F.abs(v) < MAX_ENTRY / SCALE)), F.lit(False))


def whitened_vectors(vectors: DataFrame, components: int = MAX_COMPONENTS) -> DataFrame:
    """One row per vector and component: its whitened coordinate and how well the whitening worked.

    `vectors` has vec_id and embedding; other columns are ignored. Left out are vectors that are null, empty or
    hold a null, a non-finite number or one beyond 2**34. Vectors of different length
    are whitened apart. Where vectors do not vary (a single vector, copies only), `whitened` is
    null. Repeated rows count as often as they occur, and an empty table gives no rows.
    A `deviation` that exceeds a long is null.
    """
    spark = vectors.sparkSession
    ensure_on_workers(spark)
    rows = vectors.select("vec_id", "embedding").filter(usable("embedding"))
    shared = spark.sparkContext.broadcast(fit(rows, components))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for ids, x in _by_length(batches):
            m = models[x.shape[1]]
            w = m.whiten(x)
            k = w.shape[1]
            each = pa.array(np.repeat(np.arange(len(x)), k))
            whitened = w.ravel()
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids.take(each),
                "component": np.tile(np.arange(1, k + 1, dtype="i4"), len(x)),
                "n": np.full(len(whitened), m.n),
                "deviation": pa.array(m.deviation(x), pa.int64()).take(each),
                "whitened": pa.array(whitened, mask=np.isnan(whitened)),
                "explained": np.tile(m.eigenvalues / m.trace if m.trace else np.zeros(k), len(x)),
                "identity_error": pa.array([m.identity_error] * len(whitened), pa.float64()),
            })

    return rows.mapInArrow(whiten, RESULT.format(id=dict(rows.dtypes)["vec_id"]))

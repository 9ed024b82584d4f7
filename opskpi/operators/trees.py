"""Gradient-boosted regression trees for many short series, in NumPy.

Used inside Spark tasks: each company's monthly series (a few dozen rows) gets
a model of its own, so one company's data never moves another's forecast. The
models of a batch grow side by side, level by level, because a NumPy call costs more
than the arithmetic on one short series. The method is squared-error boosting with exact greedy
splits and L2-regularised leaf weights (Friedman 2001; Chen and Guestrin 2016):
gradient g = prediction - y, hessian 1, leaf weight -G / (H + lambda), split
gain GL^2/(HL+l) + GR^2/(HR+l) - G^2/(H+l), the first prediction being the
mean of y.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeParams:
    n_trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 5
    subsample: float = 1.0
    colsample: float = 1.0
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    seed: int = 42


# Hyperparameters of the two forecasts.
LEAD_TIME_TREES = TreeParams(n_trees=500, learning_rate=0.05, max_depth=5, seed=42)
TURNOVER_RESIDUAL_TREES = TreeParams(
    n_trees=600, learning_rate=0.03, max_depth=4, subsample=0.9, colsample=0.9, reg_lambda=1.0, seed=42
)


@dataclass
class BoostedTrees:
    """The models of a batch. Node k of a tree has its children at 2k + 1 and 2k + 2."""

    base: np.ndarray     # by model
    feature: np.ndarray  # by tree, model and node; -1 for a leaf
    number: np.ndarray   # likewise: the threshold of a split, the value of a leaf

    def predict(self, X: np.ndarray, model: np.ndarray | int = 0) -> np.ndarray:
        """The prediction for each row of X by its entry of `model`."""
        X = np.asarray(X, dtype=float)
        model = np.broadcast_to(model, X.shape[0])
        leaves = _leaf_values(X, self.feature, self.number, model)
        return np.cumsum(np.vstack([self.base[model][None], leaves]), axis=0)[-1]


def _leaf_values(X: np.ndarray, feature: np.ndarray, number: np.ndarray, model: np.ndarray) -> np.ndarray:
    """What each tree (first axis) adds to the prediction of each row."""
    n_trees, n_models, n_nodes = feature.shape
    root = (np.arange(n_trees)[:, None] * n_models + model) * n_nodes
    feature, number = feature.ravel(), number.ravel()
    node = np.zeros(root.shape, dtype=np.int64)
    rows = np.arange(X.shape[0])
    while True:
        f = feature[root + node]
        inner = f >= 0
        if not inner.any():
            return number[root + node]
        right = ~(X[rows, f] < number[root + node])
        node = np.where(inner, 2 * node + 1 + right, node)


def _sums(g: np.ndarray, members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of `g` over each node's members; nodes of equal size are summed together."""
    g, out = g.take(members), np.empty(len(sizes))
    by_size = np.argsort(sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[by_size, None]
    counts = np.bincount(sizes)
    place, first = np.arange(len(counts)), 0
    for size in np.flatnonzero(counts).tolist():
        alike = slice(first, first + int(counts[size]))
        out[by_size[alike]] = np.add.reduce(g.take(starts[alike] + place[:size]), axis=1)
        first = alike.stop
    return out


def _ordered(Xs: Sequence[np.ndarray]) -> tuple[np.ndarray, int]:
    """Series by series and feature by feature, the rows from least to greatest value, and the bits that tell the row.

    The bits above them hold the rank of the value, equal for equal values.
    """
    bits = sum(len(X) for X in Xs).bit_length()
    out, start = [], 0
    for X in Xs:
        rows = np.argsort(X, axis=0, kind="stable")
        values = np.take_along_axis(X, rows, axis=0)
        ranks = np.cumsum(np.vstack([np.zeros((min(1, len(X)), X.shape[1]), dtype=bool), values[1:] > values[:-1]]), axis=0)
        out.append(((ranks << bits) + rows + start).T.ravel())
        start += len(X)
    return np.concatenate(out), (1 << bits) - 1


def _best_splits(X, g, ordered, row_bits, sizes, sums, columns, p: TreeParams):
    """Feature (-1 without a gain) and threshold of each node's best split.

    `X` has a line per feature, `columns` each node's features. `ordered` holds the entries of `_ordered`, node by node.
    The search goes through all nodes at once, from their least rows to their greatest. Larger nodes come first, so that
    those with a row left are always a stretch at the start and nothing is padded.
    """
    m = columns.shape[1]
    feature, threshold = np.full(len(sizes), -1), np.zeros(len(sizes))
    nodes = np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]
    if not len(nodes):
        return feature, threshold
    n, G = sizes[nodes], sums[nodes]
    first = (m * (np.cumsum(sizes) - sizes)[nodes, None] + n[:, None] * np.arange(m)).ravel()
    longest = int(n[0])
    widths = m * (len(n) - np.cumsum(np.bincount(n)))  # by place: the entries of all nodes that have a row there
    starts = np.cumsum(widths) - widths
    cuts = [slice(start, start + width) for start, width in zip(starts.tolist(), widths[:longest].tolist())]
    entries = np.empty(int(widths.sum()), dtype=np.int64)
    for place, cut in enumerate(cuts):
        np.add(first[:cut.stop - cut.start], place, out=entries[cut])
    entries = ordered.take(entries, mode="clip")
    g = g.take(entries & row_bits, mode="clip")
    highest = entries | row_bits
    G_each, hr = np.repeat(G, m), np.repeat(n + p.reg_lambda, m)
    gain, possible = np.empty(len(entries)), np.empty(len(entries), dtype=bool)
    gl, gr = np.zeros(len(first)), np.empty(len(first))
    for hl, (before, cut) in enumerate(zip(cuts, cuts[1:]), start=1):
        width = cut.stop - cut.start
        before = slice(before.start, before.start + width)
        gl, gr, hr, here = gl[:width], gr[:width], hr[:width], gain[cut]
        gl += g[before]
        np.greater(entries[cut], highest[before], out=possible[cut])
        hr -= 1.0
        if p.min_child_weight > 1:
            possible[cut] &= (hl >= p.min_child_weight) & (hr >= p.min_child_weight + p.reg_lambda)
        np.subtract(G_each[:width], gl, out=gr)
        gr *= gr
        gr /= hr
        np.multiply(gl, gl, out=here)
        here /= hl + p.reg_lambda
        here += gr
    candidates = slice(cuts[1].start, None)
    np.copyto(gain[candidates], -np.inf, where=~possible[candidates])
    by_node = gain.reshape(-1, m)
    best_feature = by_node[cuts[1].start // m:, 0].copy()
    for j in range(1, m):
        np.maximum(best_feature, by_node[cuts[1].start // m:, j], out=best_feature)
    at = np.full((longest - 1, len(nodes)), -np.inf)
    at[np.arange(1, longest)[:, None] < n] = best_feature
    whole = G * G / (n + p.reg_lambda)
    at -= whole
    hl = at.argmax(axis=0) + 1
    each = np.arange(len(nodes))
    gains = by_node[starts[hl] // m + each] - whole[:, None]
    j = gains.argmax(axis=1)
    found = np.isfinite(gains[each, j]) & (gains[each, j] > 1e-12)
    nodes, j, right = nodes[found], j[found], (first.reshape(-1, m)[each, j] + hl)[found]
    feature[nodes] = f = columns[nodes, j]
    threshold[nodes] = 0.5 * (X[f, ordered[right - 1] & row_bits] + X[f, ordered[right] & row_bits])
    return feature, threshold


def _grow(X, g, members, ordered, row_bits, sizes, columns, p: TreeParams, feature: np.ndarray, number: np.ndarray) -> None:
    """Fill in one tree per model. `members` holds each model's rows, `X`, `ordered` and `row_bits` are those of `_best_splits`."""
    model = np.flatnonzero(sizes)
    sizes = sizes[model]
    node = np.zeros(len(model), dtype=np.int64)
    side = np.zeros(X.shape[1], dtype=np.int8)  # of each row: 1 left, 2 right, 0 in a leaf
    for depth in range(p.max_depth + 1):
        sums = _sums(g, members, sizes)
        number[model, node] = -sums / (sizes + p.reg_lambda) * p.learning_rate
        if depth == p.max_depth:
            return
        f, t = _best_splits(X, g, ordered, row_bits, sizes, sums, columns[model], p)
        split = f >= 0
        if not split.any():
            return
        feature[model[split], node[split]], number[model[split], node[split]] = f[split], t[split]
        of = np.repeat(np.arange(len(sizes)), sizes)
        side[members] = np.where(X[f[of], members] < t[of], 1, 2) * split[of]
        if depth + 1 < p.max_depth:
            sides = side.take(ordered & row_bits, mode="clip")
            ordered = ordered.take(np.concatenate([np.flatnonzero(sides == 1), np.flatnonzero(sides == 2)]), mode="clip")
        members, of = members[split[of]], of[split[of]]
        left = side[members] == 1
        n_left = np.bincount(of[left], minlength=len(sizes))[split]
        sizes = np.concatenate([n_left, sizes[split] - n_left])
        members = np.concatenate([members[left], members[~left]])
        model, node = np.tile(model[split], 2), np.concatenate([2 * node[split] + 1, 2 * node[split] + 2])


def fit_each(Xs: Sequence[np.ndarray], ys: Sequence[np.ndarray], p: TreeParams) -> BoostedTrees:
    """One model per pair of `Xs` and `ys`, each fitted on its own rows only."""
    X, y = np.concatenate(Xs).astype(float), np.concatenate(ys).astype(float)
    m = X.shape[1]
    counts = np.array([len(one) for one in ys])
    base = np.array([np.mean(one) if len(one) else 0.0 for one in ys], dtype=float)
    model, rows = np.repeat(np.arange(len(ys)), counts), np.arange(len(y))
    starts = np.cumsum(counts) - counts
    ordered, row_bits = _ordered(Xs)
    ordered_rows = ordered & row_bits
    by_feature = np.ascontiguousarray(X.T)
    every_column = np.tile(np.arange(m), (len(ys), 1))
    # Random choices depend on the seed and the length of a series, never on what else is in the batch.
    lengths, length = np.unique(counts, return_inverse=True)
    draws = [np.random.default_rng(p.seed) for _ in lengths]
    n_cols = max(1, int(round(p.colsample * m)))

    n_nodes = 2 ** (p.max_depth + 1) - 1
    feature = np.full((p.n_trees, len(ys), n_nodes), -1, dtype=np.int8)
    number = np.zeros(feature.shape)
    pred = base[model]
    for k in range(p.n_trees):
        members, order, sizes, columns = rows, ordered, counts, every_column
        used = None
        if p.subsample < 1.0:
            drawn = np.ones((len(lengths), lengths.max()), dtype=bool)
            for i, (rng, n) in enumerate(zip(draws, lengths)):
                chosen = rng.random(n) < p.subsample
                drawn[i, :n] = chosen if chosen.any() else True
            kept = drawn[length[model], rows - starts[model]]
            members, sizes = rows[kept], np.bincount(model[kept], minlength=len(ys))
            used = kept.take(ordered_rows, mode="clip")
        if n_cols < m:
            columns = np.array([np.sort(rng.choice(m, n_cols, replace=False)) for rng in draws])[length]
            chosen = np.zeros((len(ys), m), dtype=bool)
            np.put_along_axis(chosen, columns, True, axis=1)
            allowed = np.repeat(chosen.ravel(), np.repeat(counts, m))
            used = allowed if used is None else used & allowed
        if used is not None:
            order = ordered.take(np.flatnonzero(used), mode="clip")
        _grow(by_feature, pred - y, members, order, row_bits, sizes, columns, p, feature[k], number[k])
        pred = pred + _leaf_values(X, feature[k:k + 1], number[k:k + 1], model)[0]
    return BoostedTrees(base, feature, number)


def fit(X: np.ndarray, y: np.ndarray, p: TreeParams) -> BoostedTrees:
    """The model of a single series."""
    return fit_each([np.asarray(X, dtype=float)], [np.asarray(y, dtype=float)], p)

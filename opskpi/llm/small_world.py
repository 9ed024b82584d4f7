"""A hierarchical navigable small-world graph over the vectors of one shard.

Nodes are numbered from the highest level down, so each layer is a prefix of the
nodes. All steps work on blocks of queries at once.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 12
BUILD_BEAM = 32
BLOCK = 512
#: A beam of more than this share of the nodes costs more than comparing with all of them.
FULL_SHARE = 1 / 8


def _diverse(sims: np.ndarray, ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Up to `keep` neighbours per row, each closer to its row than to any chosen before; -1 pads.

    Places left over go to the closest of the others. `sims` is -inf where `ids` is -1.
    """
    order = np.argsort(-sims, axis=1)
    sims, ids = np.take_along_axis(sims, order, 1), np.take_along_axis(ids, order, 1)
    points = vectors[ids]
    closeness = points @ points.transpose(0, 2, 1)
    rows = np.arange(len(ids))
    nearest_chosen = np.full(ids.shape, -np.inf, "f4")
    chosen = np.zeros(ids.shape, bool)
    for j in range(ids.shape[1]):
        take = (sims[:, j] > nearest_chosen[:, j]) & (chosen.sum(1) < keep) & (ids[:, j] >= 0)
        chosen[:, j] = take
        nearest_chosen[take] = np.maximum(nearest_chosen[take], closeness[rows[take], j])
    rank = np.argsort(~chosen, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(ids, rank, 1)


def _beam_search(queries: np.ndarray, entries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, width: int,
                 expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The best `width` nodes found for every query, and their similarities, best first; -1 and -inf pad."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(graph) + 1), bool)
    ids = np.full((n, width), -1, "i4")
    ids[:, :entries.shape[1]] = entries[:, :width]
    seen[rows, ids] = True
    sims = np.where(ids >= 0, np.einsum("qmd,qd->qm", vectors[ids], queries), -np.inf).astype("f4")
    opened = ids < 0
    active = np.arange(n)
    while len(active):
        waiting = np.where(opened[active], -np.inf, sims[active])
        best = np.argpartition(-waiting, min(expand, width - 1), axis=1)[:, :expand]
        valid = np.take_along_axis(waiting, best, 1) > -np.inf
        active, best, valid = active[valid.any(1)], best[valid.any(1)], valid[valid.any(1)]
        if not len(active):
            break
        at = active[:, None]
        near = np.where(valid[:, :, None], graph[ids[at, best]], -1).reshape(len(active), -1)
        opened[at, best] = True
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[at, near]] = -1
        seen[at, near] = True
        new = np.where(near >= 0, np.einsum("qmd,qd->qm", vectors[near], queries[active]), -np.inf).astype("f4")
        every = np.concatenate([sims[active], new], 1)
        top = np.argsort(-every, axis=1)[:, :width]
        sims[active] = np.take_along_axis(every, top, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], near], 1), top, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], near < 0], 1), top, 1)
    order = np.argsort(-sims, axis=1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)


def _insert(start: int, stop: int, found: np.ndarray, sims: np.ndarray, vectors: np.ndarray, graph: np.ndarray) -> None:
    """Connect nodes `start` to `stop` with the nodes found for them, in both directions."""
    chosen = _diverse(sims, found, vectors, NEIGHBOURS)
    graph[start:stop, :chosen.shape[1]] = chosen
    source, target = np.repeat(np.arange(start, stop), chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    for low in range(0, len(nodes), BLOCK):
        node, begin, size = nodes[low:low + BLOCK], first[low:low + BLOCK], count[low:low + BLOCK]
        place = np.arange(size.max())
        added = np.where(place < size[:, None], source[np.minimum(begin[:, None] + place, len(source) - 1)], -1)
        every = np.concatenate([graph[node], added], 1)
        every_sims = np.where(every >= 0, np.einsum("qmd,qd->qm", vectors[every], vectors[node]), -np.inf)
        best = np.argsort(-every_sims, axis=1)[:, :4 * NEIGHBOURS]
        graph[node] = _diverse(np.take_along_axis(every_sims, best, 1), np.take_along_axis(every, best, 1), vectors, 2 * NEIGHBOURS)


class SmallWorld:
    """The graph: unit vectors in node order, `order` back to input rows, and one neighbour table per layer."""

    def __init__(self, vectors: np.ndarray, order: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.order, self.layers = vectors, order, layers

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> SmallWorld:
        """Index unit vectors. The levels come from a seeded generator, so a repeated task builds the same graph."""
        levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(NEIGHBOURS)).astype(int)
        order = np.argsort(-levels, kind="stable")
        world = cls(vectors[order].astype("f4"), order, [])
        for level in range(levels.max(), -1, -1):
            world._add_layer(int((levels >= level).sum()))
        return world

    def _add_layer(self, size: int) -> None:
        above = len(self.layers[-1]) if self.layers else 0
        x, graph = self.vectors, np.full((size, 2 * NEIGHBOURS), -1, "i4")
        start = min(size, max(above, 4 * NEIGHBOURS))
        for low in range(0, start, BLOCK):
            high = min(start, low + BLOCK)
            sims = x[low:high] @ x[:start].T
            sims[np.arange(high - low), np.arange(low, high)] = -np.inf
            near = np.argsort(-sims, axis=1)[:, :BUILD_BEAM]
            sims = np.take_along_axis(sims, near, 1)
            _insert(low, high, np.where(sims > -np.inf, near, -1), sims, x, graph)
        while start < size:
            stop = min(size, start + min(BLOCK, start))
            entries = self._descend(x[start:stop]) if self.layers else np.zeros((stop - start, 1), "i4")
            found, sims = _beam_search(x[start:stop], entries, x, graph[:start], BUILD_BEAM)
            _insert(start, stop, found, sims, x, graph)
            start = stop
        self.layers.append(graph)

    def _descend(self, queries: np.ndarray, width: int = 4) -> np.ndarray:
        entries = np.zeros((len(queries), 1), "i4")
        for graph in self.layers:
            entries, _ = _beam_search(queries, entries, self.vectors, graph, width)
        return entries

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) for nodes at least `least` similar. A query whose whole beam is that close gets a wider one."""
        upper = SmallWorld(self.vectors, self.order, self.layers[:-1])
        pairs = []
        for low in range(0, len(queries), BLOCK):
            left, beam = np.arange(low, min(len(queries), low + BLOCK)), width
            while len(left):
                if beam > FULL_SHARE * len(self.vectors):
                    hits, narrow = (queries[left] @ self.vectors.T) >= least, np.zeros(len(left), bool)
                    nodes = np.broadcast_to(np.arange(len(self.vectors)), hits.shape)
                else:
                    nodes, sims = _beam_search(queries[left], upper._descend(queries[left]), self.vectors, self.layers[-1], beam)
                    hits = sims >= least
                    narrow = hits.all(1)
                q, at = np.nonzero(hits & ~narrow[:, None])
                pairs.append((left[q], self.order[nodes[q, at]]))
                left, beam = left[narrow], beam * 4
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def changed_copies(vectors: np.ndarray, cosine: float, seed: int = 0) -> np.ndarray:
    """For each unit vector, another at the given cosine to it, in a random direction."""
    aside = np.random.default_rng(seed).normal(size=vectors.shape)
    aside -= np.einsum("nd,nd->n", aside, vectors)[:, None] * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    copies = cosine * vectors + np.sqrt(1 - cosine**2) * aside
    return (copies / np.linalg.norm(copies, axis=1, keepdims=True)).astype("f4")


def audited_width(world: SmallWorld, queries: np.ndarray, least: float, width: int = 32, sample: int = 128,
                  recall: float = 1.0) -> int:
    """The beam width at which a sample of queries finds `recall` of what a full comparison finds."""
    some = queries[:: max(1, len(queries) // sample)]
    expected = int(((some @ world.vectors.T) >= least).sum())
    while width <= FULL_SHARE * len(world.vectors) and len(world.within(some, least, width)[0]) < recall * expected:
        width *= 2
    return width

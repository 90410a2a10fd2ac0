"""Cover trees over vectors of whole numbers, searched for the inner products that fall into windows.

Vectors get one more component that makes all of them equally long. The distance from a query then
tells the inner product: the nearer, the higher. A node covers its vectors within a radius around one of
them, and that of each level is at most half of the level's above. So a node's distance bounds every
inner product inside it, and nodes outside all windows are never opened.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from marquee.llm.vectors import products

#: Nodes of so few vectors aren't divided further.
LEAF = 16


@dataclass
class CoverTree:
    """A tree in flat arrays. The vectors stand in tree order, so each node's are a stretch of them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    length: float  # squared, of every vector with its added component
    centre: np.ndarray  # of each node, a position among the vectors
    radius: np.ndarray
    stretch: np.ndarray  # nodes x 2: first vector, and the one after the last
    children: np.ndarray  # nodes x 2: first child, and the one after the last; equal in leaves

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        lengths = (vectors.astype(float) ** 2).sum(1)
        added = np.sqrt(lengths.max() - lengths)
        apart = np.maximum(lengths[:, None] + lengths - 2.0 * products(vectors, vectors), 0.0)
        apart = np.sqrt(apart + (added[:, None] - added) ** 2)
        order, nodes, children, radius = np.empty(len(ids), np.int64), [(0, np.arange(len(ids)), 0)], [], []
        for centre, members, first in nodes:  # grows as nodes are divided
            radius.append(apart[centre, members].max())
            begin = len(nodes)
            if len(members) <= LEAF or radius[-1] == 0:
                order[first : first + len(members)] = members
            else:
                while len(members):
                    near = apart[centre, members] <= radius[-1] / 2
                    nodes.append((centre, members[near], first))
                    first, members = first + int(near.sum()), members[~near]
                    centre = members[0] if len(members) else centre
            children.append((begin, len(nodes)))
        place = np.argsort(order)
        stretch = np.array([(first, first + len(members)) for _, members, first in nodes])
        centre = place[[centre for centre, _, _ in nodes]]
        return cls(ids[order], labels[order], vectors[order], float(lengths.max()), centre, np.array(radius), stretch, np.array(children))


@dataclass
class Best:
    """The best matches found so far in each of a query's windows of scores, which include both ends."""

    low: np.ndarray
    high: np.ndarray
    k: int

    def __post_init__(self) -> None:
        self.found = [np.empty((2, 0), np.int64) for _ in self.low]  # ids and scores, best first
        self.least = self.low.copy()  # what a score must reach to count still

    def wants(self, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        """Whether any window could still gain from scores within each of these bounds."""
        return ((highest[:, None] >= self.least) & (lowest[:, None] <= self.high) & (self.least <= self.high)).any(1)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for w in range(len(self.low)):
            fits = (scores >= self.least[w]) & (scores <= self.high[w])
            if fits.any():
                found = np.hstack([self.found[w], [ids[fits], scores[fits]]])
                self.found[w] = found[:, np.lexsort((found[0], -found[1]))[: self.k]]
                if self.found[w].shape[1] == self.k:
                    self.least[w] = self.found[w][1, -1]


def descend(tree: CoverTree, query: np.ndarray, own: int, label: int, same_label: bool, best: Best) -> None:
    """Add the tree's best matches to ``best``: vectors of the query's label, or of all others.

    Nodes are opened in the order of the highest score that they could hold. Leaves are verified by exact
    inner products, and never hold the vector with the query's own id.
    """
    length = float((query.astype(float) ** 2).sum())
    waiting = [(0.0, 0)]
    while waiting:
        _, node = heappop(waiting)
        begin, end = tree.children[node]
        if begin == end:
            _verify(tree, np.arange(*tree.stretch[node]), query, own, label, same_label, best)
            continue
        single = tree.stretch[begin:end, 1] - tree.stretch[begin:end, 0] == 1
        centres = tree.centre[begin:end]
        if single.any():
            _verify(tree, centres[single], query, own, label, same_label, best)
        inner = np.arange(begin, end)[~single]
        lowest, highest = bounds(tree, inner, query, length)
        for at in np.flatnonzero(best.wants(lowest, highest)):
            heappush(waiting, (-highest[at], int(inner[at])))
        while waiting and not best.wants(np.array([-np.inf]), np.array([-waiting[0][0]])).any():
            waiting.clear()  # nothing left reaches any window


def bounds(tree: CoverTree, nodes: np.ndarray, query: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest inner product that vectors of each node can have with the query."""
    total = length + tree.length
    away = np.sqrt(np.maximum(total - 2.0 * products(tree.vectors[tree.centre[nodes]], query[None])[:, 0], 0.0))
    slack = 1e-9 * total + 1e-6  # for rounding
    radius = tree.radius[nodes]
    return (total - (away + radius) ** 2) / 2 - slack, (total - np.maximum(away - radius, 0.0) ** 2) / 2 + slack


def _verify(tree: CoverTree, at: np.ndarray, query: np.ndarray, own: int, label: int, same_label: bool, best: Best) -> None:
    at = at[((tree.labels[at] == label) == same_label) & (tree.ids[at] != own)]
    if len(at):
        best.add(tree.ids[at], products(tree.vectors[at], query[None])[:, 0])

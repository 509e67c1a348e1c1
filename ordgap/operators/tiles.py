"""Boxes that divide the training points of each group into tiles of similar size.

A tile is a leaf of a k-d tree. Its cuts come from a sample of bounded size, which only decides how even the
tiles are; the box around each tile's points is taken from all of them.
"""

from __future__ import annotations

import numpy as np


class Tiles:
    """Trees of all groups in common arrays; a tile's number is its place there, and group g starts at `root[g]`."""

    def __init__(self, samples: list[np.ndarray], scales: list[np.ndarray], rows: float):
        """Halve each group's sample at the median of its widest feature while more than `rows` are together."""
        self.root, nodes = [], []

        def grow(x: np.ndarray, scale: np.ndarray) -> int:
            me = len(nodes)
            nodes.append((-1, 0.0, -1, -1))
            spread = np.ptp(x, 0) / scale if len(x) > rows else np.zeros(1)
            if spread.max() > 0:
                axis = int(spread.argmax())
                v = x[:, axis]
                cut = np.median(v)
                if not (v < cut).any():
                    cut = v[v > cut].min()
                nodes[me] = (axis, cut, grow(x[v < cut], scale), grow(x[v >= cut], scale))
            return me

        for x, scale in zip(samples, scales):
            self.root.append(grow(x, scale))
        axis, cut, left, right = zip(*nodes)
        self.root, self.axis, self.cut = np.array(self.root), np.array(axis), np.array(cut)
        self.left, self.right = np.array(left), np.array(right)
        self.leaves = int((self.axis < 0).sum())

    def home(self, group: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The tile of each point."""
        at = self.root[group]
        while len(inner := np.flatnonzero(self.axis[at] >= 0)):
            node = at[inner]
            at[inner] = np.where(x[inner, self.axis[node]] < self.cut[node], self.left[node], self.right[node])
        return at

    def bound(self, tile: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set the boxes around the points of the tiles, and with them those of the nodes above."""
        self.low = np.full((len(self.axis), low.shape[1]), np.inf)
        self.high = -self.low
        self.low[tile], self.high[tile] = low, high
        for n in range(len(self.axis) - 1, -1, -1):  # children come after their parent
            if self.axis[n] >= 0:
                both = [self.left[n], self.right[n]]
                self.low[n], self.high[n] = self.low[both].min(0), self.high[both].max(0)

    def within(self, group: int, x: np.ndarray, scale: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, tile) for every tile whose box lies within `reach` of a point."""
        points, tiles = [np.zeros(0, int)], [np.zeros(0, int)]
        todo = [(int(self.root[group]), np.arange(len(x)))]
        limit = reach * (1 + 1e-9)
        while todo:
            n, i = todo.pop()
            if self.low[n, 0] > self.high[n, 0]:
                continue  # no training point
            apart = np.maximum(np.maximum(self.low[n] - x[i], x[i] - self.high[n]), 0) / scale[i]
            i = i[np.sqrt((apart * apart).sum(1)) <= limit[i]]
            if len(i) and self.axis[n] >= 0:
                todo += [(int(self.left[n]), i), (int(self.right[n]), i)]
            elif len(i):
                points.append(i)
                tiles.append(np.full(len(i), n))
        return np.concatenate(points), np.concatenate(tiles)

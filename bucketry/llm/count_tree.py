"""An R-tree over count vectors that finds pairs of sets which may be alike.

A set's members are hashed into groups; the counts per group are its point.
Two sets share at most the sum, over the groups, of the smaller count, and two
boxes of points at most that sum over their upper corners.
"""

from __future__ import annotations

import numpy as np

FAN = 8


class CountTree:
    """Points in leaves of ``FAN``, leaves in boxes of ``FAN``, and so on up to one root."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        # Neighbours in size and then in the first groups share a box.
        self.order = np.lexsort((points[:, 1] // 4, points[:, 0] // 4, np.log(np.maximum(sizes, 1)) // 0.08))
        high, least = points[self.order].astype(np.int64), sizes[self.order]
        self.levels = [(high, least)]
        while len(high) > 1:
            starts = np.arange(0, len(high), FAN)
            high, least = np.maximum.reduceat(high, starts), np.minimum.reduceat(least, starts)
            self.levels.append((high, least))

    def pairs(self, numerator: int, denominator: int, step: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of point numbers whose similarity may reach numerator / denominator."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            high, least = self.levels[level]
            kept = []
            for at in range(0, len(a), step):
                i, j = a[at:at + step], b[at:at + step]
                shared = np.minimum(high[i], high[j]).sum(axis=1)
                fits = (numerator + denominator) * shared >= numerator * (least[i] + least[j])
                kept.append((i[fits], j[fits]))
            a, b = (np.concatenate(x) for x in zip(*kept)) if kept else (a[:0], b[:0])
            if level:
                below = len(self.levels[level - 1][0])
                children = np.arange(FAN)
                i = np.repeat(a[:, None] * FAN + children, FAN, axis=1).ravel()
                j = np.tile(b[:, None] * FAN + children, FAN).ravel()
                inside = (i <= j) & (j < below)
                a, b = i[inside], j[inside]
        apart = a < b
        return self.order[a[apart]], self.order[b[apart]]

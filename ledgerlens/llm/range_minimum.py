"""The smallest value of any range of an array, in two look-ups."""

from __future__ import annotations

import numpy as np


class RangeMinimum:
    """A sparse table: level ``k`` holds the smallest of each ``2 ** k`` neighbours. It takes n log n space."""

    def __init__(self, values: np.ndarray):
        self.levels, width = [values], 1
        while 2 * width <= len(values):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:-width], below[width:]))
            width *= 2

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Smallest values of the ranges ``start`` to ``end``, which are not empty; the end is exclusive."""
        out = np.empty(len(start), self.levels[0].dtype)
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][start[own]], self.levels[k][end[own] - (1 << int(k))])
        return out

"""Groups of linked items within one task."""

from __future__ import annotations

import numpy as np


def smallest_linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For every item, the smallest id of its group under the links (i, j) between positions."""
    least = ids.copy()
    while len(i):
        low = np.minimum(least[i], least[j])
        before = least.copy()
        np.minimum.at(least, i, low)
        np.minimum.at(least, j, low)
        if np.array_equal(before, least):
            break
    return least

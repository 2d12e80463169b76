"""Connected components among rows that one task holds."""

from __future__ import annotations

import numpy as np


def local_roots(n: int, ids: np.ndarray, neighbours) -> np.ndarray:
    """Smallest id of each row's component among ``n`` rows held by one task.

    ``neighbours(i)`` gives the positions linked to row ``i``. A group of copies costs one visit
    per row and gives one link per row, never all pairs.
    """
    roots, seen = np.empty(n, np.int64), np.zeros(n, bool)
    for seed in np.argsort(ids, kind="stable"):
        if seen[seed]:
            continue
        roots[seed], seen[seed] = ids[seed], True
        queue = [seed]
        while queue:
            near = neighbours(queue.pop())
            near = near[~seen[near]]
            roots[near], seen[near] = ids[seed], True
            queue.extend(near)
    return roots

"""Where the level of a series shifts."""

from __future__ import annotations

import numpy as np

#: Sums this close count as equal; fewer and then earlier cuts win.
_SAME = 1e-9


def best_stretches(values: np.ndarray, weights: np.ndarray, per_cut: float) -> list[int]:
    """Starts of the consecutive stretches of ``values`` around whose weighted means the
    squared deviations plus ``per_cut`` for each cut are least."""
    sums = [np.concatenate([[0.0], np.cumsum(weights * values ** k)]) for k in (0, 1, 2)]
    best = [(0.0, 0, [])]  # cost, number of stretches and their starts for each length
    for end in range(1, len(values) + 1):
        w, y, yy = (s[end] - s[:end] for s in sums)
        costs = np.array([b[0] for b in best]) + yy - y ** 2 / w + per_cut * (np.arange(end) > 0)
        near = np.flatnonzero(costs <= costs.min() + _SAME)
        best.append(min(((costs[s], best[s][1] + 1, best[s][2] + [int(s)]) for s in near), key=lambda b: b[1:]))
    return best[-1][2]


def level_breaks(values: np.ndarray, weights: np.ndarray) -> list[int]:
    """Starts of stretches of a series whose noise falls with the ``weights``; the
    noise is judged by the steps between neighbours, and a cut must pay for four times its share."""
    if len(values) < 2:
        return [0]
    noise = np.mean(np.diff(values) ** 2 / (1 / weights[1:] + 1 / weights[:-1]))
    return best_stretches(values, weights, 4 * noise * np.log(len(values)))

"""Choosing a score threshold from labelled scores."""

from __future__ import annotations

import numpy as np


def best_cut(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The threshold that best keeps ``good`` and drops ``bad`` weight, from which a score passes.

    It maximises the mean of both shares and lies in the middle between the two scores that it
    parts; of equal thresholds, the lowest. Without weight on both sides every score passes.
    """
    if not good.sum() or not bad.sum():
        return -np.inf
    cuts, at = np.unique(scores, return_inverse=True)
    below = [np.concatenate([[0], np.cumsum(np.bincount(at, w, len(cuts)))[:-1]]) / w.sum() for w in (good, bad)]
    best = int(np.argmax(below[1] - below[0]))
    return float((cuts[best] + cuts[max(best - 1, 0)]) / 2)

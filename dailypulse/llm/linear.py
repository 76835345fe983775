"""Linear support vector machines trained with numpy."""

from __future__ import annotations

import numpy as np


def train(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights that separate ``rows`` by ``signs`` of +1 and -1.

    The last feature of each row is 1, and its weight the bias.  Minimises the squared hinge
    loss, in which both sides weigh the same, by accelerated gradient steps from zero.  The
    rows may take most of the memory there is, so nothing of their size is made beside them.
    """
    weight = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(rows.dtype)
    lengths = np.array([(row**2).sum() for row in rows], rows.dtype)
    rate = 1 / (2 * (weight * lengths).sum() + penalty)
    found = ahead = np.zeros(rows.shape[1], rows.dtype)
    for step in range(steps):
        short = np.maximum(0, 1 - signs * (rows @ ahead))
        slope = penalty * ahead - 2 * ((weight * signs * short) @ rows)
        previous, found = found, ahead - rate * slope
        ahead = found + step / (step + 3) * (found - previous)
    return found

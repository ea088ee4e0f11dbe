"""BagMinHash signatures: minima of Poisson processes over element weights, in numpy.

Every element has a random process of points over (weight, time).  A set that
holds the element with weight w sees the points up to w, and each signature
component keeps its earliest point.  Two sets agree in a component with the
probability of their weighted Jaccard similarity.  Weights are split into ranges
that double in width, so an element of weight w takes about log2(w) processes, and
each of them stops once it is later than all that the set has kept.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs give equal, otherwise unrelated, outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bag_minhash(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Signatures (``n_sets``, ``size``) of sets given as (owner, element, weight) rows.

    ``weight`` holds whole numbers from 1; a set without elements has infinite times.
    """
    best = np.full(n_sets * size, np.inf)
    level = np.ceil(np.log2(weight)).astype(np.int64)
    row = np.repeat(np.arange(len(owner)), level + 1)
    rung = np.arange(len(row)) - np.repeat(np.cumsum(level + 1) - level - 1, level + 1)
    low = np.where(rung == 0, 0, 1 << np.maximum(rung - 1, 0))
    width = np.where(rung == 0, 1, low).astype(float)
    state = mixed(element[row].view(np.uint64) + mixed(rung.astype(np.uint64) + _STEP))
    owner, weight, time = owner[row], weight[row], np.zeros(len(row))
    latest = np.full(n_sets, np.inf)
    while len(owner):
        state = state + _STEP
        draw = mixed(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (size * width)
        on = time < latest[owner]
        owner, weight, time, state, low, width = (x[on] for x in (owner, weight, time, state, low, width))
        pick = mixed(state ^ np.uint64(0x5851F42D4C957F2D))
        seen = low + ((pick >> np.uint64(32)).astype(float) * 2.0**-32) * width < weight
        slot = (pick & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        np.minimum.at(best, owner[seen] * size + slot[seen].astype(np.int64), time[seen])
        latest = best.reshape(n_sets, size).max(axis=1)
    return best.reshape(n_sets, size)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` components; equal bands have equal keys."""
    parts = signatures.view(np.uint64).reshape(len(signatures), -1, rows)
    key = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64) + _STEP, parts.shape[:2]).copy()
    for k in range(rows):
        key = mixed(key ^ parts[:, :, k]) + _STEP
    return key.view(np.int64)

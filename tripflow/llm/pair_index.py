"""A minimal perfect hash of whole numbers, in numpy.

Level by level, keys that are alone in their cell of a table get the next free slots;
the others go on to the next, smaller table.  n keys end up in the slots 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

from tripflow.llm.bag_minhash import mixed

#: Cells of a level for each key that reaches it.
ROOM = 2


class PairIndex:
    """Slots of the distinct ``keys`` (64-bit whole numbers), each verified by the key that it holds."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.empty(len(keys), np.int64)
        left, used = keys, 0
        while len(left):
            cells = self._cells(left, len(self.levels), ROOM * len(left))
            alone = np.bincount(cells, minlength=ROOM * len(left)) == 1
            table = np.where(alone, np.cumsum(alone) - 1 + used, -1).astype(np.int32)
            self.levels.append(table)
            self.keys[table[cells[alone[cells]]]] = left[alone[cells]]
            left, used = left[~alone[cells]], used + int(alone.sum())

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        return (mixed(keys.view(np.uint64) + seed) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for a key that is not in the index."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, table in enumerate(self.levels):
            slot = table[self._cells(keys[left], level, len(table))]
            found[left[slot >= 0]] = slot[slot >= 0]
            left = left[slot < 0]
        if len(self.keys):
            found[self.keys[found] != keys] = -1
        return found

"""Add up counts by key within bounded memory."""

from __future__ import annotations

import numpy as np


class Sums:
    """Counts by key, added up in memory for little more than the distinct keys.

    ``at_once`` bounds the keys that wait to be added up.
    """

    def __init__(self, at_once: int) -> None:
        self.at_once = at_once
        self.lists: list[tuple[np.ndarray, ...]] = []
        self.waiting = 0

    def add(self, *columns: np.ndarray) -> None:
        """Add keys, which may repeat, and one or more counts for each."""
        self.lists.append(columns)
        self.waiting += len(columns[0])
        if self.waiting >= self.at_once and len(self.lists) > 1:
            self.total()

    @property
    def full(self) -> bool:
        """Whether the distinct keys alone have reached ``at_once``."""
        return self.waiting == 0 and bool(self.lists) and len(self.lists[0][0]) >= self.at_once

    def total(self) -> tuple[np.ndarray, ...]:
        """The distinct keys in ascending order, with their sums."""
        keys, *counts = (np.concatenate(column) for column in zip(*self.lists))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(new)
        self.lists = [(keys[starts], *(np.add.reduceat(n[order], starts) if len(starts) else n for n in counts))]
        self.waiting = 0
        return self.lists[0]

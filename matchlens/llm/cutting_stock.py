"""Patterns that cut sequences of a fixed capacity into pieces of given size classes with little waste."""

from __future__ import annotations

import numpy as np


def _priciest(value: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of most total ``value`` that fits into ``capacity``, by dynamic programming over capacities."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        best[room] = best[room - 1]
        if fits:
            total = best[room - sizes[:fits]] + value[:fits]
            top = int(total.argmax())
            if total[top] > best[room]:
                best[room], taken[room] = total[top], top
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(best[capacity]), pattern


def _first_fit(left: np.ndarray, sizes: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Patterns for the few remaining pieces, the longest first, each into the first sequence with room."""
    patterns: list[np.ndarray] = []
    room = np.zeros(0, np.int64)
    for i in range(len(sizes) - 1, -1, -1):
        for _ in range(int(left[i])):
            open_ = np.flatnonzero(room >= sizes[i])
            if len(open_) == 0:
                patterns.append(np.zeros(len(sizes), np.int64))
                room = np.append(room, capacity)
                open_ = [len(room) - 1]
            patterns[open_[0]][i] += 1
            room[open_[0]] -= sizes[i]
    return patterns


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows: pieces of each size) and how often each is used, so that every piece has one place.

    ``sizes`` ascend and are at most ``capacity``. Column generation solves the linear
    program: its prices value the sizes, the knapsack finds the pattern worth most,
    and that pattern enters the solution until none is worth more than one sequence.
    Uses are then rounded down, and what is left is placed first-fit.
    """
    if len(sizes) == 0:
        return np.zeros((0, 0), np.int64), np.zeros(0, np.int64)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    uses = (inverse * demand).sum(1)
    for _ in range(rounds):
        worth, pattern = _priciest(inverse.sum(0), sizes, capacity)
        if worth <= 1 + 1e-7:
            break
        change = (inverse * pattern).sum(1)
        positive = np.flatnonzero(change > 1e-9)
        out = positive[np.argmin(uses[positive] / change[positive])]
        columns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        uses = np.maximum((inverse * demand).sum(1), 0)
    patterns = np.rint(columns.T).astype(np.int64)
    times = np.floor(uses + 1e-6).astype(np.int64)
    left = demand - times @ patterns
    while (left < 0).any():
        over = np.flatnonzero((patterns[:, left < 0] > 0).any(1) & (times > 0))[0]
        times[over] -= 1
        left = demand - times @ patterns
    rest = _first_fit(left, sizes, capacity)
    patterns = np.concatenate([patterns, np.array(rest, np.int64).reshape(-1, len(sizes))])
    times = np.concatenate([times, np.ones(len(rest), np.int64)])
    return patterns[times > 0], times[times > 0]

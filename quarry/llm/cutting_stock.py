"""The cutting-stock problem by column generation.

Pieces of few different sizes have to be cut from as few bins of one capacity as
possible. A linear program decides how often each pattern (pieces that fit in one
bin) is used. It starts from patterns of one size; its dual prices say what a
piece of each size is worth, and an unbounded knapsack over those prices finds
the best new pattern, until no pattern is worth more than the bin it takes (up to GAP).
"""

from __future__ import annotations

import numpy as np

MAX_COLUMNS = 20_000
# Once no pattern is worth more than 1 + GAP bins, the plan is within that factor of the best one.
GAP = 1e-2


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern of highest total price (pieces per size), by dynamic programming over capacities."""
    worth = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)  # the size added last; -1 leaves one unit empty
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        fitting = np.searchsorted(sizes, room, side="right")
        gain = worth[room - sizes[:fitting]] + prices[:fitting]
        if fitting and gain.max() > worth[room]:
            last[room] = gain.argmax()
            worth[room] = gain.max()
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(patterns, copies): patterns of pieces per size and how many bins use each; every piece is placed once.

    ``sizes`` ascend. The linear program's solution is rounded down; the pieces
    left over, at most a few per size, go into bins largest first.
    """
    if not len(sizes):
        return np.zeros((0, 0), np.int64), np.zeros(0, np.int64)
    patterns = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / (capacity // sizes))
    used = demand / (capacity // sizes)
    for _ in range(MAX_COLUMNS):
        prices = inverse.sum(axis=0)
        pattern = best_pattern(prices, sizes, capacity)
        if pattern @ prices <= 1 + GAP:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        used = np.maximum(used - step * change, 0)
        used[leaves] = step
        inverse[leaves] /= change[leaves]
        others = np.arange(len(sizes)) != leaves
        inverse[others] -= np.outer(change[others], inverse[leaves])
        patterns[leaves] = pattern
    copies = np.floor(used + 1e-9).astype(np.int64)
    left = demand - copies @ patterns
    for i in np.flatnonzero((left < 0).any() * copies):  # rounding errors of the inverse
        over = np.ceil(np.max(np.where(patterns[i] > 0, -left / np.maximum(patterns[i], 1), 0)))
        back = int(min(copies[i], max(over, 0)))
        copies[i] -= back
        left += back * patterns[i]
    more, times = _largest_first(sizes, left, capacity)
    return np.vstack([patterns[copies > 0], more]), np.concatenate([copies[copies > 0], times])


def _largest_first(sizes: np.ndarray, left: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bins for the pieces in ``left``: each takes the largest pieces that still fit."""
    left = left.copy()
    patterns, times = [np.zeros((0, len(sizes)), np.int64)], []
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        often = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= often * pattern
        patterns.append(pattern[None])
        times.append(often)
    return np.vstack(patterns), np.array(times, np.int64)

"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The solver works on a histogram of lengths, so problem size depends on the capacity rather than the number of items.
A *pattern* specifies how many items of each length are packed into one sequence.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np

_EPSILON = 1e-7
_COLUMNS_PER_PRICING = 384
_DEFERRED_UPDATES = 48


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, count) pairs that exactly meet the `demand` for each of `lengths`, which must be ascending.

    The LP solution is rounded down, then up where remaining demand allows. Leftover items are packed greedily.
    """
    patterns, amounts = solve_relaxation(lengths, demand, capacity)
    remaining, counts = demand.copy(), np.zeros(len(amounts), np.int64)
    floored = np.floor(amounts + _EPSILON).astype(np.int64)
    for target_counts in (floored, amounts - floored > _EPSILON):
        for column in np.argsort(floored - amounts, kind="stable"):
            used = patterns[column] > 0
            count = min(
                int(target_counts[column]),
                (remaining[used] // patterns[column][used]).min(),
            )
            remaining -= count * patterns[column]
            counts[column] += count
    greedy_plan = [
        (pattern, int(count))
        for pattern, count in _first_fit_decreasing(lengths, remaining, capacity)
    ]
    return [
        (pattern, int(count))
        for pattern, count in zip(patterns, counts, strict=True)
        if count
    ] + greedy_plan


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float = 1e-4,
    max_pivots: int = 1000,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation that meets `demand` with the fewest sequences.

    Returns one pattern per length and the fractional amount of each. The revised simplex method starts from greedy
    patterns and stops once the solution is provably within `gap` of optimal, or after `max_pivots` pivots. Every
    intermediate solution meets the demand exactly.
    """
    basis = _SimplexBasis(demand)
    for pattern, _ in _first_fit_decreasing(lengths, demand.astype(float), capacity):
        basis.bring_in(pattern)
    lower_bound = lengths @ demand / capacity
    pivot_limit = basis.pivots + max_pivots
    while basis.pivots < pivot_limit:
        columns = _find_best_patterns(lengths, basis.prices, capacity)
        best_value = (columns @ basis.prices).max()
        # Scaling the prices to be dual feasible gives a lower bound on the optimum (Farley, 1990).
        lower_bound = max(lower_bound, basis.prices @ demand / best_value)
        if best_value <= 1 + _EPSILON or basis.amounts.sum() <= (1 + gap) * lower_bound:
            break
        while (values := columns @ basis.prices).max() > 1 + (
            best_value - 1
        ) / 8 and basis.pivots < pivot_limit:
            basis.bring_in(columns[values.argmax()])
    return basis.patterns, basis.amounts


class _SimplexBasis:
    """The basic patterns, their amounts, and the dual prices at which each pattern costs exactly one sequence.

    Updates to the basis inverse are accumulated as `directions.T @ rows` and applied in batches, which is much cheaper.
    """

    def __init__(self, demand: np.ndarray):
        """Initialize the identity basis, with one item per sequence."""
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.amounts = demand.astype(float)
        self.pivots = 0
        self.prices = np.ones(len(demand))
        self._inverse = np.eye(len(demand))
        self._directions, self._rows = np.zeros((2, _DEFERRED_UPDATES, len(demand)))

    def bring_in(self, pattern: np.ndarray) -> None:
        """Pivot `pattern` into the basis, choosing the leaving pattern by the minimum ratio test."""
        num_pending = self.pivots % _DEFERRED_UPDATES
        used = np.flatnonzero(pattern)
        directions = self._directions[:num_pending]
        rows = self._rows[:num_pending]
        direction = (
            self._inverse[:, used] @ pattern[used]
            - rows[:, used] @ pattern[used] @ directions
        )
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[
            ((self.amounts[candidates] + _EPSILON**2) / direction[candidates]).argmin()
        ]
        pivot_row = (
            self._inverse[leaving] - directions[:, leaving] @ rows
        ) / direction[leaving]
        step = self.amounts[leaving] / direction[leaving]

        self.amounts = np.maximum(self.amounts - step * direction, 0)
        self.patterns[leaving], self.amounts[leaving] = pattern, step
        self.prices = self.prices - (pattern @ self.prices - 1) * pivot_row
        direction[leaving] -= 1
        self._directions[num_pending], self._rows[num_pending] = direction, pivot_row
        self.pivots += 1
        if num_pending + 1 == _DEFERRED_UPDATES:
            self._inverse -= self._directions.T @ self._rows


def _find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value patterns at `prices`. One knapsack table gives the best pattern containing each length."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for space, num_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    ):
        if num_fitting:
            candidate_values = (
                best_value[space - lengths[:num_fitting]] + prices[:num_fitting]
            )
            if candidate_values[item := candidate_values.argmax()] > 0:
                best_value[space], last_item[space] = candidate_values[item], item
    items = np.argsort(-(prices + best_value[capacity - lengths]), kind="stable")[
        :_COLUMNS_PER_PRICING
    ]
    columns = np.zeros((len(items), len(lengths)))
    free_space = np.full(len(items), capacity)
    while (active := np.flatnonzero(items >= 0)).size:
        columns[active, items[active]] += 1
        free_space[active] -= lengths[items[active]]
        items = last_item[free_space]
    return columns


def _first_fit_decreasing(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield first-fit decreasing (pattern, amount) pairs for a histogram. Integer `demand` gives integer amounts."""
    remaining = demand.copy()
    is_integer = demand.dtype.kind == "i"
    while (available := np.flatnonzero(remaining > _EPSILON)).size:
        pattern = np.zeros(len(lengths), np.int64)
        free_space = capacity
        sizes = lengths[available].tolist()
        index = len(available)
        while (index := bisect_right(sizes, free_space, hi=index) - 1) >= 0:
            item = available[index]
            max_count = free_space // sizes[index]
            pattern[item] = min(max_count, remaining[item]) if is_integer else max_count
            free_space -= pattern[item] * sizes[index]
        used = np.flatnonzero(pattern)
        max_amounts = (
            remaining[used] // pattern[used]
            if is_integer
            else remaining[used] / pattern[used]
        )
        remaining -= max_amounts.min() * pattern
        yield pattern, max_amounts.min()

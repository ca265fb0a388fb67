"""Compute packing patterns for a histogram of lengths using column generation (Gilmore and Gomory, 1961).

A pattern specifies which lengths are packed into one sequence. The linear program (LP) minimizes the number of
sequences subject to meeting the histogram's demand for every length. Its columns are never enumerated: a knapsack
subproblem over the dual prices finds those worth adding. Runtime depends only on the capacity, not on the number of
documents.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 256
# Stop once the solution is provably within this relative gap (or one sequence) of the optimum, or at the iteration limit.
OPTIMALITY_GAP = 2e-4
MAX_PRICING_ITERATIONS = 400
_TOLERANCE = 1e-9


class Pattern(NamedTuple):
    """A packing pattern used by ``count`` sequences; ``pieces`` maps each length to its number of pieces per sequence."""

    pieces: Mapping[int, int]
    count: int


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_classes: int = LENGTH_CLASSES
) -> list[Pattern]:
    """Return patterns that each fit in ``capacity`` and together hold exactly ``histogram[length]`` pieces per length.

    The LP has one constraint for each of at most ``max_classes`` lengths; other lengths are rounded up to the next
    class. The fractional solution is rounded down, then rounded up while pieces remain, and any leftover pieces are
    packed greedily, longest first.
    """
    unassigned = _UnassignedPieces(histogram)
    if not unassigned.lengths:
        return []
    widths, demand = _build_length_classes(
        unassigned.lengths,
        [histogram[length] for length in unassigned.lengths],
        max_classes,
    )
    columns, amounts = solve_relaxation(widths, demand, capacity)
    floored = np.floor(amounts + 1e-6)
    by_fraction = np.argsort(-((amounts + 1e-6) % 1), kind="stable")
    rounded = [
        *zip(columns, floored),
        *((columns[j], 1) for j in by_fraction if amounts[j] - floored[j] > 1e-6),
    ]

    patterns = []
    for column, amount in rounded:
        nonzero = np.flatnonzero(column)
        count = int(min(amount, (demand[nonzero] // column[nonzero]).min()))
        demand = demand - count * column
        patterns += unassigned.fill(
            np.repeat(widths, column)[::-1].tolist(), capacity, count
        )
    return [*patterns, *unassigned.fill([], capacity, math.inf)]


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Return the patterns, as rows of counts per width, and the fractional number of sequences for each pattern.
    """
    basis = np.diag(capacity // widths)
    basis_inverse = np.diag(1 / (capacity // widths))
    amounts = demand / (capacity // widths)
    lower_bound = np.sum(widths * demand.astype(float)) / capacity
    column_pool = np.empty((0, len(widths)))
    for _ in range(MAX_PRICING_ITERATIONS):
        dual_prices = basis_inverse.sum(axis=0)
        new_columns = find_best_patterns(dual_prices, widths, capacity)
        lower_bound = max(
            lower_bound,
            amounts.sum() / np.einsum("ij,j", new_columns, dual_prices).max(),
        )
        if amounts.sum() - lower_bound <= max(OPTIMALITY_GAP * lower_bound, 1):
            break
        column_pool = np.concatenate([new_columns, column_pool[: 2 * len(widths)]])
        for _ in widths:
            column_values = np.einsum("ij,j", column_pool, basis_inverse.sum(axis=0))
            if column_values.max() <= 1 + _TOLERANCE:
                break
            _pivot(basis, basis_inverse, amounts, column_pool[column_values.argmax()])
    return basis, amounts


def _pivot(
    basis: np.ndarray,
    basis_inverse: np.ndarray,
    amounts: np.ndarray,
    entering: np.ndarray,
) -> None:
    """Pivot ``entering`` into the basis in place, choosing the leaving pattern by the minimum ratio test."""
    nonzero = np.flatnonzero(entering)
    direction = np.einsum("ij,j", basis_inverse[:, nonzero], entering[nonzero])
    eligible_rows = np.flatnonzero(direction > 1e-7)
    leaving = eligible_rows[
        np.argmin(amounts[eligible_rows] / direction[eligible_rows])
    ]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    step_size = amounts[leaving] / direction[leaving]
    basis_inverse -= direction[:, None] * pivot_row
    np.maximum(amounts - direction * step_size, 0, out=amounts)
    basis[leaving], basis_inverse[leaving], amounts[leaving] = (
        entering,
        pivot_row,
        step_size,
    )


def find_best_patterns(
    prices: np.ndarray, widths: np.ndarray, capacity: int
) -> np.ndarray:
    """For each width, return the highest-value pattern that contains it, using one unbounded knapsack for all widths."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.argsort(widths):
        width, price = widths[item], prices[item]
        if price <= best_value[width] + _TOLERANCE:
            continue
        while width <= capacity:
            value_with_item = best_value[: capacity + 1 - width] + price
            is_better = value_with_item > best_value[width:] + _TOLERANCE
            np.copyto(best_value[width:], value_with_item, where=is_better)
            np.copyto(last_item[width:], item, where=is_better)
            width, price = 2 * width, 2 * price
    patterns = np.eye(len(widths))
    free_space = capacity - widths
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active_rows]]
        patterns[active_rows, items] += 1
        free_space[active_rows] -= widths[items]
    return patterns


def _build_length_classes(
    lengths: Sequence[int], counts: Sequence[int], max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the lengths to ``max_classes`` by repeatedly rounding up the one that adds the least padding."""
    widths = np.array(lengths)
    demand = np.array(counts)
    while len(widths) > max_classes:
        merge_index = np.argmin(demand[:-1] * np.diff(widths))
        demand[merge_index + 1] += demand[merge_index]
        widths = np.delete(widths, merge_index)
        demand = np.delete(demand, merge_index)
    return widths, demand


class _UnassignedPieces:
    """Tracks the pieces that have not yet been assigned to a pattern."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.left = {length: count for length, count in histogram.items() if count > 0}
        self.lengths = sorted(self.left)

    def fill(
        self, slots: Sequence[int], capacity: int, count: float
    ) -> Iterator[Pattern]:
        """Fill up to ``count`` sequences, putting the longest piece that fits in each slot and then in any free space.

        A slot may also use space left over by earlier slots. The piece it displaces fits wherever the longer piece
        would have gone, so this recovers the padding from rounding up lengths and never requires an extra sequence.
        """
        while count > 0 and self.lengths:
            pieces = Counter()
            free_space = capacity - sum(slots)
            for slot in chain(slots, repeat(0)):
                free_space += slot
                if self.lengths and self.lengths[0] <= free_space:
                    length = self._take_longest(free_space)
                    pieces[length] += 1
                    free_space -= length
                elif not slot:
                    break
            pattern = self._repeat(pieces, count)
            count -= pattern.count
            yield pattern

    def _take_longest(self, max_length: int) -> int:
        length = self.lengths[bisect_right(self.lengths, max_length) - 1]
        self._take(length, 1)
        return length

    def _repeat(self, pieces: Counter[int], max_count: float) -> Pattern:
        """Repeat a sequence, whose own pieces are already taken, while pieces remain, up to ``max_count`` in total."""
        extra_copies = min(
            max_count - 1,
            *(
                self.left[length] // per_sequence
                for length, per_sequence in pieces.items()
            ),
        )
        for length, per_sequence in pieces.items():
            self._take(length, per_sequence * extra_copies)
        return Pattern(pieces, 1 + extra_copies)

    def _take(self, length: int, count: int) -> None:
        self.left[length] -= count
        if count and not self.left[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]

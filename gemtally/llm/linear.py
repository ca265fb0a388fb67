"""Logistic regression on hashed features: fitted on a bounded sample, applied inside tasks."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gemtally.llm.arrays import lengths_to_offsets, concat_ranges, row_sums


class SparseRows(NamedTuple):
    """A matrix by rows: the ``columns`` that each row fills, and the ``values`` there."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> SparseRows:
        """All entries of a dense matrix."""
        rows, width = matrix.shape
        return cls(
            np.arange(rows + 1) * width, np.tile(np.arange(width), rows), matrix.ravel()
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        """Some rows, chosen by number or by a mask."""
        lengths = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[:-1][rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def beside(self, other: SparseRows, first_column: int) -> SparseRows:
        """Each row extended by the same row of ``other``, whose columns are moved to start at ``first_column``."""
        places = np.repeat(self.offsets[1:], np.diff(other.offsets))
        columns = np.insert(self.columns, places, other.columns + first_column)
        return SparseRows(
            self.offsets + other.offsets,
            columns,
            np.insert(self.values, places, other.values),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each row."""
        return row_sums(weights[self.columns] * self.values, self.offsets)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log odds."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    rows: SparseRows, targets: np.ndarray, width: int, penalty: float
) -> tuple[np.ndarray, float]:
    """The ``width`` weights and the bias that minimise log loss plus ``penalty`` times half the squared weights.

    The bias is held back slightly too, so it is finite for one class alone, and 0 without rows.
    """
    used = np.flatnonzero(np.bincount(rows.columns, minlength=width))
    renumbered = np.zeros(width, np.intp)
    renumbered[used] = np.arange(len(used))
    rows, lengths = rows._replace(columns=renumbered[rows.columns]), np.diff(
        rows.offsets
    )
    penalties = np.append(np.full(len(used), penalty), 0.01)

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = rows.dot(point) + point[-1]
        errors = sigmoid(log_odds) - targets
        slopes = np.bincount(
            rows.columns, np.repeat(errors, lengths) * rows.values, len(used)
        )
        loss = (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + np.sum(penalties * point**2) / 2
        )
        return loss, np.append(slopes, errors.sum()) + penalties * point

    best = minimise(objective, np.zeros(len(used) + 1))
    weights = np.zeros(width)
    weights[used] = best[:-1]
    return weights, float(best[-1])


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """L-BFGS with a backtracking line search, for a smooth function that returns its value and gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    loss, gradient = objective(point)
    for _ in range(max_steps):
        if np.abs(gradient).max() < 1e-6:
            break
        move = -_compute_lbfgs_step(gradient, history)
        while (trial := objective(point + move))[0] > loss + 1e-4 * np.sum(
            gradient * move
        ):
            move /= 2
        if np.sum(move * (trial[1] - gradient)) > 0:
            history.append((move, trial[1] - gradient))
        point, gain = point + move, loss - trial[0]
        loss, gradient = trial
        if gain <= 1e-5 * loss:
            break
    return point


def _compute_lbfgs_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """The gradient times the inverse curvature that earlier moves and their changes of gradient suggest."""
    if not history:
        return gradient / np.sqrt(np.sum(gradient**2))
    step, shares = gradient.copy(), []
    for move, change in reversed(history):
        shares.append(np.sum(move * step) / np.sum(move * change))
        step -= shares[-1] * change
    move, change = history[-1]
    step *= np.sum(move * change) / np.sum(change**2)
    for move, change in history:
        step += move * (shares.pop() - np.sum(change * step) / np.sum(move * change))
    return step

"""An R-tree over count vectors that generates candidate pairs for set similarity joins (Zhang et al., TKDE 2020).

A set's tokens are hashed into buckets, and the set is represented by its vector of bucket counts. The overlap of two
sets is at most the sum of the element-wise minima of their vectors. The same sum over the upper corners of two
bounding boxes is an upper bound for every pair of sets they contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
_PARENT_PAIR_BATCH_SIZE = 64


class Level(NamedTuple):
    """The bounding boxes of one tree level: their upper corners and their minimum and maximum set sizes."""

    corner: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A packed R-tree. Level 0 holds the points in ``order``; node ``j``'s ``FANOUT`` children start at ``j * FANOUT``."""

    def __init__(self, points: np.ndarray, height: int) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        self.order = _compute_bulk_load_order(
            np.column_stack([sizes, points]),
            np.arange(len(points)),
            FANOUT ** (height - 1),
        )
        self.levels = [Level(points[self.order], sizes[self.order], sizes[self.order])]
        for _ in range(height - 1):
            child_level = self.levels[-1]
            starts, reducers = np.arange(0, len(child_level.corner), FANOUT), (
                np.maximum,
                np.minimum,
                np.maximum,
            )
            self.levels.append(
                Level(
                    *(
                        reducer.reduceat(values, starts)
                        for reducer, values in zip(reducers, child_level)
                    )
                )
            )


def meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check in exact arithmetic whether the Jaccard similarity ``overlap / (size_sum - overlap)`` meets the threshold."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def iter_candidate_pairs(
    points: np.ndarray, split: int, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the row index pairs that the upper bound cannot prune, each pair exactly once.

    If ``split`` is 0 this is a self-join; otherwise ``points[:split]`` is joined with ``points[split:]``.
    """
    height = 1
    while FANOUT**height < max(split, len(points) - split):
        height += 1
    right = CountTree(points[split:], height)
    left = CountTree(points[:split], height) if split else right
    left_child_offsets, right_child_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        left_level = left.levels[level - 1]
        right_level = right.levels[level - 1]
        a, b = (a[:, None] * FANOUT + left_child_offsets).ravel(), (
            b[:, None] * FANOUT + right_child_offsets
        ).ravel()
        is_valid = (a < len(left_level.corner)) & (b < len(right_level.corner))
        if not split:
            is_valid &= a < b if level == 1 else a <= b
        a, b = a[is_valid], b[is_valid]
        corner_bound = np.minimum(left_level.corner[a], right_level.corner[b]).sum(
            axis=1, dtype=np.uint32
        )
        max_overlap = np.minimum(
            corner_bound, np.minimum(left_level.largest[a], right_level.largest[b])
        )
        is_candidate = meets_threshold(
            max_overlap, left_level.smallest[a] + right_level.smallest[b], threshold
        )
        a, b = a[is_candidate], b[is_candidate]
        if level > 1:
            step = _PARENT_PAIR_BATCH_SIZE
            stack += [
                (level - 1, a[start : start + step], b[start : start + step])
                for start in range(0, len(a), step)
            ]
        elif len(a):
            yield left.order[a], split + right.order[b]


def _compute_bulk_load_order(
    coordinates: np.ndarray, indices: np.ndarray, child_size: int
) -> np.ndarray:
    """Order points for top-down bulk loading: sort on the highest-variance dimension, split into children and recurse."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(
            coordinates[indices, coordinates[indices].var(axis=0).argmax()],
            kind="stable",
        )
    ]
    children = np.split(indices, range(child_size, len(indices), child_size))
    return np.concatenate(
        [
            _compute_bulk_load_order(coordinates, child, child_size // FANOUT)
            for child in children
        ]
    )

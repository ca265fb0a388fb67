"""Executor-side helpers for ragged arrays, stored as a flat array of values plus ``offsets`` marking row boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ``len(lengths) + 1`` offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the row index for each of the given positions in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_size``; an oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(find_row_indices(offsets[start] + max_size, offsets)))
        yield slice(start, stop)
        start = stop


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def group_into_lists(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """Group values into an Arrow list array of ``row_count`` rows. Values must be sorted by ``row_indices``."""
    return to_list_array(
        lengths_to_offsets(np.bincount(row_indices, minlength=row_count)), values
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each row's values as binary, which Spark transfers much faster than numeric arrays."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def from_binary(
    rows: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``to_binary`` into values and offsets."""
    rows = rows.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    if len(rows) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = rows.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize

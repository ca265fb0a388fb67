"""NumPy and Arrow kernels that run on executors, processing each partition in bounded chunks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MASK_BITS = 64


def chunks(batches: Iterable[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of at most ``max_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            batch_slice = batch.slice(start, max_rows)
            if buffered_rows + batch_slice.num_rows > max_rows:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(batch_slice)
            buffered_rows += batch_slice.num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)


def local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Return each vertex with its ``root``, the lowest-priority vertex in its connected component within ``edges``.

    ``is_source`` is true if the vertex is the source of at least one edge.
    """
    endpoints = pa.concat_arrays(
        [*edges["source"].chunks, *edges["target"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    num_vertices = len(endpoints.dictionary)
    priority = np.empty(num_vertices, np.int64)
    priority[codes] = np.concatenate(
        [edges["source_priority"].to_numpy(), edges["target_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    sources, targets = np.split(np.argsort(priority_order)[codes], 2)

    root = np.arange(num_vertices)
    while (root[sources] != root[targets]).any():
        source_roots = root[sources]
        target_roots = root[targets]
        np.minimum.at(
            root,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while (root != root[root]).any():
            root = root[root]

    vertices = endpoints.dictionary.take(priority_order)
    is_source = np.bincount(sources, minlength=num_vertices) > 0
    return pa.record_batch(
        {"vertex": vertices, "root": vertices.take(root), "is_source": is_source}
    )


def mask_products(pieces: pa.Table) -> pa.RecordBatch:
    """Count co-occurrences of set bits in ``mask_a`` and ``mask_b`` for each pair of tiles."""
    pieces = pieces.sort_by([("tile_a", "ascending"), ("tile_b", "ascending")])
    tile_a, tile_b, mask_a, mask_b = (
        pieces[name].to_numpy() for name in ("tile_a", "tile_b", "mask_a", "mask_b")
    )

    def unpack_bits(masks: np.ndarray) -> np.ndarray:
        mask_bytes = masks.astype("<i8").view(np.uint8).reshape(-1, 8)
        return np.unpackbits(mask_bytes, axis=1, bitorder="little").astype(np.float32)

    group_starts = np.flatnonzero(
        (np.diff(tile_a, prepend=-1) != 0) | (np.diff(tile_b, prepend=-1) != 0)
    )
    nonzero_entries = []
    for start, stop in zip(group_starts, [*group_starts[1:], len(tile_a)]):
        product = (
            unpack_bits(mask_a[start:stop]).T @ unpack_bits(mask_b[start:stop])
        ).astype(np.int64)
        row, column = np.nonzero(
            np.triu(product) if tile_a[start] == tile_b[start] else product
        )
        nonzero_entries.append(
            [
                tile_a[start] * MASK_BITS + row,
                tile_b[start] * MASK_BITS + column,
                product[row, column],
            ]
        )
    return pa.record_batch(
        list(np.concatenate(nonzero_entries, axis=1)),
        names=["item_a", "item_b", "owners"],
    )

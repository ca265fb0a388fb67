"""Executor-side candidate filtering and verification for the tiles of the similarity join.

A tile is either one slice of a block of shingle sets (a self-join) or two slices to join with each other. Rows arrive
sorted by ``tile`` and then by ``side``, which is 0 for a self-join and otherwise 1 or 2. Pairs are aggregated within
the task and never emitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from gemtally.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from gemtally.llm.count_tree import meets_threshold, iter_candidate_pairs
from gemtally.llm.shingles import unpack_count_vectors, compute_shingle_sets
from gemtally.llm.text import iter_text_slices

CANDIDATES_SCHEMA = pa.schema(
    {
        "block": pa.string(),
        "digest": pa.string(),
        "clique": pa.string(),
        "n_shingles": pa.int64(),
    }
)
LINKS_SCHEMA = pa.schema(
    {"digest": pa.string(), "root": pa.string(), "links": pa.int64()}
)

_ROWS_PER_BATCH = 10_000
_BITSET_WORDS_PER_CHUNK = 2**20


def filter_candidates(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Keep the rows of each block that have at least one candidate match after R-tree pruning."""

    def filter_tile(tile_rows: list[dict]) -> list[dict]:
        has_candidate = np.zeros(len(tile_rows), bool)
        for left, right in _iter_candidate_pairs(tile_rows, threshold):
            has_candidate[left] = has_candidate[right] = True
            if has_candidate.all():
                break
        return [tile_rows[index] for index in np.flatnonzero(has_candidate)]

    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    return _to_record_batches(map(filter_tile, _group_by_tile(rows)), CANDIDATES_SCHEMA)


def find_verified_links(
    batches: Iterable[pa.RecordBatch], shingle_size: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Return the tile-local component ``root`` and ``links`` count of each set with a verified match in a tile.

    ``links`` counts documents, so each matching set is weighted by its ``copies``. A pair is counted only in the first
    block that contains both sets, and is skipped when their ``earlier_blocks`` overlap.
    """

    def iter_rows_with_shingles() -> Iterator[dict]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                rows = batch[text_slice].drop_columns("text").to_pylist()
                for row, shingles in zip(
                    rows, compute_shingle_sets(batch["text"][text_slice], shingle_size)
                ):
                    yield row | {"shingles": shingles}

    return _to_record_batches(
        (
            _verify_tile(rows, threshold)
            for rows in _group_by_tile(iter_rows_with_shingles())
        ),
        LINKS_SCHEMA,
    )


def _group_by_tile(rows: Iterable[dict]) -> Iterator[list[dict]]:
    return (
        list(tile_rows) for _, tile_rows in groupby(rows, itemgetter("block", "tile"))
    )


def _to_record_batches(
    tile_results: Iterable[list[dict]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending = []
    for rows in tile_results:
        pending += rows
        if len(pending) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending = []
    yield pa.RecordBatch.from_pylist(pending, schema)


def _iter_candidate_pairs(
    tile_rows: list[dict], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sides = [row["side"] for row in tile_rows]
    if sides[0] == 0 or sides[0] != sides[-1]:
        yield from iter_candidate_pairs(
            unpack_count_vectors([row["counts"] for row in tile_rows]),
            sides.count(1),
            threshold,
        )


def _verify_tile(tile_rows: list[dict], threshold: Fraction) -> list[dict]:
    sizes = np.array([len(row["shingles"]) for row in tile_rows])
    copies = np.array([row["copies"] for row in tile_rows])
    shingle_bitsets = _build_bitsets([row["shingles"] for row in tile_rows])
    earlier_block_bitsets = _build_bitsets(
        [np.array(row["earlier_blocks"], str) for row in tile_rows]
    )
    link_counts, roots = np.zeros(len(tile_rows), np.int64), np.arange(len(tile_rows))
    for left, right in _iter_candidate_pairs(tile_rows, threshold):
        is_new_pair = _count_intersections(earlier_block_bitsets, left, right) == 0
        left = left[is_new_pair]
        right = right[is_new_pair]
        is_similar = meets_threshold(
            _count_intersections(shingle_bitsets, left, right),
            sizes[left] + sizes[right],
            threshold,
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _merge_components(roots, left, right)
    return [
        {
            "digest": tile_rows[index]["digest"],
            "root": tile_rows[roots[index]]["digest"],
            "links": link_counts[index],
        }
        for index in np.flatnonzero(link_counts)
    ]


def _build_bitsets(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset over the elements that occur in more than one set."""
    _, element_ids, element_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = element_counts[element_ids] > 1
    row_indices = offsets_to_row_indices(
        lengths_to_offsets([len(elements) for elements in sets])
    )[is_shared]
    bit_indices = (np.cumsum(element_counts > 1) - 1)[element_ids[is_shared]]
    bitsets = np.zeros((len(sets), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        row_indices * bitsets.shape[1] + bit_indices // 64,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets


def _count_intersections(
    bitsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    overlaps = np.empty(len(left), np.int64)
    chunk_size = max(1, _BITSET_WORDS_PER_CHUNK // bitsets.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        overlaps[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return overlaps


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each row's root, the smallest index in its connected component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

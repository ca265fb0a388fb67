"""Executor-side computation of word shingle sets and the sketches used by the similarity join."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from gemtally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from gemtally.llm.text import GOLDEN, NON_SPACE, mix64, split_words, iter_text_slices

GROUPS = 256
FREQUENCY_BUCKETS = 2**23
SKETCH_SCHEMA = "struct<digest: string, n_shingles: long, counts: binary, rare: array<long>, popular: array<long>>"

_SHINGLES_PER_COUNT = 2**22
_MIN_REPEATS = 3


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit fingerprints of each text's distinct shingles of ``shingle_size`` words.

    A text with fewer words has one shingle, and a text with no words has none. The low 58 bits are a hash. The top six
    bits decrease with shingle length, so long shingles, which texts rarely share by chance, sort first.
    """
    words = split_words(texts, NON_SPACE)
    positions = np.arange(len(words.starts)) + (
        shingle_size - 1
    ) * offsets_to_row_indices(words.offsets)
    word_hashes, word_lengths = np.zeros(
        (2, len(positions) + (shingle_size - 1) * (len(texts) + 1)), np.uint64
    )
    word_hashes[positions], word_lengths[positions] = (
        words.hashes(),
        words.ends - words.starts,
    )
    shingle_hashes, shingle_lengths = np.zeros(
        (2, len(word_hashes) - shingle_size + 1), np.uint64
    )
    for shift in range(shingle_size):
        shingle_hashes *= GOLDEN
        shingle_hashes += word_hashes[shift : shift + len(shingle_hashes)]
        shingle_lengths += word_lengths[shift : shift + len(shingle_hashes)]
    fingerprints = (
        mix64(shingle_hashes) >> 6 | (63 - np.minimum(shingle_lengths, 63)) << 58
    )

    shingle_sets = []
    for row, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
        shingles = fingerprints[start + (shingle_size - 1) * row :][
            : max(stop - start - shingle_size + 1, min(stop - start, 1))
        ]
        shingles.sort()
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def count_repeated_shingles(
    batches: Iterable[pa.RecordBatch], shingle_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the frequency bucket (``cell``) and document count (``texts``) of each repeated shingle.

    Counts are computed per chunk of a few thousand texts, and only shingles that occur in at least ``_MIN_REPEATS``
    texts of a chunk are reported.
    """

    def count_chunk(shingle_sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(shingle_sets)
        shingles.sort()
        shifted = shingles[_MIN_REPEATS - 1 :]
        repeated, excess_counts = np.unique(
            shifted[shifted == shingles[: len(shifted)]], return_counts=True
        )
        return pa.record_batch(
            {
                "cell": _get_frequency_buckets(repeated),
                "texts": excess_counts + _MIN_REPEATS - 1,
            }
        )

    pending: list[np.ndarray] = []
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            pending += compute_shingle_sets(batch["text"][text_slice], shingle_size)
            if len(pending) + sum(map(len, pending)) >= _SHINGLES_PER_COUNT:
                yield count_chunk(pending)
                pending = []
    if pending:
        yield count_chunk(pending)


def compute_sketches(
    texts: pa.Array,
    shingle_size: int,
    threshold: Fraction,
    frequency_levels: np.ndarray,
) -> pa.StructArray:
    """Return the 128-bit digest, size, count vector and prefix of each text's shingle set.

    For prefix filtering, shingles are ordered by frequency level and then by fingerprint. Any two sets whose similarity
    meets ``threshold`` have a prefix shingle in common. The prefix is split into ``rare`` (level 0) and ``popular``.
    """
    digests, counts, rare, popular = [], [], [], []
    shingle_sets = compute_shingle_sets(texts, shingle_size)
    for shingles in shingle_sets:
        digests.append(xxhash.xxh3_128_hexdigest(shingles))
        buckets = _get_frequency_buckets(shingles)
        count_vector = np.bincount(buckets % GROUPS, minlength=GROUPS)
        counts.append(
            count_vector.astype(np.min_scalar_type(count_vector.max())).tobytes()
        )
        levels = frequency_levels[buckets]
        prefix = np.argsort(levels, kind="stable")[
            : len(shingles) - math.ceil(threshold * len(shingles)) + 1
        ]
        num_rare = len(prefix) - np.count_nonzero(levels[prefix])
        rare.append(shingles[prefix[:num_rare]])
        popular.append(shingles[prefix[num_rare:]])
    columns = [
        digests,
        [len(shingles) for shingles in shingle_sets],
        counts,
        _to_list_array(rare),
        _to_list_array(popular),
    ]
    return pa.StructArray.from_arrays(
        columns, ["digest", "n_shingles", "counts", "rare", "popular"]
    )


def unpack_count_vectors(packed_counts: Sequence[bytes]) -> np.ndarray:
    """Decode the count vectors from ``compute_sketches``, which packs each in the narrowest dtype that fits."""
    return np.array(
        [np.frombuffer(packed, f"u{len(packed) // GROUPS}") for packed in packed_counts]
    )


def _get_frequency_buckets(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (FREQUENCY_BUCKETS - 1)


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets([len(row) for row in rows]),
        np.concatenate(rows).view(np.int64),
    )

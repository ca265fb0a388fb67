"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gemtally.llm.arrays import iter_batch_slices, from_binary

# Bytes of text that a task processes at a time. A single text longer than this is processed whole.
SLICE_BYTES = 2 * 2**20


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the byte values matching a single-byte regex."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Word character classes: anything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Constants from the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, so that working memory is independent of batch size.

    Unused memory is released at the end, since Arrow would otherwise retain it while the worker is idle.
    """
    yield from iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )
    pa.default_memory_pool().release_unused()


def concat_with_markers(
    texts: pa.Array, prefix: bytes, suffix: bytes, fold_case: bool
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, and return the concatenated bytes and the offsets of each text.

    Null texts are treated as empty. The buffer is padded with eight spaces so that a 64-bit integer can be read at
    every position. Case folding applies only to A-Z.
    """
    dtype = pa.large_binary()
    parts = (
        pa.scalar(prefix, dtype),
        texts.cast(dtype).fill_null(b""),
        pa.scalar(suffix, dtype),
        pa.scalar(b"", dtype),
    )
    values, offsets = from_binary(pc.binary_join_element_wise(*parts), "u1")
    data = b"".join([values, b" " * 8])
    return data.lower() if fold_case else data, offsets


def sliding_64bit_view(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return a view of the 64-bit integer starting at each byte offset."""
    return np.ndarray(len(data) - 7, dtype, data, strides=1)


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. ``offsets`` delimit each text's words, ``text_offsets`` its bytes."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._read(self.starts, lengths) + lengths.astype(np.uint64) * GOLDEN
        )
        long_words = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            hashes[long_words] = mix64(
                hashes[long_words]
                ^ self._read(
                    self.starts[long_words] + offset, lengths[long_words] - offset
                )
            )
            long_words = long_words[lengths[long_words] > offset + 8]
        for index in long_words:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def beginnings(self, num_bytes: int) -> np.ndarray:
        """Hash each word's prefix of ``num_bytes`` bytes (at most eight)."""
        return mix64(
            self._read(self.starts, np.minimum(self.ends - self.starts, num_bytes))
        )

    def endings(self, num_bytes: int) -> np.ndarray:
        """Hash each word's suffix of ``num_bytes`` bytes (at most eight)."""
        lengths = np.minimum(self.ends - self.starts, num_bytes)
        return mix64(~self._read(self.ends - lengths, lengths))

    def _read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_64bit_view(self.data)[positions]
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )


def split_words(
    texts: pa.Array, word_bytes: bytes, fold_case: bool = True
) -> WordSpans:
    """Split each text into words, defined as maximal runs of ``word_bytes``. Null texts have no words."""
    data, text_offsets = concat_with_markers(texts, b"", b" ", fold_case)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(
        data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
    )

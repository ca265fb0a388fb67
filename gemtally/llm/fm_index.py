"""An FM-index (Ferragina and Manzini, 2000) over the word ids of one shard, with batched phrase queries."""

from __future__ import annotations

import numpy as np

from gemtally.llm.arrays import run_start_mask

SUFFIX_SAMPLE_INTERVAL = 8


class BitVector:
    """A bit vector with constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self.blocks = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self.blocks)
        self.ones_through = np.cumsum(popcounts, dtype=np.int64)
        self.zeros = len(bits) - self.ones_through[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank, the number of set bits before it."""
        block_idx = positions >> 6
        shifted = self.blocks[block_idx] >> (positions & 63).astype(np.uint64)
        return (shifted & 1).astype(bool), self.ones_through[
            block_idx
        ] - np.bitwise_count(shifted)


class WaveletTree:
    """A wavelet tree with one bit vector per level (Claude and Navarro, 2012), least significant bit first.

    Each level is one pass of a radix sort. Descending from a position along the bits of a symbol therefore yields the
    number of smaller symbols plus the rank of that symbol at the position, which is one step of backward search.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self.levels.append(BitVector(bits))
            symbols = np.concatenate(
                [symbols.take(np.flatnonzero(mask)) for mask in (~bits, bits)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position through all levels using the given symbol, or by default the symbol at that position."""
        for level, vector in enumerate(self.levels):
            bits, ranks = vector.read(positions)
            branch_bits = bits if symbols is None else symbols >> level & 1
            positions = np.where(branch_bits, vector.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a suffix array sampled at ``SUFFIX_SAMPLE_INTERVAL``."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the number of matches for each phrase.

        Each row of ``phrases`` is a sequence of symbols from the indexed text. Shorter phrases are zero-padded.
        """
        bounds = np.array([[0], [self.size]]).repeat(len(phrases), axis=1)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (symbols > 0))
            bounds[:, active] = self.transform.descend(
                bounds[:, active], symbols[active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled, sample_idx = self.sampled.read(rows)
            positions[pending[is_sampled]] = (
                self.samples[sample_idx[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.descend(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling over tied suffixes. ``text`` must end with a unique 0 sentinel."""
    size = len(text)
    keys, suffix_array = _sort_with_indices(
        text.astype(np.int64) * (int(text.max()) + 1) + np.roll(text, -1)
    )
    rank = np.empty(size, np.int64)
    rows = np.arange(size)
    suffixes = suffix_array
    prefix_length = 2
    while True:
        is_group_start = run_start_mask(keys)
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if len(tied) == 0:
            return suffix_array
        rows, suffixes = rows[tied], suffixes[tied]
        keys, sort_order = _sort_with_indices(
            rank[suffixes] * size + rank[suffixes + prefix_length]
        )
        suffix_array[rows] = suffixes = suffixes[sort_order]
        prefix_length *= 2


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When both fit in 63 bits, the index is packed into the key's low bits, which is about 3x as fast as ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)

"""Re-Pair (Larsson and Moffat, 1999): one grammar for many sequences, so shared subsequences are processed only once."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

Pair = tuple[int, int]

_BORDER, _MERGED = -1, -2


def re_pair(
    sequences: Sequence[Sequence[int]], num_terminals: int
) -> tuple[list[Pair], list[list[int]]]:
    """Repeatedly replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Returns the rules and the compressed sequences. Rule ``i`` defines the symbol ``num_terminals + i`` as a pair of
    earlier symbols.
    """
    symbols = [
        _BORDER,
        *(symbol for sequence in sequences for symbol in (*sequence, _BORDER)),
    ]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    pair_positions: dict[Pair, set[int]] = defaultdict(set)

    def get_pair(pos: int) -> Pair:
        return symbols[pos], symbols[next_pos[pos]]

    def enqueue_if_repeated(pair: Pair) -> None:
        if len(pair_positions[pair]) > 1 and _BORDER not in pair:
            heapq.heappush(queue, (-len(pair_positions[pair]), pair))

    rules, queue = [], []
    for pos in range(len(symbols) - 1):
        pair_positions[get_pair(pos)].add(pos)
    for pair in pair_positions:
        enqueue_if_repeated(pair)
    while queue:
        negated_count, pair = heapq.heappop(queue)
        if -negated_count != len(pair_positions[pair]):
            enqueue_if_repeated(pair)
            continue
        new_pairs = set()
        for pos in sorted(pair_positions[pair]):
            if pos not in pair_positions[pair]:
                continue
            left, right = prev_pos[pos], next_pos[pos]
            for start in (left, pos, right):
                pair_positions[get_pair(start)].remove(start)
            symbols[pos], symbols[right] = num_terminals + len(rules), _MERGED
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for start in (left, pos):
                pair_positions[get_pair(start)].add(start)
                new_pairs.add(get_pair(start))
        rules.append(pair)
        for new_pair in new_pairs:
            enqueue_if_repeated(new_pair)

    compressed: list[list[int]] = []
    for symbol in symbols:
        if symbol == _BORDER:
            compressed.append([])
        elif symbol != _MERGED:
            compressed[-1].append(symbol)
    return rules, compressed[:-1]

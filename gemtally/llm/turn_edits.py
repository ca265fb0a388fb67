"""Minimum-cost edits that make turns alternate, using min-plus transfer matrices over grammar-compressed turn sequences.

A valid conversation is either empty, or has an optional system turn followed by alternating user and assistant turns,
ending with the assistant. A four-state automaton recognises this. The transfer matrix of a span of turns holds the
cheapest edit script and its cost for each pair of start and end states. Matrices compose by multiplication, so each
grammar rule needs only one product.

Edit scripts are stored as ropes, which concatenate without copying, and are never compared. Instead, each matrix row
lists its paths in ASCII order of their scripts. No script in a row equals or is a prefix of another, since all end with
the edit of the same last turn. A product therefore also visits its candidates in ASCII order, and the first
minimum-cost candidate is the lexicographically smallest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from gemtally.llm.grammar import re_pair

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1

# A turn is encoded as its role's initial ('o' for other roles), uppercased if truncated, or MUST_GO if it must be deleted.
MUST_GO, END = "x", "$"
SYMBOLS = f"suaoSUAO{MUST_GO}{END}"

Rope = str | tuple["Rope", "Rope"]
# (end state, cost, edit script)
Path = tuple[int, int, Rope]
TransferMatrix = Sequence[Sequence[Path]]


def build_transfer_matrices(sequences: Iterable[str]) -> dict[str, TransferMatrix]:
    """Return the transfer matrix of each distinct symbol sequence, evaluating one shared Re-Pair grammar bottom-up."""
    unique_sequences = sorted(set(sequences))
    rules, compressed = re_pair(
        [list(map(SYMBOLS.index, sequence)) for sequence in unique_sequences],
        len(SYMBOLS),
    )
    matrices = [
        [_select_cheapest_paths(_enumerate_edits(symbol, state)) for state in STATES]
        for symbol in SYMBOLS
    ]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    return {
        sequence: reduce(product, (matrices[symbol_id] for symbol_id in symbol_ids))
        for sequence, symbol_ids in zip(unique_sequences, compressed)
    }


def product(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Return the min-plus product: the transfer matrix for the turns of ``left`` followed by those of ``right``."""
    return [
        _select_cheapest_paths(
            (end_state, left_cost + right_cost, (left_edits, right_edits))
            for mid_state, left_cost, left_edits in paths
            for end_state, right_cost, right_edits in right[mid_state]
        )
        for paths in left
    ]


def rope_to_string(rope: Rope) -> str:
    """Flatten a rope into a string."""
    parts, stack = [], [rope]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        else:
            stack += reversed(node)
    return "".join(parts)


def _select_cheapest_paths(sorted_paths: Iterable[Path]) -> list[Path]:
    best: dict[int, Path] = {}
    for path in sorted_paths:
        end_state, cost, _ = path
        if end_state not in best or cost < best[end_state][1]:
            best.pop(end_state, None)
            best[end_state] = path
    return list(best.values())


def _enumerate_edits(symbol: str, state: int) -> list[Path]:
    """Return all edit paths for one symbol, in ASCII order.

    Each path starts with up to two insertions; a third would only revisit a state.
    """

    def iter_paths(state: int) -> Iterator[Path]:
        for inserts in ("", "I", "II"):
            cost = EDIT_COSTS["I"] * len(inserts)
            expected_role = "a" if state == AFTER_USER else "u"
            next_state = AFTER_ASSISTANT if expected_role == "a" else AFTER_USER
            if symbol != END:
                yield state, cost + EDIT_COSTS["D"], inserts + "D"
            elif state in (START, AFTER_ASSISTANT):
                yield START, cost, inserts
            if symbol not in (MUST_GO, END):
                cost = cost + TRUNCATED_COST * symbol.isupper()
                edit = "K" if symbol.lower() == expected_role else "R"
                yield next_state, cost + EDIT_COSTS[edit], inserts + edit
                if state == START and symbol.lower() == "s":
                    yield AFTER_SYSTEM, cost + EDIT_COSTS["K"], inserts + "K"
            state = next_state

    return sorted(iter_paths(state), key=lambda path: path[2])

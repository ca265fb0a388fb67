"""Tests for conversation repair against an exhaustive search over edits. All chat turns are synthetic."""

import random
from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gemtally.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from gemtally.llm.grammar import re_pair
from gemtally.llm.turn_edits import END, START, rope_to_string, build_transfer_matrices
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.by_hand import find_min_cost_repair, reference_repair
from tests.llm.corpora import LONG_TEXT, table


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def make_edge_case_turns():
    """Return turns for short conversations, a long one with a third of all rows, and a long one with a null ID."""
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "sys", "tool", "User", "", None]
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "Yes.",
        "Yes.",
        " ",
        "é😀! \n",
        "cut of",
        *(f"Line {n}?" for n in range(20)),
    ]
    conv_ids = [*rng.choices(range(1, 40), k=150), *[0] * 90, *[None] * 20]
    rows = [
        (conv_id, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts))
        for conv_id in conv_ids
    ]
    return [
        *rows,
        *rows[:10],
        (50, 0, "user", LONG_TEXT),
        (50, 2**40, "assistant", "Long."),
        (51, None, None, None),
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5))
def test_re_pair_round_trips_and_leaves_no_repeated_pairs(sequences):
    rules, compressed = re_pair(sequences, 3)

    def expand(symbols):
        return [
            terminal
            for symbol in symbols
            for terminal in ([symbol] if symbol < 3 else expand(rules[symbol - 3]))
        ]

    assert list(map(expand, compressed)) == sequences
    assert set(
        Counter(pair for sequence in compressed for pair in pairwise(sequence)).values()
    ) <= {1}


def test_alternating_conversations_compress_to_few_rules():
    rules, compressed = re_pair(
        [[0, 1] * length for length in (4_096, 4_000, 1_000)], 2
    )
    assert len(rules) + sum(map(len, compressed)) < 40


def test_transfer_matrices_minimize_cost_and_break_ties_by_audit_string():
    rng = random.Random(2)
    sequences = [
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaoUx", repeat=length)
    ]
    sequences += [
        "".join(rng.choices("suuaaoSUAOx", k=rng.randrange(4, 16))) for _ in range(150)
    ]
    matrices = build_transfer_matrices(sequence + END for sequence in sequences)
    for sequence in sequences:
        turns = [
            (
                symbol.lower(),
                "",
                "blank" if symbol == "x" else "truncated" * symbol.isupper(),
            )
            for symbol in sequence
        ]
        ((_, cost, rope),) = matrices[sequence + END][START]
        assert (cost, rope_to_string(rope)) == find_min_cost_repair(turns)[:2]


@pytest.mark.parametrize("slice_turns", [1_024, 7], ids=["whole", "in slices"])
def test_report_and_repaired_turns_match_reference(spark, slice_turns):
    rows = make_edge_case_turns()
    conv_ids = {99, *(row[0] for row in rows)}
    expected = {
        conv_id: reference_repair([row[1:] for row in rows if row[0] == conv_id])
        for conv_id in conv_ids
    }
    slices_df = repair_conversations(
        make_turns_df(spark, rows), slice_turns, slice_bytes=2**23
    )
    report_df = build_repair_report(
        slices_df, make_turns_df(spark, [(99,), (0,), (None,)])
    )
    assert_same_rows(
        report_df, [(conv_id, *metrics) for conv_id, (metrics, _) in expected.items()]
    )

    actual = {conv_id: [] for conv_id in expected}
    for conv_id, _, _, role, text, _ in sorted(
        collect_rows(get_repaired_turns(slices_df)),
        key=lambda row: list(row[1].values()),
    ):
        actual[conv_id].append((role, text))
    assert actual == {conv_id: turns for conv_id, (_, turns) in expected.items()}


def test_empty_input_returns_empty_report(spark):
    assert (
        collect_rows(
            build_repair_report(repair_conversations(make_turns_df(spark, [])))
        )
        == []
    )

"""Test that packed sequences round-trip to the tokenizer's ids and that packing patterns need little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gemtally.llm import jobs, tokens
from gemtally.llm.arrays import to_list_array
from gemtally.llm.cutting_stock import (
    find_best_patterns,
    plan_patterns,
    solve_relaxation,
)
from gemtally.llm.packing import assemble_sequences, pack_documents
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose

FRAGMENTS = [
    *"aZ9.,' \t\n\x0b\x1c ́̌éΣİ語😀",
    "word",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequences are numbered from 0, have no gaps and fit the capacity, then return their count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.fixture(
    scope="module",
    params=[(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
    ids=str,
)
def encoder(request):
    name, expected_by_word = request.param
    text_encoder = tokens.TextEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    assert text_encoder.by_word == expected_by_word
    return text_encoder


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_tokenizer_under_cache_eviction(encoder, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "MAX_CACHE_BYTES", 2_000)
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert to_list_array(offsets, ids).to_pylist() == expected


@settings(deadline=None)
@given(prices=st.lists(st.floats(-1, 1), min_size=4, max_size=4))
def test_knapsack_finds_highest_value_pattern_containing_each_width(prices):
    widths = np.array([3, 4, 7, 9])
    prices = np.array(prices)
    feasible = np.array(
        [
            counts
            for counts in product(range(7), range(6), range(3), range(3))
            if counts @ widths <= 20
        ]
    )
    for item, pattern in enumerate(find_best_patterns(prices, widths, 20)):
        assert pattern[item] and pattern @ widths <= 20
        assert pattern @ prices == pytest.approx(
            (feasible[feasible[:, item] > 0] @ prices).max(), abs=1e-7
        )


def test_lp_relaxation_reaches_known_optimum():
    widths = np.array([14, 31, 36, 45])
    demand = 100 * np.array([211, 395, 610, 97])
    patterns, amounts = solve_relaxation(widths, demand, 100)
    assert amounts @ patterns == pytest.approx(demand)
    assert amounts.sum() == pytest.approx(45_225)


def test_patterns_are_optimal_on_first_fit_decreasing_worst_case():
    patterns = plan_patterns(
        {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}, 100
    )
    assert sum(count for _, count in patterns) == 9 * 10**9


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 5) | st.integers(1, 10**10)),
    st.integers(1, 20),
)
def test_patterns_cover_histogram_exactly(histogram, num_classes):
    packed_counts = Counter()
    for pieces, count in plan_patterns(histogram, 50, num_classes):
        assert (
            count > 0
            and 0
            < sum(length * num_pieces for length, num_pieces in pieces.items())
            <= 50
        )
        packed_counts.update(
            {length: num_pieces * count for length, num_pieces in pieces.items()}
        )
    assert packed_counts == histogram


def test_sequences_round_trip_to_document_token_ids(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        *(
            (n, prose("hot", 9) if n % 3 == 0 else prose(n, rng.randrange(150)))
            for n in range(300)
        ),
        *make_edge_case_rows(),
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), get_tokenizer_path(), capacity=128, end_id=2
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), expected_pieces(rows, 128)
    )

    sequences = {
        row[0]: row[1:]
        for row in collect_rows(assemble_sequences(packed_df, 128, pad_id=7))
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 128)
    for sequence_id, offset, ids in collect_rows(
        packed_df.select("sequence_id", "offset", "token_ids")
    ):
        assert sequences[sequence_id][0][4 * offset :].startswith(ids)
    for ids, lengths in sequences.values():
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [7] * (
            128 - sum(lengths)
        )


def test_empty_table(spark):
    assert (
        collect_rows(
            pack_documents(make_documents_df(spark, []), get_tokenizer_path(), 128, 2)
        )
        == []
    )


def test_job_packs_every_token_once_with_little_padding(spark, sample_data):
    rows = collect_rows(
        pq.read_table(
            f"{sample_data('0.01')}/documents.parquet", columns=["doc_id", "text"]
        )
    )
    expected = [
        (*piece[:3], zlib.crc32(piece[4]), piece[3])
        for piece in expected_pieces(rows, 4096)
    ]
    packed_df = jobs.packed_pieces(spark, sample_data("0.01"))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert sum(
        piece[2] for piece in expected
    ) > 0.99 * 4096 * validate_and_count_sequences(packed_df, 4096)

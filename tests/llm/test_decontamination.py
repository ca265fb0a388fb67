"""Tests for the FM-index and contamination spans against a brute-force sliding-window search."""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gemtally.llm import jobs, statements
from gemtally.llm.decontamination import find_contamination, remove_contamination
from gemtally.llm.fm_index import FmIndex, build_suffix_array
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    prose,
    table,
)

SYMBOLS = st.lists(st.integers(1, 3), max_size=150)
ITEM = prose("item", 25)
OTHER = prose("another item", 12)
BENCHMARK_ITEMS = [
    *[
        (9, ITEM),
        (9, ITEM),
        (10, ITEM),
        (11, OTHER),
        (12, "two, WORDS!"),
        (13, "again " * 10),
        (14, LONG_TEXT[-200:]),
    ],
    *[
        (None, "nameless question"),
        (15, None),
        (16, "?!"),
        (17, f"{ITEM[-40:]} {OTHER[:40]}"),
    ],
]


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def find_words(text):
    return list(
        re.finditer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(doc_id, text):
    ngram_index = {}
    for item_id, item_text in BENCHMARK_ITEMS:
        words = [word[0] for word in find_words(item_text)]
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    word_matches = find_words(text)
    words = [word[0] for word in word_matches]
    hit_positions = set()
    matched_ids = set()
    for size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                matched_ids.update(item_ids - {None})
    spans = []
    for _, run in groupby(
        enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
    ):
        first, *_, last = [pos for _, pos in run] * 2
        bounds = first, last + 1, word_matches[first].start(), word_matches[last].end()
        spans.append(
            dict(zip(("start_word", "end_word", "start_byte", "end_byte"), bounds))
        )
    return doc_id, len(words), len(hit_positions), spans, sorted(map(str, matched_ids))


@settings(deadline=None)
@given(symbols=SYMBOLS, scale=st.sampled_from([1, 2**29]))
def test_suffix_array_is_sorted(symbols, scale):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text) * scale).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(symbols=SYMBOLS, phrase=st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_index_locates_every_occurrence(symbols, phrase):
    symbols = [1, 2, 3, *symbols]
    index = FmIndex(np.array(symbols))
    (first,), (count,) = index.search(np.array([[*phrase, 0, 0]]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "block_bytes", [2**20, 300], ids=["one block", "several blocks"]
)
def test_spans_and_item_ids_match_reference(spark, block_bytes):
    item_words = ITEM.split()
    texts = [
        f"é語 {ITEM.upper()} clean {'-'.join(item_words)}.",
        f"{ITEM} {OTHER}",
        f"{OTHER}\n{ITEM}",
        f"clean {' '.join(item_words[3:13])} clean {' '.join(item_words[3:12])} clean",
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
        "A nameless question",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        block_bytes=block_bytes,
    )
    assert_same_rows(result_df, [reference_contamination(*row) for row in rows])
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert result_df.inputFiles() == []


def test_removal_preserves_clean_text_and_creates_no_new_matches(spark):
    head = " ".join(OTHER.split()[:6])
    tail = " ".join(OTHER.split()[6:])
    texts = [
        f"Été: {ITEM}, 語 {OTHER}",
        f"{head} {ITEM} {tail}",
        f"{ITEM}!",
        "clean text",
        "",
        None,
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS[:4])
    cleaned_df = remove_contamination(docs_df, benchmark_df)
    expected = [
        (0, "Été: …, 語 …"),
        (1, f"{head} … {tail}"),
        (3, "clean text"),
        (4, ""),
        (5, None),
    ]
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(cleaned_df, make_documents_df(spark, expected))
    assert find_contamination(cleaned_df, benchmark_df).filter("n_hit > 0").isEmpty()


def test_empty_tables(spark):
    assert (
        collect_rows(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "one"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert_same_rows(result_df, [(1, 1, 0, [], []), (2, 0, 0, [], [])])


def test_job_matches_reference_sql_without_shuffle(spark, sample_data):
    result_df = jobs.benchmark_overlap(spark, sample_data("0.001"))
    assert_same_rows(
        result_df,
        run_duckdb_query(statements.BENCHMARK_OVERLAP_SQL, sample_data("0.001")),
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()

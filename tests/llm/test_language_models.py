"""Test PPM against a per-symbol reference implementation and the unigram baseline against its formula."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from gemtally.llm import jobs
from gemtally.llm.ppm import DEFAULT_ORDER, score_ppm, train_ppm
from gemtally.llm.unigram import score_unigram, train_unigram
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose

TRAINING_ROWS = [
    *((n, prose(n)) for n in range(20)),
    (20, None),
    (21, "One 語"),
    (21, "One 語"),
]


def count_byte_ngrams(text, order):
    data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return Counter(data[i - order : i + 1] for i in range(order, len(data)))


def reference_ngram_scores(training_rows, rows, order):
    context_counts = defaultdict(Counter)
    for _, text in training_rows:
        for ngram, frequency in count_byte_ngrams(text, order).items():
            for start in range(order + 1):
                context_counts[ngram[start:-1]][ngram[-1]] += frequency

    def ngram_probability(ngram):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            if symbol_counts := context_counts.get(ngram[start:-1]):
                total = sum(
                    count
                    for symbol, count in symbol_counts.items()
                    if symbol not in excluded
                ) + len(symbol_counts)
                if ngram[-1] in symbol_counts:
                    return escape_prob * symbol_counts[ngram[-1]] / total
                escape_prob *= len(symbol_counts) / total
                excluded.update(symbol_counts)
        return escape_prob / (256 - len(excluded))

    for doc_id, text in rows:
        ngram_counts = count_byte_ngrams(text, order)
        score = math.fsum(
            frequency * math.log10(ngram_probability(ngram))
            for ngram, frequency in ngram_counts.items()
        )
        yield doc_id, ngram_counts.total(), score, -score / math.log10(
            2
        ) / ngram_counts.total()


def reference_unigram_scores(training_rows, rows):
    def tokenize(text):
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )


@pytest.mark.parametrize(
    ("order", "head_sizes"), [(0, [2**20]), (4, [0, 3_000, 2**20]), (6, [20_000])]
)
def test_ppm_scores_are_independent_of_broadcast_size(spark, order, head_sizes):
    rows = [*TRAINING_ROWS[:3], *make_edge_case_rows()]
    model = train_ppm(make_documents_df(spark, TRAINING_ROWS), order)
    expected = list(reference_ngram_scores(TRAINING_ROWS, rows, order))
    for head_bytes in head_sizes:
        assert_same_rows(
            score_ppm(make_documents_df(spark, rows), model, head_bytes), expected
        )


def test_ppm_escape_and_exclusion_match_manual_calculation(spark):
    model = train_ppm(make_documents_df(spark, [(0, "aab")]), order=1)
    ((_, _, score, _),) = collect_rows(
        score_ppm(make_documents_df(spark, [(1, "b")]), model)
    )
    # The start context has only seen "a", so "b" escapes (1/2). With "a" excluded, order 0 holds "b",
    # the end marker and an escape count of 3 (1/5). The end marker then follows "b" (1/2).
    assert 10**score == pytest.approx(1 / 2 * 1 / 5 * 1 / 2)


def test_unigram_scores_are_independent_of_broadcast_size(spark):
    rows = [*TRAINING_ROWS[:3], *make_edge_case_rows()]
    model = train_unigram(make_documents_df(spark, TRAINING_ROWS))
    expected = list(reference_unigram_scores(TRAINING_ROWS, rows))
    for head_bytes in (0, 500, 2**20):
        assert_same_rows(
            score_unigram(make_documents_df(spark, rows), model, head_bytes), expected
        )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "ab")])
    ppm_model = train_ppm(empty_df)
    unigram_model = train_unigram(empty_df)
    assert_same_rows(
        score_ppm(single_doc_df, ppm_model), [(1, 3, 3 * math.log10(1 / 256), 8.0)]
    )
    assert_same_rows(score_unigram(single_doc_df, unigram_model), [(1, 2, 0, 0.0)])
    assert (
        collect_rows(score_ppm(empty_df, ppm_model))
        == collect_rows(score_unigram(empty_df, unigram_model))
        == []
    )


def test_job_excludes_held_out_documents_from_training(spark, sample_data):
    data_dir = sample_data("0.001")
    rows = collect_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows
    }
    training_rows = [row for row in rows if not is_held_out[row[0]]]
    train_tokens = sum(row[1] for row in reference_unigram_scores([], training_rows))
    expected = [
        (
            doc_id,
            is_held_out[doc_id],
            n_tokens,
            n_known,
            train_tokens,
            unigram_score,
            *ppm_row[2:],
        )
        for (doc_id, n_tokens, n_known, unigram_score), ppm_row in zip(
            reference_unigram_scores(training_rows, rows),
            reference_ngram_scores(training_rows, rows, DEFAULT_ORDER),
        )
    ]
    assert_same_rows(jobs.language_model_scores(spark, data_dir), expected)


def test_job_returns_one_row_per_edge_case_row(spark, tmp_path):
    make_documents_df(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores_df = jobs.language_model_scores(spark, str(tmp_path))
    assert_same_rows(
        scores_df.select("doc_id", "n_tokens"),
        [row[:2] for row in reference_unigram_scores([], make_edge_case_rows())],
    )

"""Tests for the toxicity and quality classifiers on held-out documents. All toxic and spam texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gemtally.llm import jobs
from gemtally.llm.linear import SparseRows, fit_logistic, sigmoid
from gemtally.llm.quality import co_train, build_page_views, score_quality
from gemtally.llm.toxicity import (
    CATEGORY_KEYWORDS,
    drop_toxic,
    predict_out_of_fold,
    score_toxicity,
    train_chain,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents_df,
    make_edge_case_rows,
    prose,
    table,
)


def make_labels_df(spark, rows, *label_cols):
    return table(
        spark, rows, doc_id=pa.int64(), **dict.fromkeys(label_cols, pa.int32())
    )


def compute_holdout_accuracy(predictions_df, labels_df, label_col):
    """Return the holdout accuracy for the negative class and for the positive class."""
    pairs = collect_rows(
        predictions_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").select(
            predictions_df.columns[1], label_col
        )
    )
    return [
        np.mean([prediction == label for prediction, label in pairs if label == value])
        for value in (0, 1)
    ]


def test_fit_logistic_converges():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, 4))
    targets = rng.random(500) < sigmoid(features @ [2, -1, 0, 0.5] + 1)
    weights, bias = fit_logistic(SparseRows.of(features), targets, 4, penalty=3.0)
    errors = sigmoid(features @ weights + bias) - targets
    assert errors @ features + 3.0 * weights == pytest.approx(0, abs=0.1)


def test_out_of_fold_predictions_do_not_leak_labels():
    # Each of the 40 groups has its own feature and lies in a single fold, so only leakage could predict its label.
    group = np.arange(800) // 20
    features = SparseRows(np.arange(801), group, np.ones(800))
    targets = (group < 10).astype(int)
    leaky_probs, grouped_probs = (
        predict_out_of_fold(features, np.empty((800, 0)), targets, n % 5)
        for n in (np.arange(800), group)
    )
    assert ((leaky_probs > 0.5) == targets).all()
    assert grouped_probs == pytest.approx(grouped_probs[0], abs=0.01)


def test_chain_predicts_each_category_and_feeds_later_classifiers(spark):
    rng, rows, labels = random.Random(1), [], []
    for n in range(900):
        insult = rng.random() < 0.2
        threat = rng.random() < 0.2
        words = (
            rng.sample(["dolt", "oaf", "nitwit"], 2) * insult
            + rng.sample(["smite", "thump", "wallop"], 2) * threat
        )
        rows.append((n, " ".join([prose(n), *words])))
        labels.append((n, insult, None if n % 9 == 1 else threat, insult | threat))
    labels = [
        tuple(None if value is None else int(value) for value in row) for row in labels
    ]
    categories = ("insult", "threat", "toxic")
    train_labels = [
        *labels[:700],
        labels[0],
        (None, 1, 1, 1),
        (5_000, 1, 1, 1),
        (1_000_000, 0, 0, 0),
    ]
    toxic_rows = [
        (2_000, f"{LONG_TEXT} OAF, dolt!"),
        (None, "oaf dolt"),
        (2_001, "smite thump"),
        (2_001, "smite thump"),
    ]
    docs_df = make_documents_df(spark, [*rows, *make_edge_case_rows(), *toxic_rows])
    chain = train_chain(
        docs_df, make_labels_df(spark, train_labels, *categories), categories
    )
    assert (
        len(chain["insult"].earlier_weights) == 0
        and (chain["toxic"].earlier_weights > 0).all()
    )

    scores = {
        doc_id: rest
        for doc_id, _, *rest in collect_rows(score_toxicity(docs_df, chain))
    }
    for doc_id, *expected in labels[700:]:
        assert all(
            label in (None, round(score))
            for label, score in zip(expected, scores[doc_id])
        )
    clean_rows = [row for row, label in zip(rows, labels) if not label[-1]]
    assert_same_rows(
        drop_toxic(docs_df, chain),
        make_documents_df(spark, [*clean_rows, *make_edge_case_rows()]),
    )


def test_flags_repeated_word_prefix_but_not_chance_matches_in_long_text(spark):
    def make_text(n, num_words, occurrences):
        return " ".join(
            [prose(n, num_words), *(f"grobble{n}x{i}" for i in range(occurrences))]
        )

    rows = [
        (n, make_text(n, 60, 3 if n % 5 == 0 else int(n % 5 == 1))) for n in range(600)
    ]
    chain = train_chain(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(600)], "toxic"),
    )
    cases = {
        1_000: (60, 2, True),
        1_001: (60, 1, False),
        1_002: (20_000, 3, False),
        1_003: (20_000, 200, True),
    }
    docs_df = make_documents_df(
        spark,
        [
            (n, make_text(n, num_words, occurrences))
            for n, (num_words, occurrences, _) in cases.items()
        ],
    )
    predictions_df = score_toxicity(docs_df, chain).select("doc_id", "is_toxic")
    assert_same_rows(
        predictions_df, [(n, is_toxic) for n, (_, _, is_toxic) in cases.items()]
    )


@pytest.mark.parametrize(
    "known", [[], [(1, 0)], [(1, None)]], ids=["no labels", "clean only", "null only"]
)
def test_flags_nothing_without_positive_labels(spark, known):
    docs_df = make_documents_df(spark, [(1, "idiot"), (2, None)])
    chain = train_chain(
        docs_df, make_labels_df(spark, known, "toxic"), cues=CATEGORY_KEYWORDS
    )
    assert_same_rows(
        score_toxicity(docs_df, chain),
        [(doc_id, False, None, None, None, None) for doc_id in (1, 2)],
    )
    assert collect_rows(score_toxicity(make_documents_df(spark, []), chain)) == []


def test_toxicity_holdout_accuracy(spark, sample_data):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_data("0.1"), name)
        for name in ("documents", "labels")
    )
    chain = train_chain(
        docs_df, labels_df.filter("doc_id % 4 != 0"), cues=CATEGORY_KEYWORDS
    )
    specificity, recall = compute_holdout_accuracy(
        score_toxicity(docs_df, chain), labels_df, "toxic"
    )
    assert specificity > 0.99 and recall > 0.9


def test_co_training_detects_unlabelled_spam_type(spark):
    """Only one spam type is labelled. A second type uses different words but mostly comes from the same source."""

    def make_page(n):
        spam_words = {
            0: "buy win now",
            1: "buy win now",
            2: "bet big pot",
            3: "bet big pot",
        }.get(n % 10)
        text = " ".join(
            random.Random(n).choices(
                (spam_words or "sun sea sky oak elm ash").split(), k=40
            )
        )
        return n, text, "farm" if spam_words and n % 100 != 3 else "library"

    views = build_page_views(make_documents_df(spark, map(make_page, range(1500))))
    labels_df = make_labels_df(
        spark,
        [(n, int(n % 10 > 3)) for n in range(700) if n % 10 not in (2, 3)],
        "quality",
    )
    library_spam_filter = "doc_id % 100 = 3"
    baseline, co_trained = (
        co_train(views, labels_df, rounds=rounds, confidence=0.9) for rounds in (0, 3)
    )
    assert all(co_trained.pseudo_labels.values()) and not any(
        baseline.pseudo_labels.values()
    )
    before, after = (
        score_quality(views, model).filter(library_spam_filter).toArrow()
        for model in (baseline, co_trained)
    )
    assert (
        max(after["content_score"].to_pylist())
        < 0.5
        < min(before["content_score"].to_pylist())
    )


def test_quality_holdout_accuracy_and_edge_cases(spark, sample_data):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_data("0.1"), name)
        for name in ("documents", "labels")
    )
    views = build_page_views(docs_df)
    model = co_train(views, labels_df.filter("doc_id % 4 != 0"), max_labelled=1_000)
    assert (
        min(
            compute_holdout_accuracy(
                score_quality(views, model).select("doc_id", "keep"),
                labels_df,
                "quality",
            )
        )
        > 0.97
    )

    scored_rows = collect_rows(
        score_quality(
            build_page_views(make_documents_df(spark, make_edge_case_rows())), model
        )
    )
    assert_same_rows(
        [row[:1] for row in scored_rows], [row[:1] for row in make_edge_case_rows()]
    )
    assert all(0 <= score <= 1 for _, score, *_ in scored_rows)
    assert not any(
        keep
        for doc_id, _, keep, *_ in scored_rows
        if doc_id in (1_000_000, 1_000_001, 1_000_002)
    )
    assert len({row for row in scored_rows if row[0] == -1}) == 1


def test_quality_without_labels_or_documents(spark):
    null_labels_df = make_labels_df(spark, [(1, None), (None, 1)], "quality")
    for rows, expected in (([(1, "text")], [(1, 0.5, True, 0.5, 0.5)]), ([], [])):
        views = build_page_views(make_documents_df(spark, rows))
        assert_same_rows(
            score_quality(views, co_train(views, null_labels_df)), expected
        )


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_job_scores_every_document(spark, sample_data, job):
    data_dir = sample_data("0.001")
    assert_same_rows(
        job(spark, data_dir).select("doc_id"),
        jobs.read_table(spark, data_dir, "documents").select("doc_id"),
    )

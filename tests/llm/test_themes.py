"""Test clustering of toxic documents into themes (toxicity subcategories). The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gemtally.llm import jobs
from gemtally.llm.arrays import lengths_to_offsets
from gemtally.llm.linear import SparseRows
from gemtally.llm.themes import cluster_themes
from gemtally.llm.toxicity import score_toxicity, train_chain
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, prose, table

TOXIC_WORDS = [
    ("grobble", "snarkle", "wumpish"),
    ("zornak", "drekkel", "murrat"),
    ("quibbet", "flarnop", "yezzik"),
]


def extract_themes(rows, num_themes):
    columns = np.array([column for row in rows for column in row], np.int64)
    features = SparseRows(
        lengths_to_offsets([len(row) for row in rows]), columns, np.ones(len(columns))
    )
    return cluster_themes(features, 10, num_themes).tolist()


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_clusters_rows_by_shared_features_with_largest_theme_first():
    assert extract_themes([[7, 8], [0, 1], [], [1, 2], [8, 9], [0, 1, 2]], 2) == [
        1,
        0,
        -1,
        0,
        1,
        0,
    ]
    assert extract_themes([[1, 2, 3]] * 4, 3) == [0] * 4
    assert extract_themes([[], []], 3) == [-1, -1]


def test_chain_learns_themes_from_binary_labels(spark):
    rng = random.Random(1)
    true_themes = rng.choices([0, 1, 2, None], [4, 2, 1, 10], k=1_500)
    toxic_words_per_doc = [
        [] if theme is None else rng.sample(TOXIC_WORDS[theme], 2)
        for theme in true_themes
    ]
    docs_df = make_documents_df(
        spark,
        [
            (n, " ".join([prose(n), *words]))
            for n, words in enumerate(toxic_words_per_doc)
        ],
    )
    labels = [
        (n, None if n % 50 == 0 else int(theme is not None))
        for n, theme in enumerate(true_themes[:1_200])
    ]
    chain = train_chain(docs_df, make_labels_df(spark, labels), themes=3)
    scores = collect_rows(score_toxicity(docs_df.where("doc_id >= 1200"), chain))
    assert len(scores) == 300
    for doc_id, is_toxic, *probabilities, _ in scores:
        assert is_toxic == (true_themes[doc_id] is not None)
        assert [round(probability) for probability in probabilities] == [
            true_themes[doc_id] == theme for theme in range(3)
        ]


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, None)], [(1, 1), (2, 0)]])
def test_theme_without_examples_has_null_probability(spark, known):
    docs_df = make_documents_df(spark, [(1, "grobble"), (2, None)])
    scores_df = score_toxicity(
        docs_df, train_chain(docs_df, make_labels_df(spark, known), themes=2)
    )
    assert_same_rows(
        scores_df.select("theme_1_probability", "theme_2_probability"),
        [(None, None)] * 2,
    )


def test_held_out_sample_covers_all_themes_and_is_classified_accurately(
    spark, sample_data
):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_data("0.1"), name)
        for name in ("documents", "labels")
    )
    chain = train_chain(docs_df, labels_df.where("doc_id % 4 != 0"), themes=3)
    held_out_pdf = (
        score_toxicity(docs_df.where("doc_id % 4 = 0"), chain)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (held_out_pdf.filter(like="theme_").max() > 0.5).all()
    flag_rate_by_label = held_out_pdf.groupby("toxic").is_toxic.mean()
    assert flag_rate_by_label[0] < 0.01 and flag_rate_by_label[1] > 0.9

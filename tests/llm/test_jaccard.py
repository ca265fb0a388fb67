"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from gemtally.llm import jaccard, jobs, statements
from gemtally.llm.count_tree import iter_candidate_pairs
from gemtally.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    find_similar_components,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    prose,
)


def brute_force_clusters(rows, shingle_size, threshold_pct):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    degrees, components = [0] * len(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [
            other_id
            for (other_id, _), label in zip(rows, components)
            if label == components[index] and other_id is not None
        ]
        yield doc_id, len(shingle_sets[index]), min(member_ids, default=None), degrees[
            index
        ]


def make_near_duplicates(seed, num_texts, num_words):
    """Yield variants of one text with up to four words changed, so their similarities straddle the thresholds."""
    rng = random.Random(seed)
    original = prose(seed, num_words).split()
    for _ in range(num_texts):
        variant = list(original)
        for pos in rng.sample(range(num_words), rng.randrange(5)):
            variant[pos] = rng.choice(["edit", "change", ""])
        yield " ".join(variant)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("split", [0, 1, 70])
def test_count_tree_yields_exactly_the_pairs_satisfying_the_bound(split):
    rng = np.random.default_rng(1)
    points = (
        rng.poisson(rng.integers(1, 9, (6, 1)), (6, 16))[rng.integers(6, size=200)]
    ).astype(np.uint8)
    points += rng.random(points.shape) < 0.3
    batches = iter_candidate_pairs(points, split, Fraction(9, 10))
    candidate_pairs = [
        tuple(sorted(pair)) for left, right in batches for pair in zip(left, right)
    ]
    assert sorted(candidate_pairs) == [
        (a, b)
        for a, b in combinations(range(200), 2)
        if (not split or a < split <= b)
        and 10 * np.minimum(points[a], points[b]).sum()
        >= 9 * np.maximum(points[a], points[b]).sum()
    ]


@pytest.mark.parametrize(
    ("size", "percent", "key_list_bytes"), [(3, 90, 2**20), (5, 80, 0)]
)
def test_edges_and_components_match_brute_force(
    spark, many_tasks, monkeypatch, size, percent, key_list_bytes
):
    monkeypatch.setattr(jaccard, "MAX_KEY_LIST_BYTES", key_list_bytes)
    texts = [
        *make_near_duplicates("large", 150, 120),
        *(
            text
            for seed in range(12)
            for text in make_near_duplicates(seed, 4, 40 + 15 * seed)
        ),
    ]
    texts += [prose("hot")] * 100 + [
        f"{prose('passage', 80)} {prose(n, n)}" for n in range(30)
    ]
    texts += [make_numbered_words(3 * step, 3 * step + 100) for step in range(25)]
    texts += [
        make_numbered_words(1000, 1000 + num_shingles + size - 1)
        for num_shingles in (100, percent, percent - 1)
    ]
    random.Random(2).shuffle(texts)
    rows = [
        *enumerate(texts),
        (999, LONG_TEXT + " and a different end"),
        *make_edge_case_rows(),
    ]
    result_df = jaccard_join(
        make_documents_df(spark, rows), size, percent / 100, sets_per_slice=20
    )
    assert_same_rows(result_df, brute_force_clusters(rows, size, percent))


def test_components_stay_connected_in_large_blocks(spark):
    """Two dense clusters and a chain with no redundant edges share their blocks with loosely similar texts."""
    texts = [
        f"{make_numbered_words(start, start + 100)} end{n}"
        for start in (0, 9)
        for n in range(60)
    ]
    texts += [make_numbered_words(step, step + 100) for step in range(-40, 50, 4)] + [
        *make_near_duplicates("large", 150, 120)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()[:9]]
    result_df = find_similar_components(
        make_documents_df(spark, rows), 3, 0.9, sets_per_slice=10
    )
    assert_same_rows(result_df, [row[:3] for row in brute_force_clusters(rows, 3, 90)])


def test_salting_skewed_rare_shingles_preserves_all_edges(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_HOT_IN_SAMPLE", 2)
    monkeypatch.setattr(jaccard, "_SAMPLED_ONE_IN", 2)
    rows = list(
        enumerate(
            text
            for seed in range(12)
            for text in make_near_duplicates(seed, 2 + seed, 150)
        )
    )
    assert_same_rows(
        jaccard_join(make_documents_df(spark, rows), 3, 0.9),
        brute_force_clusters(rows, 3, 90),
    )


def test_shuffle_size_scales_linearly_with_near_duplicates(spark):
    scala_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write():
        scala_context.listenerBus().waitUntilEmpty()
        return (
            scala_context.statusStore()
            .executorSummary(scala_context.env().executorId())
            .totalShuffleWrite()
        )

    def measure_shuffle_bytes(num_docs):
        docs_df = make_documents_df(
            spark, [(n, f"{prose('same', 150)} end{n}") for n in range(num_docs)]
        )
        bytes_before = get_total_shuffle_write()
        assert set(
            collect_rows(
                find_similar_components(docs_df, sets_per_slice=50).select(
                    "component_id"
                )
            )
        ) == {(0,)}
        return get_total_shuffle_write() - bytes_before

    assert 0 < measure_shuffle_bytes(8_000) <= 5 * measure_shuffle_bytes(2_000)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    expected_rows = [
        (1, make_numbered_words(0, 100)),
        (4, prose(4)),
        (5, None),
        (6, None),
        (7, ""),
        (8, prose(8)),
        (None, prose("alone")),
    ]
    duplicate_rows = [
        (2, make_numbered_words(16, 116)),
        (3, make_numbered_words(8, 108)),
        (8, prose(8)),
        (None, prose(4)),
    ]
    docs_df = make_documents_df(spark, duplicate_rows + expected_rows)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df, make_documents_df(spark, expected_rows))


def test_empty_table(spark):
    assert collect_rows(jaccard_join(make_documents_df(spark, []))) == []


def test_job_matches_reference_sql(spark, sample_data):
    data_dir = sample_data("0.01")
    assert_same_rows(
        jobs.similar_documents(spark, data_dir),
        run_duckdb_query(statements.SIMILAR_DOCUMENTS_SQL, data_dir),
    )

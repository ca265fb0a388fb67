"""Test histogram-based top-k selection against a brute-force sort of all scores."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from gemtally.llm import jobs, statements
from gemtally.llm.top_k import to_fixed_point, top_k_search
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import run_duckdb_query, table


def make_vectors_df(spark, rows, scale=1):
    return to_fixed_point(
        table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64())), scale
    )


def brute_force_top_k(queries, vectors, k):
    for query_id, query in {(query_id, tuple(query)) for query_id, query in queries}:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_to_fixed_point_floors_components_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [0.0, math.inf], [-math.inf]]
    rows = [
        (0, [0.26, -0.01, -0.0]),
        (1, []),
        (2, [1e30]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    assert_same_rows(
        make_vectors_df(spark, rows, scale=4), [(0, [1, -1, 0]), (1, []), (2, [4e30])]
    )


@pytest.mark.parametrize(
    ("k", "options"),
    [(7, {"bins": 4}), (30, {"block_bytes": 8_000})],
    ids=["deep", "blocks"],
)
def test_handles_ties_skew_duplicate_rows_and_mixed_dimensions(spark, k, options):
    rng = random.Random(1)
    rows = [
        (n, [3, 3, 3] if n % 3 == 0 else rng.choices(range(-3, 4), k=rng.randrange(5)))
        for n in range(-50, 250)
    ]
    rows += [*rows[:40], (10, [-3, 0, 1]), (10, [2, -2])]
    vectors_df = make_vectors_df(spark, rows)
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **options
    )
    assert_same_rows(
        result_df, brute_force_top_k([row for row in rows if row[0] % 10 == 0], rows, k)
    )


def test_returns_all_rows_when_fewer_than_k_and_keeps_large_scores_exact(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3]), (3, [-(2**30), 0])]
    vectors_df = make_vectors_df(spark, rows)
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, 10, bins=2**16),
        brute_force_top_k(rows, rows, 10),
    )


def test_large_vectors_raise_only_when_a_top_k_score_overflows(spark):
    rows = [
        *enumerate(
            [
                [64, 64],
                [64 * 3 * 10**7, 1],
                [2**100, -(2**100)],
                [2**56, 1],
                [-(2**90)],
                [-1],
            ]
        )
    ]
    vectors_df = make_vectors_df(
        spark, [(vec_id, list(map(float, vector))) for vec_id, vector in rows]
    )
    query_df = vectors_df.filter("vec_id = 0")
    assert collect_rows(
        top_k_search(query_df, vectors_df, 4, bins=2**16).orderBy("rank")
    ) == list(brute_force_top_k(rows[:1], rows, 4))
    with pytest.raises(SparkRuntimeException, match="vectors 0 and 4 does not fit"):
        top_k_search(query_df, vectors_df, 5, bins=2**16).collect()


def test_spark_job_count_is_independent_of_block_count(spark):
    vectors_df = make_vectors_df(spark, [(n, [n % 5]) for n in range(60)])
    scheduler = spark._jsc.sc().dagScheduler()

    def count_spark_jobs(block_bytes):
        jobs_before = scheduler.numTotalJobs()
        top_k_search(vectors_df, vectors_df, 2, block_bytes=block_bytes).collect()
        return scheduler.numTotalJobs() - jobs_before

    assert count_spark_jobs(2_000) == count_spark_jobs(2**20)


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_vector_df = make_vectors_df(spark, [(0, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert [
        collect_rows(top_k_search(*inputs, 3))
        for inputs in (
            (single_vector_df, single_vector_df),
            (single_vector_df, empty_df),
            (empty_df, single_vector_df),
        )
    ] == [[], [], []]


def test_job_matches_reference_sql(spark, sample_data):
    data_dir = sample_data("0.01")
    assert_same_rows(
        jobs.nearest_vectors(spark, data_dir),
        run_duckdb_query(statements.NEAREST_VECTORS_SQL, data_dir),
    )

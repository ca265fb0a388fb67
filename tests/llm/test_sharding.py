"""Test that the shard lookup table is balanced and stable, and that rows are assigned according to it."""

from collections import Counter
from itertools import cycle

import pytest
import xxhash

from gemtally.llm import jobs
from gemtally.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_equal_weight_shards,
    write_shards,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def test_equal_weight_shards_are_balanced_and_order_independent():
    lookup_table = build_lookup_table(make_equal_weight_shards(10), 1009)
    assert set(Counter(lookup_table).values()) == {100, 101}
    assert (
        build_lookup_table(dict(reversed(make_equal_weight_shards(10).items())), 1009)
        == lookup_table
    )


def test_shard_assignment_matches_reference_maglev_hashing(spark):
    def preference_list(name):
        start, stride = (
            xxhash.xxh64_intdigest(name.encode(), seed=seed) for seed in (0, 1)
        )
        return [(start + step * (stride % 100 + 1)) % 101 for step in range(101)]

    shard_by_slot = {}
    for name, _ in zip(cycle(make_equal_weight_shards(7)), range(101)):
        shard_by_slot[
            next(slot for slot in preference_list(name) if slot not in shard_by_slot)
        ] = name

    def expected_shard(doc_id):
        return shard_by_slot[
            int.from_bytes(
                xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), seed=42), signed=True
            )
            % 101
        ]

    sharded_df = assign_shards(
        make_documents_df(spark, [(n,) for n in range(500)]),
        build_lookup_table(make_equal_weight_shards(7), 101),
    )
    assert_same_rows(
        sharded_df.select("doc_id", "shard"),
        [(n, expected_shard(n)) for n in range(500)],
    )


def test_slot_counts_are_proportional_to_weights():
    assert Counter(build_lookup_table({"small": 1, "middle": 2, "large": 4}, 7)) == {
        "small": 1,
        "middle": 2,
        "large": 4,
    }


def test_adding_a_shard_reassigns_few_slots():
    before, after = (
        build_lookup_table(make_equal_weight_shards(count)) for count in (50, 51)
    )
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * len(before) / 51


@pytest.mark.parametrize(
    ("shards", "slots"),
    [({}, 7), ({"a": 0}, 7), ({"a": 1}, 49), (make_equal_weight_shards(8), 7)],
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_rows_are_sharded_by_key_only_and_round_trip_through_parquet(spark, tmp_path):
    lookup_table = build_lookup_table(make_equal_weight_shards(4), 101)
    docs_df = make_documents_df(
        spark,
        [
            *((n, "one hot text", "one hot source") for n in range(1000)),
            *make_edge_case_rows(),
        ],
    )
    sharded_df = assign_shards(
        docs_df.selectExpr("*", "-1 AS slot", "'stale' AS Shard"), lookup_table
    )
    assert sharded_df.columns == [*docs_df.columns, "slot", "shard"]
    assignments = collect_rows(sharded_df.select("doc_id", "slot", "shard"))
    assert all(lookup_table[slot] == shard for _, slot, shard in assignments)
    assert len(set(assignments)) == len({doc_id for doc_id, _, _ in assignments})
    assert min(Counter(shard for *_, shard in assignments).values()) > 200

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).drop("slot", "shard"), docs_df
    )


def test_empty_table(spark):
    assert (
        collect_rows(
            assign_shards(
                make_documents_df(spark, []), build_lookup_table({"only": 1}, 2)
            )
        )
        == []
    )


def test_job_shards_every_document_without_a_shuffle(spark, sample_data):
    sharded_df = jobs.sharded_documents(spark, sample_data("0.01"))
    assert (
        sharded_df.count()
        == jobs.read_table(spark, sample_data("0.01"), "documents").count()
    )
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )

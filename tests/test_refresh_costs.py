"""Tests that a refresh distributes its batch across tasks and avoids redundant parsing and sorting."""

import re
from pathlib import Path
from random import Random

import pytest

from gemtally.functions.compact import compacted, decode_columns
from gemtally.functions.sql import create_local_df
from gemtally.model import (
    CHESTS,
    DEFAULT_CUT_OFF,
    EVENT_KINDS,
    LINEAGE_COLUMNS,
    EventSelection,
)
from gemtally.operators.deliveries import (
    split_by_send_time,
    parse_deliveries,
    with_lineage,
)
from gemtally.operators.offsets import compute_offset_ranges, get_raw_positions
from gemtally.plans import catalog, jobs, revision
from gemtally.plans.incremental import apply_increment
from gemtally.plans.rebuild import rebuild
from gemtally.sources.inputs import Inputs
from gemtally.sources.scratch import set_aside
from gemtally.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, assert_tables_match_sql, collect_rows
from tests.games import make_event
from tests.test_offsets import POSITION_SCHEMA, runs_of
from tests.test_plans import get_executed_plan


def test_single_file_batch_is_split_across_tasks_and_not_reparsed(
    spark, folder, set_option, monkeypatch
):
    batch_stats = []

    def record_batch_stats(warehouse, plan, batch_df, refresh_number):
        task_counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        batch_stats.append(
            (
                dict(task_counts_df.collect()),
                get_executed_plan(get_raw_positions(batch_df)),
            )
        )

    rng = Random(1)
    folder.deliver(
        *(
            make_event(CHESTS, rng.randbytes(64).hex(), "p", None, sent="2025-03-15")
            for _ in range(20_000)
        )
    )
    set_option("spark.sql.files.maxPartitionBytes", "512k")
    monkeypatch.setattr(jobs, "_complete", lambda *_: None)
    monkeypatch.setattr(jobs, "apply_increment", record_batch_stats)
    jobs.refresh_change_feed(spark, folder.path, cut_offs=[DEFAULT_CUT_OFF])
    ((rows_per_task, plan),) = batch_stats
    assert sum(rows_per_task.values()) == 20_000 and len(rows_per_task) > 1
    assert "from_json" not in plan


def test_scratch_table_is_deleted_on_failure(spark):
    with pytest.raises(OSError, match="made-up crash"), set_aside(spark.range(3)) as df:
        table_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.exists() and df.count() == 3
        raise OSError("made-up crash")
    assert not table_dir.exists() and table_dir.parent.exists()


def test_typed_lineage_is_parsed_once_and_produces_same_deliveries(spark, odd_data):
    raw_df = Inputs(spark, odd_data).raw()
    selection = EventSelection(EVENT_KINDS, ("event_id", *LINEAGE_COLUMNS))
    for typed_df, untyped_df in zip(
        *(
            split_by_send_time(df, DEFAULT_CUT_OFF)
            for df in (with_lineage(raw_df), raw_df)
        )
    ):
        assert_same_rows(
            parse_deliveries(typed_df, selection),
            parse_deliveries(untyped_df, selection),
        )
        plan = get_executed_plan(get_raw_positions(typed_df))
        assert plan.count("from_json") == len(EVENT_KINDS) and not re.search(
            "Generate .*from_json", plan
        )


def test_array_encoding_round_trips_and_uses_json_only_as_fallback(spark):
    simple_arrays = [
        [("", 0)],
        [("", 1), ("", 2)],
        [("[", -(2**31)), ('"\\\0é😀|', 7), (" null ", 2**31 - 1), ("", 3)],
    ]
    fallback_arrays = [
        [("a\x1fb", 1)],
        [("a", 1), (None, 2)],
        [("a", None), ("b", 2)],
        [("a", 1), None],
        [],
    ]
    schema = "items ARRAY<STRUCT<name: STRING, n: INT>>"
    arrays_df = create_local_df(
        spark, [(items,) for items in simple_arrays + fallback_arrays], schema
    )
    assert collect_rows(decode_columns(compacted(arrays_df), schema)) == collect_rows(
        arrays_df
    )
    is_json = [
        encoded.startswith(b"[") for (encoded,) in collect_rows(compacted(arrays_df))
    ]
    assert is_json == [False] * len(simple_arrays) + [True] * len(fallback_arrays)


def test_offsets_are_aggregated_into_bitmaps_before_shuffle(spark):
    positions = [
        ("a", 0, offset)
        for offset in (-(2**63), *range(-70, 130), 63, 191, 192, 2**63 - 2, 2**63 - 1)
    ]
    ranges_df = compute_offset_ranges(
        create_local_df(
            spark, [*positions, ("a", 0, None), ("b", 0, None)], POSITION_SCHEMA
        )
    )
    assert "collect_" not in get_executed_plan(ranges_df).rpartition("Exchange")[2]
    assert_same_rows(ranges_df, runs_of(positions))


def test_card_drops_in_large_periods_are_written_without_partition_sort(
    spark, odd_data, output_dir, monkeypatch
):
    written_tables = []
    original_write = Warehouse.write
    monkeypatch.setattr(
        Warehouse,
        "write",
        lambda self, table, df: written_tables.append(table)
        or original_write(self, table, df),
    )
    monkeypatch.setattr(revision, "LARGE_PERIOD_BYTES", 1)
    warehouse = Warehouse(spark, output_dir)
    plan = catalog.build_silver_plan([catalog.CARD_DROPS])
    earlier_df, later_df = split_by_send_time(
        Inputs(spark, odd_data).raw([CHESTS]), DEFAULT_CUT_OFF
    )
    rebuild(warehouse, plan, earlier_df)
    assert catalog.CARD_DROPS not in written_tables
    in_correct_partition = f"contains(input_file_name(), '/period=' || {warehouse.part_of(catalog.CARD_DROPS)} || '/')"
    assert set(
        collect_rows(
            warehouse.read(catalog.CARD_DROPS).selectExpr(in_correct_partition)
        )
    ) == {(True,)}

    apply_increment(warehouse, plan, later_df)
    assert_tables_match_sql(spark, output_dir, [catalog.CARD_DROPS.name], odd_data)

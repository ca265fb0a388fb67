"""Tests that refreshes converge to the result of a full rebuild, even after failures or concurrent writes."""

import json
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from gemtally.analytics.jobs import player_card_ledger
from gemtally.audits.jobs import (
    audit_stored_tables,
    pending_offsets,
    table_freshness,
    unused_folders,
)
from gemtally.model import (
    CHESTS,
    DEFAULT_CUT_OFF,
    EVENT_KINDS,
    PURCHASES,
    TRADES,
    UPGRADES,
)
from gemtally.operators import joins
from gemtally.operators.deliveries import split_by_send_time
from gemtally.plans import catalog, incremental, jobs, revision
from gemtally.plans.coverage import reading
from gemtally.plans.incremental import apply_increment, merge_deliveries, restate
from gemtally.plans.rebuild import rebuild
from gemtally.plans.tables import Tables
from gemtally.reports.feed import LIVE_FEED
from gemtally.sources import files, lookups
from gemtally.sources.inputs import Inputs
from gemtally.sources.warehouse import RETENTION_SETTING, PERIOD_SETTING, Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    assert_tables_match_sql,
    run_reference_sql,
    collect_rows,
    list_table_files,
)
from tests.games import DAY, MINUTE, DataFolder, at, make_event, generate_deliveries

PURCHASE_TABLE = catalog.SILVER_EVENTS[PURCHASES]
SPENDING_PLAN = catalog.build_silver_plan([catalog.SPENDING])
SPENDING_TABLES = ["silver_gem_purchases", "gold_spending_distribution"]


def apply_all_deliveries(spark, folder, output_dir, plan=catalog.FULL_PLAN):
    """Apply all deliveries as one increment. Reapplying earlier deliveries must be a no-op."""
    apply_increment(
        Warehouse(spark, output_dir),
        plan,
        Inputs.feeding(spark, folder.path, output_dir).raw(),
    )


@pytest.mark.parametrize(
    "table", [*catalog.FULL_PLAN.tables, LIVE_FEED], ids=lambda table: table.name
)
def test_tables_match_declared_schema(spark, empty_data, table):
    actual_schema = Tables(spark, empty_data).read(table).schema
    assert (
        actual_schema.simpleString() == StructType.fromDDL(table.schema).simpleString()
    )


def test_corrections_retract_old_values_and_touch_only_affected_partitions(
    spark, folder, output_dir
):
    kinds = (PURCHASES, UPGRADES, CHESTS, TRADES)
    folder.deliver(
        *(make_event(kind, "stays", "bystander", "2025-01-07") for kind in kinds)
    )
    folder.deliver(
        *(
            make_event(kind, "moves", "wrong", "2025-01-14", usd_price=900.0)
            for kind in kinds
        )
    )
    apply_all_deliveries(spark, folder, output_dir)
    unaffected_files = {
        path for path in list_table_files(output_dir) if "period=2025-01-06" in path
    }

    folder.deliver(
        *(
            make_event(kind, "moves", "right", "2025-01-21", sent="2025-02-01")
            for kind in kinds
        )
    )
    apply_all_deliveries(spark, folder, output_dir)
    assert_tables_match_sql(spark, output_dir, catalog.PUBLISHED_TABLES, folder.path)
    files_after = list_table_files(output_dir)
    assert unaffected_files and unaffected_files <= files_after

    apply_all_deliveries(spark, folder, output_dir)
    assert list_table_files(output_dir) == files_after


def test_increments_too_large_to_broadcast_produce_same_tables(
    spark, folder, output_dir, monkeypatch, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "MAX_LOOKUPS", 0)
    monkeypatch.setattr(
        lookups, "fits_broadcast", lambda keys: joins.fits_broadcast(keys, max_bytes=0)
    )
    deliveries = generate_deliveries(seed=3, per_kind=100)
    for batch in (deliveries[:300], deliveries[300:]):
        folder.deliver(*batch)
        apply_all_deliveries(spark, folder, output_dir)
    assert_tables_match_sql(spark, output_dir, catalog.PUBLISHED_TABLES, folder.path)


@contextmanager
def crashing(step, when):
    """Inject a failure into the Warehouse method `step` and assert that the block raises it.

    The method fails only on calls whose first argument satisfies the predicate `when`.
    """
    original_method = getattr(Warehouse, step)

    def failing_method(self, first_arg, *args):
        if when(first_arg):
            raise OSError("made-up crash")
        return original_method(self, first_arg, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(Warehouse, step, failing_method)
        yield


@pytest.mark.parametrize(
    ("step", "when"),
    [
        ("write", lambda table: table is catalog.SEGMENT_SALES),
        ("publish", lambda progress: progress.pending),
        ("publish", lambda progress: not progress.pending),
    ],
    ids=[
        "while restating",
        "before events are published",
        "before the restatement is published",
    ],
)
def test_interrupted_increment_can_be_retried(spark, folder, output_dir, step, when):
    folder.deliver(
        make_event(PURCHASES, "a", "p", "2025-01-07", usd_price=40.0),
        make_event(PURCHASES, "b", "q", "2025-01-14"),
    )
    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    before_df = run_reference_sql("gold_spending_distribution", folder.path)
    folder.deliver(make_event(PURCHASES, "b", "p", "2025-01-21", usd_price=20.0))
    with crashing(step, when):
        apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    assert_same_rows(Tables(spark, output_dir).read(catalog.SPENDING), before_df)
    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    assert_tables_match_sql(spark, output_dir, SPENDING_TABLES, folder.path)


def test_readers_have_snapshot_isolation(spark, folder, output_dir):
    snapshots = []
    for day, refresh in (
        ("07", apply_increment),
        ("14", apply_increment),
        ("21", rebuild),
    ):
        folder.deliver(
            make_event(PURCHASES, "moves", "p", f"2025-01-{day}"),
            make_event(PURCHASES, day, "q", "2025-01-07"),
        )
        refresh(
            Warehouse(spark, output_dir),
            SPENDING_PLAN,
            Inputs(spark, folder.path).raw(),
        )
        snapshots += [
            (
                Tables(spark, output_dir).table(name),
                run_reference_sql(name, folder.path),
            )
            for name in SPENDING_TABLES
        ]
    for snapshot_df, expected in snapshots:
        assert_same_rows(snapshot_df, expected)


def test_job_deletes_only_its_own_superseded_versions_after_retention_period(
    spark, folder, output_dir
):
    folder.deliver(make_event(PURCHASES, "a", "p", "2025-01-07"))
    plan = catalog.build_silver_plan([PURCHASE_TABLE])
    raw_df = Inputs(spark, folder.path).raw()
    rebuild(Warehouse(spark, output_dir), plan, raw_df)
    warehouse = Warehouse(spark, output_dir)
    rebuild(warehouse, plan, raw_df)
    previous_run_folders = warehouse.unused_folders(PURCHASE_TABLE)
    rebuild(warehouse, plan, raw_df)
    assert (
        len(previous_run_folders) == 1
        and len(warehouse.unused_folders(PURCHASE_TABLE)) == 2
    )
    spark.conf.set(RETENTION_SETTING, "0")
    try:
        rebuild(warehouse, plan, raw_df)
    finally:
        spark.conf.unset(RETENTION_SETTING)
    assert warehouse.unused_folders(PURCHASE_TABLE) == previous_run_folders

    file_sizes = [
        path.stat().st_size for path in Path(*previous_run_folders).rglob("*.parquet")
    ]
    report_df = unused_folders(spark, output_dir).filter(
        f"table_name = '{PURCHASE_TABLE.name}'"
    )
    assert collect_rows(report_df) == [
        (PURCHASE_TABLE.name, *previous_run_folders, len(file_sizes), sum(file_sizes))
    ]
    assert collect_rows(unused_folders(spark, folder.path)) == []


def test_incremental_write_volume_is_independent_of_history_size(spark, tmp_path):
    def count_rows_written(num_players):
        folder = DataFolder(tmp_path / f"data{num_players}")
        root = str(tmp_path / f"tables{num_players}")
        start = at("2025-01-06")
        folder.deliver(
            *(
                make_event(kind, f"e{n}", f"p{n}", start + n % 28 * DAY)
                for kind in EVENT_KINDS
                for n in range(num_players)
            )
        )
        jobs.refresh_all_tables(spark, folder.path, root)
        files_before = list_table_files(root)
        rows_written = Counter()
        late_events = [
            ("late", "p1", "2025-01-14"),
            ("e2", "p3", "2025-01-28"),
            ("new", "newcomer", "2025-02-03"),
        ]
        folder.deliver(
            *(
                make_event(kind, *event_args)
                for kind in EVENT_KINDS
                for event_args in late_events
            )
        )
        apply_all_deliveries(spark, folder, root)
        for path in list_table_files(root) - files_before:
            rows_written[Path(path).relative_to(root).parts[1]] += pq.read_metadata(
                path
            ).num_rows
        return rows_written

    rows_written = count_rows_written(56)
    assert (
        rows_written["silver_gem_purchases"] == 4
        and rows_written["silver_chest_cards_flattened"] == 7
    )
    assert count_rows_written(560) == rows_written


def test_patches_are_compacted_into_affected_partitions(
    spark, folder, output_dir, monkeypatch
):
    monkeypatch.setattr(revision, "MAX_PATCHES", 3)
    plan = catalog.build_silver_plan([catalog.CARD_DROPS, catalog.PROFILES])
    folder.deliver(make_event(CHESTS, "stays", "bystander", "2025-01-07"))
    for day in ("14", "21", "28", "29"):
        folder.deliver(
            make_event(CHESTS, None, f"p{day}", f"2025-01-{day}"),
            make_event(CHESTS, day, "q", "2025-01-21"),
        )
        unaffected_files = {
            path for path in list_table_files(output_dir) if "period=2025-01-06" in path
        }
        apply_all_deliveries(spark, folder, output_dir, plan)
    warehouse = Warehouse(spark, output_dir)
    assert not any(version.patches for version in warehouse.progress.versions.values())
    assert set(warehouse.progress.versions["silver_chest_openings"].parts) == {
        "2025-01-06",
        "2025-01-20",
        "2025-01-27",
    }
    assert unaffected_files == {
        path for path in list_table_files(output_dir) if "period=2025-01-06" in path
    }
    assert_tables_match_sql(
        spark,
        output_dir,
        catalog.PUBLISHED_TABLES.keys() & warehouse.progress.versions,
        folder.path,
    )


def test_card_drops_built_during_chest_merge_lose_no_rows(
    spark, folder, output_dir, monkeypatch
):
    warehouse = Warehouse(spark, output_dir)
    plan = catalog.build_silver_plan([catalog.CARD_DROPS])

    def read_coverage_then_restate(*args):
        coverage = reading(*args)
        restate(warehouse, plan)
        return coverage

    monkeypatch.setattr(incremental, "reading", read_coverage_then_restate)
    for event_id in "ab":
        folder.deliver(make_event(CHESTS, event_id, "p", "2025-01-07"))
        merge_deliveries(warehouse, plan, Inputs(spark, folder.path).raw())
    restate(warehouse, plan)
    assert_tables_match_sql(spark, output_dir, [catalog.CARD_DROPS.name], folder.path)


def test_warehouse_keeps_its_initial_partition_granularity(spark, folder, output_dir):
    folder.deliver(
        make_event(PURCHASES, "a", "p", "2025-01-07"),
        make_event(PURCHASES, "b", "q", "2025-01-08"),
    )
    spark.conf.set(PERIOD_SETTING, "day")
    try:
        apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    finally:
        spark.conf.unset(PERIOD_SETTING)
    unaffected_files = {
        path for path in list_table_files(output_dir) if "period=2025-01-07" in path
    }

    folder.deliver(make_event(PURCHASES, "b", "p", "2025-01-09"))
    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    assert_tables_match_sql(spark, output_dir, SPENDING_TABLES, folder.path)
    assert unaffected_files and unaffected_files <= list_table_files(output_dir)


def test_rebuild_fully_replaces_previous_version(
    spark, odd_data, folder, output_dir, set_option
):
    set_option("spark.sql.sources.partitionOverwriteMode", "dynamic")
    jobs.refresh_all_tables(spark, odd_data, output_dir)
    folder.deliver(make_event(PURCHASES, "only", "p", "2026-01-01"))
    jobs.refresh_all_tables(spark, folder.path, output_dir)
    assert_tables_match_sql(spark, output_dir, catalog.PUBLISHED_TABLES, folder.path)


def test_partial_refresh_rebuilds_only_selected_tables_and_dependencies(
    spark, odd_data, output_dir
):
    report_df = jobs.refresh_all_tables(
        spark, odd_data, output_dir, only=["gold_card_economy"]
    )
    upstream_tables = [
        "silver_card_upgrades",
        "silver_chest_openings",
        "silver_player_trades",
        "silver_chest_cards_flattened",
    ]
    assert [row[0] for row in collect_rows(report_df)] == [
        *upstream_tables,
        "gold_card_economy",
    ]
    with pytest.raises(ValueError, match="no table 'gold_bars'"):
        jobs.refresh_all_tables(spark, odd_data, output_dir, only=["gold_bars"])


def test_tables_are_consistent_after_partial_refresh(spark, folder, output_dir):
    folder.deliver(
        make_event(CHESTS, "a", "p", "2025-01-07"),
        make_event(PURCHASES, "a", "p", "2025-01-07", usd_price=2.0),
    )
    jobs.refresh_all_tables(spark, folder.path, output_dir)
    folder.deliver(
        make_event(CHESTS, "b", "p", "2025-01-07"),
        make_event(PURCHASES, "b", "p", "2025-01-08", usd_price=600.0),
    )
    jobs.refresh_all_tables(
        spark,
        folder.path,
        output_dir,
        only=["gold_card_economy", "gold_spending_distribution"],
    )
    assert Warehouse(spark, output_dir).has(catalog.CARD_DROPS, catalog.PROFILES)
    for name in catalog.PUBLISHED_TABLES:
        assert_matches_sql(Tables(spark, output_dir).table(name), name, folder.path)
    assert_matches_sql(
        player_card_ledger(spark, output_dir), "player_card_ledger", folder.path
    )


def test_increment_rebuilds_tables_left_stale_by_partial_rebuild(
    spark, folder, output_dir
):
    folder.deliver(make_event(PURCHASES, "a", "p", "2025-01-07"))
    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    folder.deliver(make_event(PURCHASES, "b", "p", "2025-01-14", usd_price=600.0))
    jobs.silver_gem_purchases(spark, folder.path, output_dir)
    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    assert_tables_match_sql(spark, output_dir, SPENDING_TABLES, folder.path)


def test_stored_table_audit_detects_unapplied_deliveries(spark, folder, output_dir):
    folder.deliver(make_event(PURCHASES, "a", "p", "2025-01-07"))
    assert collect_rows(audit_stored_tables(spark, folder.path)) == []
    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)

    folder.deliver(make_event(PURCHASES, "b", "p", "2025-01-14"))
    expected_diffs = [
        ("silver_gem_purchases", 1, 0),
        ("gold_spending_distribution", 2, 1),
    ]
    assert_same_rows(audit_stored_tables(spark, output_dir), expected_diffs)
    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    assert_same_rows(
        audit_stored_tables(spark, output_dir),
        [(name, 0, 0) for name in SPENDING_TABLES],
    )


def test_failed_rebuild_leaves_previous_version_readable_and_updatable(
    spark, folder, output_dir
):
    folder.deliver(make_event(PURCHASES, "a", "p", "2025-01-07"))
    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    before_df = run_reference_sql("silver_gem_purchases", folder.path)
    folder.deliver(make_event(PURCHASES, "b", "p", "2025-01-07"))
    with crashing("write", lambda table: table is catalog.SPENDING):
        rebuild(
            Warehouse(spark, output_dir),
            SPENDING_PLAN,
            Inputs(spark, folder.path).raw(),
        )
    assert_same_rows(Tables(spark, output_dir).read(PURCHASE_TABLE), before_df)

    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    assert_tables_match_sql(spark, output_dir, SPENDING_TABLES, folder.path)


def test_freshness_status_is_derived_from_recorded_progress(spark, folder, output_dir):
    folder.deliver(
        make_event(PURCHASES, "a", "p", "2025-01-07", sent="2025-01-07 11:00")
    )
    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    folder.deliver(
        make_event(PURCHASES, "a", "p", "2025-01-07", sent="2025-01-07 10:00")
    )
    merge_deliveries(
        Warehouse(spark, output_dir), SPENDING_PLAN, Inputs(spark, folder.path).raw()
    )
    folder.deliver(
        make_event(PURCHASES, "b", "p", "2025-01-07", sent="2025-01-07 11:55")
    )
    files_before = list_table_files(output_dir)

    report_df = table_freshness(spark, output_dir, as_of=datetime(2025, 1, 7, 12))
    expected = dict.fromkeys(catalog.PUBLISHED_TABLES, "never_refreshed") | dict(
        zip(SPENDING_TABLES, ["fresh", "stale"])
    )
    assert dict(collect_rows(report_df.select("table_name", "status"))) == expected
    lag_df = report_df.filter("last_refreshed_at IS NOT NULL").select(
        "pending_messages", "lag_ms"
    )
    assert_same_rows(lag_df, [(1, 5 * MINUTE), (2, 120 * MINUTE)])
    assert list_table_files(output_dir) == files_before


def test_gaps_below_max_offset_remain_pending_after_partial_refresh(
    spark, odd_data, output_dir
):
    earlier_df, _ = split_by_send_time(
        Inputs.feeding(spark, odd_data, output_dir).raw(), DEFAULT_CUT_OFF
    )
    rebuild(Warehouse(spark, output_dir), catalog.FULL_PLAN, earlier_df)
    offset_gaps = collect_rows(run_reference_sql("offsets_after_cut_off", odd_data))
    assert_same_rows(pending_offsets(spark, output_dir), offset_gaps)

    jobs.refresh_all_tables(spark, odd_data, output_dir, only=["silver_gem_purchases"])
    expected = dict.fromkeys(catalog.PUBLISHED_TABLES, 0)
    for name, topic, _, first_offset, last_offset in offset_gaps:
        expected[name] += (
            0 if topic == PURCHASES.topic else last_offset - first_offset + 1
        )
    report_df = table_freshness(spark, output_dir).filter("status != 'never_refreshed'")
    assert (
        dict(collect_rows(report_df.select("table_name", "pending_messages")))
        == expected
    )
    assert_tables_match_sql(spark, output_dir, SPENDING_TABLES, odd_data)


def test_jobs_with_different_event_tables_cannot_share_output_dir(
    spark, folder, output_dir
):
    jobs.silver_gem_purchases(spark, folder.path, output_dir)
    with pytest.raises(ValueError, match="its own folder"):
        apply_all_deliveries(
            spark, folder, output_dir, catalog.build_minimal_plan(catalog.SPENDING)
        )


def test_partial_progress_write_preserves_previous_commit(
    spark, output_dir, monkeypatch
):
    def write_truncated(_, path, content):
        Path(path).write_text(json.dumps(content)[:40])
        raise OSError("made-up crash")

    warehouse = Warehouse(spark, output_dir)
    for name in ("first", "second"):
        warehouse.publish(
            replace(warehouse.progress, in_step=[*warehouse.progress.in_step, name])
        )
    new_progress = replace(warehouse.progress, in_step=["first", "second", "third"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(files, "write_note", write_truncated)
        warehouse.publish(new_progress)
    assert Warehouse(spark, output_dir).progress.in_step == ["first", "second"]

    warehouse.publish(new_progress)
    assert Warehouse(spark, output_dir).progress == new_progress


def test_double_buffered_state_falls_back_to_previous_save_after_partial_write(
    spark, tmp_path
):
    state = files.DoubleBufferedState(spark, f"{tmp_path}/position")
    for name in ("first", "second", "third"):
        state.save({"name": name})
    (latest_file,) = [
        path for path in tmp_path.glob("position*") if "third" in path.read_text()
    ]
    latest_file.write_text(latest_file.read_text()[:10])
    assert files.DoubleBufferedState(spark, f"{tmp_path}/position").content == {
        "name": "second"
    }


def test_concurrent_refresh_raises_commit_conflict_without_data_loss(
    spark, folder, output_dir
):
    folder.deliver(make_event(PURCHASES, "a", "p", "2025-01-07"))
    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    folder.deliver(
        make_event(PURCHASES, "b", "p", "2025-01-08"),
        make_event(PURCHASES, "c", "q", "2025-01-09"),
    )
    first_writer = Warehouse(spark, output_dir)
    stale_writer = Warehouse(spark, output_dir)
    raw_df = Inputs(spark, folder.path).raw()
    merge_deliveries(
        first_writer,
        SPENDING_PLAN,
        raw_df.filter("get_json_object(record_content, '$.event_id') = 'b'"),
    )
    with pytest.raises(files.CommitConflictError):
        merge_deliveries(
            stale_writer,
            SPENDING_PLAN,
            raw_df.filter("get_json_object(record_content, '$.event_id') = 'c'"),
        )
    with pytest.raises(files.CommitConflictError):
        restate(stale_writer, SPENDING_PLAN)

    apply_all_deliveries(spark, folder, output_dir, SPENDING_PLAN)
    assert_same_rows(
        jobs.event_changes(spark, output_dir).select("refresh_number", "event_id"),
        [(1, "b"), (2, "c")],
    )
    assert_tables_match_sql(spark, output_dir, SPENDING_TABLES, folder.path)

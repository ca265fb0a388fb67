"""Tests that refreshes record inserts and retractions, propagate them downstream, and read in proportion to the batch."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gemtally.functions.sql import create_local_df
from gemtally.model import EVENT_KINDS, PURCHASES
from gemtally.plans import catalog, jobs, revision
from gemtally.plans.incremental import apply_increment, merge_deliveries
from gemtally.plans.rebuild import rebuild
from gemtally.plans.revision import Revision
from gemtally.sources import locators, lookups
from gemtally.sources.inputs import Inputs
from gemtally.sources.lookups import look_up
from gemtally.sources.warehouse import StoredTable, Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    assert_tables_match_sql,
    collect_rows,
)
from tests.games import DAY, DataFolder, at, make_event
from tests.scans import counting_rows_read

PURCHASE_TABLE = catalog.SILVER_EVENTS[PURCHASES]
PURCHASE_PLAN = catalog.build_silver_plan([PURCHASE_TABLE])
BALANCES = StoredTable(
    name="state_balances",
    schema="owner STRING, amount BIGINT",
    partitioned=True,
    keys=("owner",),
    located_by=locators.by_key("owner"),
)


def merge_all_deliveries(spark, folder, output_dir):
    merge_deliveries(
        Warehouse(spark, output_dir), PURCHASE_PLAN, Inputs(spark, folder.path).raw()
    )


def select_signed_changes(changes_df):
    return changes_df.select("refresh_number", "event_id", "change_sign", "usd_price")


def test_feed_returns_full_rows_by_refresh_number_and_tables_match_rebuild(
    spark, odd_data, output_dir
):
    jobs.refresh_change_feed(spark, odd_data, output_dir)
    assert_tables_match_sql(spark, output_dir, catalog.PUBLISHED_TABLES, odd_data)
    assert_matches_sql(
        jobs.revenue_restatements(spark, output_dir), "revenue_movements", odd_data
    )
    all_changes_df = jobs.event_changes(spark, output_dir)
    assert_matches_sql(all_changes_df, "purchase_changes", odd_data)
    assert_same_rows(
        jobs.event_changes(spark, output_dir, first=1, last=1),
        all_changes_df.filter("refresh_number = 1"),
    )
    with pytest.raises(ValueError, match="only 2 refreshes"):
        jobs.event_changes(spark, output_dir, last=3)


def test_failed_and_repeated_refreshes_record_changes_exactly_once(
    spark, folder, output_dir, monkeypatch
):
    def crash(*_):
        raise OSError("made-up crash")

    folder.deliver(
        *(
            make_event(PURCHASES, event_id, "p", "2025-01-07", sent="2025-01-08")
            for event_id in ("a", "b", None)
        )
    )
    merge_all_deliveries(spark, folder, output_dir)
    folder.deliver(
        *(
            make_event(PURCHASES, event_id, "q", None, sent="2025-01-09", usd_price=5.0)
            for event_id in ("a", "c", None)
        )
    )
    folder.deliver(make_event(PURCHASES, "b", "loses", "2025-01-07", sent="2025-01-07"))
    with monkeypatch.context() as patcher, pytest.raises(
        OSError, match="made-up crash"
    ):
        patcher.setattr(Warehouse, "publish", crash)
        merge_all_deliveries(spark, folder, output_dir)
    assert collect_rows(jobs.event_changes(spark, output_dir)) == []

    for _ in range(2):
        merge_all_deliveries(spark, folder, output_dir)
    expected = [
        (1, "a", -1, 0.99),
        (1, None, -1, 0.99),
        (1, "a", 1, 5.0),
        (1, None, 1, 5.0),
        (1, "c", 1, 5.0),
    ]
    assert_same_rows(
        select_signed_changes(jobs.event_changes(spark, output_dir)), expected
    )

    jobs.silver_gem_purchases(spark, folder.path, output_dir)
    assert_same_rows(
        select_signed_changes(jobs.event_changes(spark, output_dir, last=1)), expected
    )
    with pytest.raises(ValueError, match="Refresh 2 rebuilt"):
        jobs.event_changes(spark, output_dir)


def test_increment_applies_multiple_merges_and_recomputes_retracted_min_max(
    spark, folder, output_dir
):
    plan = catalog.build_silver_plan([catalog.LTV, catalog.DAILY_REVENUE])
    event_times = {
        event_id: f"2025-01-07 {hour:02}:00"
        for event_id, hour in dict(first=1, tie=1, noon=12, last=23).items()
    }
    folder.deliver(
        *(
            make_event(PURCHASES, event_id, "p", time)
            for event_id, time in (event_times | {"u": None, "v": None}).items()
        )
    )
    apply_increment(
        Warehouse(spark, output_dir), plan, Inputs(spark, folder.path).raw()
    )

    folder.deliver(
        *(
            make_event(PURCHASES, event_id, "passing", "2025-01-09")
            for event_id in ("first", "last", "u")
        )
    )
    merge_all_deliveries(spark, folder, output_dir)
    folder.deliver(
        *(
            make_event(PURCHASES, event_id, None, 0, usd_price=60.0)
            for event_id in ("first", "last", "u")
        )
    )
    apply_increment(
        Warehouse(spark, output_dir), plan, Inputs(spark, folder.path).raw()
    )
    table_names = [
        "silver_player_profiles",
        "gold_ltv_by_segment",
        "gold_daily_revenue",
    ]
    assert_tables_match_sql(spark, output_dir, table_names, folder.path)


def test_incremental_rows_read_do_not_grow_with_history(spark, tmp_path):
    def measure_rows_read(num_players):
        history, batch = (
            DataFolder(tmp_path / f"{name}{num_players}")
            for name in ("history", "batch")
        )
        start_ms = at("2025-01-06")
        warehouse = Warehouse(spark, str(tmp_path / f"tables{num_players}"))
        for kind in EVENT_KINDS:
            history.deliver(
                *(
                    make_event(kind, f"e{n}", f"p{n}", start_ms + n % 14 * DAY)
                    for n in range(num_players)
                )
            )
        rebuild(warehouse, catalog.FULL_PLAN, Inputs(spark, history.path).raw())
        # Covers a move to an earlier cohort, a correction that changes player and segment, and a new player.
        late_events = [
            ("late", "p9", "2025-01-07"),
            ("e2", "p3", "2025-01-15"),
            ("new", "newcomer", "2025-02-03"),
        ]
        batch.deliver(
            *(
                make_event(kind, *event, sent="2025-03-01", usd_price=60.0)
                for kind in EVENT_KINDS
                for event in late_events
            )
        )
        with counting_rows_read(spark) as rows_read:
            apply_increment(
                warehouse, catalog.FULL_PLAN, Inputs(spark, batch.path).raw()
            )
        return rows_read

    small_history_reads = measure_rows_read(3_000)
    large_history_reads = measure_rows_read(30_000)
    assert 0 < large_history_reads.total() <= 1.25 * small_history_reads.total()
    assert (
        0 < large_history_reads[PURCHASE_TABLE.index.name] <= 3 * locators.ROWS_PER_PAGE
    )
    assert 0 < large_history_reads[PURCHASE_TABLE.name] < 30_000 / 14
    assert (
        0 < large_history_reads[catalog.PLAYER_DAYS.name] <= 4 * locators.ROWS_PER_PAGE
    )
    assert large_history_reads[catalog.PROFILES.name] == 0


@pytest.fixture
def balances(spark, output_dir):
    """Return a warehouse with one balance row for each of 100,000 synthetic owners, including one null owner."""
    warehouse = Warehouse(spark, output_dir)
    initial_revision = Revision(warehouse)
    initial_revision.replace(
        BALANCES,
        spark.range(100_000).selectExpr(
            "string(nullif(id, 0)) AS owner", "id AS amount"
        ),
    )
    initial_revision.publish()
    return warehouse


def make_owners_df(spark, *names):
    return create_local_df(spark, [(name,) for name in names], "owner STRING")


def test_lookup_prunes_files_and_reads_no_rows_for_new_keys(spark, balances):
    matched_df = look_up(balances, BALANCES, make_owners_df(spark, "7"))
    assert collect_rows(matched_df) == [("7", 7)]
    assert len({Path(path).parent for path in matched_df.inputFiles()}) == 1
    assert (
        pq.read_metadata(
            matched_df.inputFiles()[0].removeprefix("file://")
        ).num_row_groups
        > 1
    )

    with counting_rows_read(spark) as rows_read:
        assert (
            collect_rows(
                look_up(
                    balances,
                    BALANCES,
                    make_owners_df(spark, *(f"new{n}" for n in range(2_000))),
                )
            )
            == []
        )
    assert rows_read == Counter({BALANCES.name: 0})


@pytest.mark.parametrize("limit", ["LOCATORS_PER_SCAN", "MAX_LOOKUPS"])
def test_lookup_over_key_limit_returns_each_row_once(
    spark, balances, monkeypatch, limit
):
    monkeypatch.setattr(lookups, limit, 3)
    matched_df = look_up(
        balances, BALANCES, make_owners_df(spark, None, "absent", *"1234567", *"123")
    )
    assert_same_rows(matched_df, [(None, 0), *((str(n), n) for n in range(1, 8))])


def test_small_patches_are_compacted_without_rewriting_base_table(
    spark, balances, monkeypatch
):
    monkeypatch.setattr(revision, "MAX_PATCHES", 3)
    original_parts = balances.progress.versions[BALANCES.name].parts
    for step in range(1, 6):
        patch_revision = Revision(balances)
        added_df = create_local_df(
            spark, [(None, -step), (f"new{step}", -step)], BALANCES.schema
        )
        patch_revision.patch(
            BALANCES, added_df, make_owners_df(spark, None, str(step), f"new{step - 2}")
        )
        patch_revision.publish()
    version = balances.progress.versions[BALANCES.name]
    stored_df = balances.read(BALANCES)
    assert version.parts == original_parts and len(version.patches) < 3
    assert_same_rows(
        stored_df.filter("amount < 7"),
        [(None, -5), ("new4", -4), ("new5", -5), ("6", 6)],
    )

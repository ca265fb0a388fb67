"""Tests for refresh previews, catch-up based on processed offsets, and time travel through the change feed."""

import pytest

from gemtally.audits.jobs import pending_offsets, player_restatements, preview_refresh
from gemtally.concurrency import run_concurrently
from gemtally.model import CHESTS, DEFAULT_CUT_OFF, PURCHASES
from gemtally.operators.deliveries import split_by_send_time
from gemtally.plans import catalog
from gemtally.plans.coverage import filter_unprocessed_rows
from gemtally.plans.incremental import merge_deliveries, restate
from gemtally.plans.jobs import refresh_pending, table_as_of
from gemtally.plans.rebuild import rebuild
from gemtally.sources.inputs import Inputs
from gemtally.sources.warehouse import Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)
from tests.games import make_event

PURCHASE_PLAN = catalog.build_silver_plan([catalog.SILVER_EVENTS[PURCHASES]])


def test_preview_catch_up_and_time_travel_on_stale_warehouse(
    spark, odd_data, output_dir
):
    before_cutoff_df, _ = split_by_send_time(
        Inputs.feeding(spark, odd_data, output_dir).raw(), DEFAULT_CUT_OFF
    )
    rebuild(Warehouse(spark, output_dir), catalog.FULL_PLAN, before_cutoff_df)
    assert_matches_sql(preview_refresh(spark, output_dir), "merge_outcomes", odd_data)
    assert_matches_sql(
        refresh_pending(spark, odd_data, output_dir), "table_changes", odd_data
    )
    assert collect_rows(pending_offsets(spark, output_dir)) == []
    assert_matches_sql(
        player_restatements(spark, output_dir), "late_event_restatement", odd_data
    )

    def assert_initial_snapshot(table_name):
        assert_matches_sql(
            table_as_of(spark, output_dir, table_name, 0),
            f"earlier_{table_name}",
            odd_data,
        )

    run_concurrently(spark, assert_initial_snapshot, list(catalog.PUBLISHED_TABLES))


def test_three_batches_match_hand_computed_results(spark, folder, output_dir):
    warehouse = Warehouse(spark, output_dir)
    inputs = Inputs.feeding(spark, folder.path, output_dir)
    plan = catalog.build_silver_plan([catalog.PLAYER_DAYS])
    snapshots = []

    def deliver_purchases(*rows):
        folder.deliver(
            *(make_event(PURCHASES, *row[:4], usd_price=row[4]) for row in rows)
        )
        snapshots.append(run_reference_sql("silver_gem_purchases", folder.path))

    def merge_pending():
        merge_deliveries(
            warehouse,
            PURCHASE_PLAN,
            filter_unprocessed_rows(warehouse, PURCHASE_PLAN, inputs.raw()),
        )

    folder.deliver(make_event(CHESTS, "a", "steady", "2025-01-07"))
    deliver_purchases(
        ("a", "p", "2025-01-09", "2025-02-01", 2.0),
        (None, "gone", "2025-01-08", "2025-02-01", 60.0),
    )
    assert set(
        collect_rows(
            preview_refresh(spark, output_dir).select("outcome", "stored_offset")
        )
    ) == {("new", None)}
    rebuild(warehouse, plan, inputs.raw())

    # A correction reassigns the event with a null ID to another player and an earlier date.
    deliver_purchases(
        (None, "p", "2025-01-06", "2025-02-02", 60.0),
        ("a", "stale", "2025-01-01", "2025-01-31", 900.0),
        ("b", "steady", "2025-01-07", "2025-02-02", 0.5),
    )
    outcomes_df = preview_refresh(spark, output_dir).select(
        "event_id", "outcome", "stored_offset"
    )
    assert_same_rows(
        outcomes_df, [(None, "replaces", 1), ("a", "superseded", 0), ("b", "new", None)]
    )
    merge_pending()
    restate(warehouse, plan)
    # These events are merged but not propagated to the player-days table.
    deliver_purchases(
        (None, "p", "2025-01-06", "2025-02-03", 900.0),
        ("c", "p", "2025-01-06", "2025-02-03", 1.0),
    )
    merge_pending()

    cohort_exprs = (
        "day(old_cohort_date) AS old_day",
        "day(new_cohort_date) AS new_day",
    )
    restated_df = player_restatements(spark, output_dir)
    restated_df = restated_df.selectExpr(
        "player_id", *cohort_exprs, "old_segment", "new_segment", "restated_purchases"
    )
    assert_same_rows(
        restated_df,
        [("p", 9, 6, "MINNOW", "DOLPHIN", 1), ("gone", 8, None, "DOLPHIN", None, 1)],
    )
    for refresh_id, snapshot in enumerate(snapshots):
        assert_same_rows(
            table_as_of(spark, output_dir, "silver_gem_purchases", refresh_id), snapshot
        )
    with pytest.raises(ValueError, match="as of refresh 3"):
        table_as_of(spark, output_dir, "silver_gem_purchases", 3)

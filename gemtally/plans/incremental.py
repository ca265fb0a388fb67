"""Incrementally update stored tables with new deliveries, producing the same result as a full rebuild.

There are two steps, which can run on different schedules. ``merge_deliveries`` upserts into the event tables and
records the inserted and retracted rows. ``restate`` then propagates those changes to the derived tables. I/O in both
steps scales with the batch rather than the full history, and arbitrarily late data is still handled. Each step
publishes one revision, so it is safe to interrupt and retry at any point.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from gemtally.concurrency import run_concurrently
from gemtally.functions.compact import compacted, decode_columns
from gemtally.operators.deliveries import (
    RECENCY_KEY,
    deduplicate_deliveries,
    parse_deliveries,
)
from gemtally.operators.joins import having_keys, null_safe_join_condition
from gemtally.plans.catalog import (
    FULL_PLAN,
    DerivedTable,
    EventTable,
    Plan,
    RecomputeScope,
)
from gemtally.plans.change_feed import (
    read_change_folders,
    build_refresh_record,
    write_changes,
)
from gemtally.plans.coverage import derive_coverage, reading
from gemtally.plans.rebuild import (
    build_missing_tables,
    validate_event_tables,
    rebuild,
    include_maintained_tables,
)
from gemtally.plans.restatement import Restatement
from gemtally.plans.revision import Inspector, Revision, collect_distinct_periods
from gemtally.plans.tables import to_stored_schema, select_events
from gemtally.sources import locators
from gemtally.sources.lookups import lookup_by_locator, look_up
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import Warehouse


def apply_increment(
    warehouse: Warehouse,
    plan: Plan,
    raw: DataFrame,
    inspect: Inspector | None = None,
    number: int = 0,
) -> None:
    """Merge raw deliveries into the plan's event tables and restate its derived tables."""
    merge_deliveries(warehouse, plan, raw, inspect, number)
    restate(warehouse, plan, inspect)


def merge_deliveries(
    warehouse: Warehouse,
    plan: Plan,
    raw: DataFrame,
    inspect: Inspector | None = None,
    number: int = 0,
) -> None:
    """Upsert raw deliveries into the plan's event tables by event ID, creating any missing tables.

    The changes are recorded under the next refresh number, or under ``number`` if that is higher.
    """
    validate_event_tables(warehouse, plan)
    existing_tables = [table for table in plan.event_tables if warehouse.has(table)]
    missing_tables = tuple(
        table for table in plan.event_tables if table not in existing_tables
    )
    if missing_tables:
        rebuild(warehouse, replace(plan, event_tables=missing_tables, derived=()), raw)
    if not existing_tables:
        return

    revision = Revision(warehouse, inspect)
    change_folders = {}

    def stage_table(table: EventTable) -> None:
        if change_folder := _stage_events(revision, table, raw):
            change_folders[table.name] = change_folder

    coverage = reading(
        revision,
        existing_tables,
        raw,
        lambda: run_concurrently(warehouse.spark, stage_table, existing_tables),
    )
    with warehouse.lock:
        synced_names = set(warehouse.progress.in_step)
        for table in existing_tables:
            for dependent in _get_row_level_dependents(table):
                # A dependent that another thread built during staging lacks this batch, so mark it for a rebuild.
                if table in revision.changes and dependent not in revision.changes:
                    synced_names.discard(dependent.name)
                elif dependent.name in synced_names:
                    coverage[dependent.name] = coverage[table.name]
        revision.publish(
            coverage,
            in_step=sorted(synced_names),
            **build_refresh_record(warehouse.progress, change_folders, number),
        )


def restate(warehouse: Warehouse, plan: Plan, inspect: Inspector | None = None) -> None:
    """Sync the plan's derived tables, and all others that the warehouse maintains, with the stored events."""
    if not plan.derived:
        return
    # Hold the lock throughout so that no merge is published while the events are being read.
    with warehouse.lock:
        validate_event_tables(warehouse, plan)
        progress = warehouse.progress
        revision = Revision(warehouse, inspect)
        expanded_plan = include_maintained_tables(warehouse, plan)
        maintained_tables = [
            table for table in expanded_plan.derived if table.name in progress.in_step
        ]
        if progress.pending:
            run_concurrently(
                warehouse.spark,
                Restatement(revision, expanded_plan).stage,
                maintained_tables,
                after=lambda table: table.inputs,
            )
        if maintained_tables or progress.pending:
            coverage = derive_coverage(
                progress.coverage, expanded_plan, maintained_tables
            )
            revision.publish(
                coverage, in_step=list(coverage), restated=progress.refreshes
            )
        build_missing_tables(warehouse, plan)


def compare_with_stored(
    warehouse: Warehouse, table: EventTable, incoming_df: DataFrame
) -> DataFrame:
    """Compare deduplicated, checkpointed deliveries with the stored version of each event.

    Adds ``wins`` (the delivery is new or more recent) and ``rival`` (the location of the stored version, if any).
    A correction can move an event to any date, so stored versions are looked up in the event ID index. The event table
    itself is not read.
    """
    location_expr = "struct(event_locator AS locator, kafka_offset) AS rival"
    stored_df = look_up(warehouse, table.index, incoming_df).selectExpr(
        *table.keys, location_expr, f"{RECENCY_KEY} AS recency"
    )
    return (
        stored_df.alias("stored")
        .join(
            incoming_df.alias("arrival"),
            null_safe_join_condition(table.keys, "stored", "arrival"),
            "right",
        )
        .selectExpr(
            "arrival.*", "rival", f"recency IS NULL OR {RECENCY_KEY} > recency AS wins"
        )
    )


def _stage_events(revision: Revision, table: EventTable, raw: DataFrame) -> str | None:
    """Stage an upsert of new or more recent deliveries and return the change folder, or None if nothing changed."""
    warehouse = revision.warehouse
    latest_df = deduplicate_deliveries(compacted(parse_deliveries(raw, table.events)))
    incoming_df = checkpointed(
        to_stored_schema(table, decode_columns(latest_df, table.schema))
    )
    upserts_df = checkpointed(
        compare_with_stored(warehouse, table, incoming_df).filter("wins").drop("wins")
    )
    old_period_expr = f"IF(rival IS NULL, NULL, {warehouse.period_of(locators.extract_date('rival.locator'))})"
    periods = collect_distinct_periods(
        upserts_df, warehouse.period_of("event_timestamp"), old_period_expr
    )
    if not periods:
        return None

    added_df = upserts_df.drop("rival")
    updates_df = upserts_df.filter("rival IS NOT NULL")
    candidates_df = lookup_by_locator(warehouse, table, updates_df.select("rival.*"))
    change_folder = write_changes(
        warehouse,
        table,
        added_df,
        having_keys(candidates_df, updates_df.select(*table.keys), broadcast=False),
    )
    retracted_df = (
        read_change_folders(warehouse, table, [change_folder])
        .filter("change_sign < 0")
        .drop("change_sign")
    )
    layout_cols = [
        name
        for name in (*table.keys, "event_timestamp", "player_id", *table.then_by)
        if name in added_df.columns
    ]

    patches = [
        (table, added_df, retracted_df.select(*layout_cols), periods, retracted_df),
        (table.index, table.index_entries(added_df), retracted_df.select(*table.keys)),
    ]
    for dependent in _get_row_level_dependents(table):
        if dependent.name in warehouse.progress.in_step:
            event_dfs = (
                select_events(*dependent.inputs, [(table.events, df)])
                for df in (added_df, retracted_df)
            )
            new_rows_df, old_rows_df = map(dependent.build, event_dfs)
            patches.append(
                (
                    dependent,
                    new_rows_df,
                    retracted_df.select(*dependent.keys, "event_timestamp"),
                    periods,
                    old_rows_df,
                )
            )
    run_concurrently(warehouse.spark, lambda patch: revision.patch(*patch), patches)
    return change_folder


def _get_row_level_dependents(table: EventTable) -> list[DerivedTable]:
    """Return the derived tables in which each row depends on a single event from ``table``."""
    row_level_tables = [
        derived
        for derived in FULL_PLAN.derived
        if derived.restate is RecomputeScope.EVENTS
    ]
    return [
        derived
        for derived in row_level_tables
        if derived.events.kinds == table.events.kinds
    ]

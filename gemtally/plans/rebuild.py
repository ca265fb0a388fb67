"""Build stored tables from scratch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from gemtally.concurrency import run_concurrently
from gemtally.functions.sql import total, union_all
from gemtally.model import EventSelection
from gemtally.operators.deliveries import (
    deduplicate_deliveries,
    get_latest_events,
    parse_deliveries,
)
from gemtally.plans.catalog import (
    FULL_PLAN,
    DerivedTable,
    EventTable,
    Plan,
    build_refresh_plan,
    build_silver_plan,
)
from gemtally.plans.change_feed import build_rebuild_record
from gemtally.plans.coverage import derive_coverage, reading
from gemtally.plans.revision import Revision
from gemtally.plans.tables import to_stored_schema, filter_tables_by_kind, select_events
from gemtally.sources.warehouse import StoredTable, Warehouse, with_locator

# The column summed as each published table's control total, which is reported alongside its row count.
CONTROL_COLUMNS = {
    "silver_gem_purchases": "gem_amount",
    "silver_card_upgrades": "gold_cost",
    "silver_chest_openings": "gold_received",
    "silver_player_trades": "offered_card_quantity",
    "silver_chest_cards_flattened": "quantity",
    "silver_player_profiles": "active_days",
    "gold_daily_revenue": "dau",
    "gold_retention_cohorts": "cohort_size",
    "gold_ltv_by_segment": "player_count",
    "gold_card_economy": "chest_supply",
    "gold_spending_distribution": "transaction_count",
}


def validate_event_tables(warehouse: Warehouse, plan: Plan) -> None:
    """Raise ``ValueError`` if the warehouse and the plan store their events in different tables."""
    events_in = warehouse.progress.events_in
    if events_in not in (None, plan.events_in):
        raise ValueError(
            f"{warehouse.root} keeps its events in {events_in}; give this job its own folder."
        )


def include_maintained_tables(warehouse: Warehouse, plan: Plan) -> Plan:
    """Extend the plan with all tables that the warehouse maintains, so that a partial refresh leaves none stale."""
    if plan.events_in != FULL_PLAN.events_in:
        return plan
    return build_silver_plan(
        [
            *plan.tables,
            *(
                table
                for table in FULL_PLAN.derived
                if table.name in warehouse.progress.in_step
            ),
        ]
    )


def rebuild(warehouse: Warehouse, plan: Plan, raw: DataFrame) -> None:
    """Rebuild every table in the plan from ``raw`` atomically: if anything fails, no table is replaced.

    Each raw table's events are read once and everything else is derived from them, so all tables reflect the same
    deliveries. Each table starts building as soon as its inputs are written. Other stored tables downstream of the
    replaced events are also rebuilt.
    """
    validate_event_tables(warehouse, plan)
    revision = Revision(warehouse)
    expanded_plan = include_maintained_tables(warehouse, plan)
    replaced_tables = [table for table in plan.event_tables if warehouse.has(table)]
    # A rebuilt table would double-count pending changes, so if there are any, rebuild all maintained tables to clear them.
    should_restate = bool(replaced_tables or plan.derived)
    derived_tables = [
        table
        for table in expanded_plan.derived
        if table in plan.derived
        or filter_tables_by_kind(replaced_tables, table.events)
        or (should_restate and warehouse.progress.pending)
    ]
    tables_by_index = {table.index: table for table in plan.event_tables}

    def stage_table(table: StoredTable) -> None:
        if isinstance(table, EventTable):
            deliveries_df = with_locator(table, parse_deliveries(raw, table.events))
            revision.replace(
                table, to_stored_schema(table, deduplicate_deliveries(deliveries_df))
            )
        elif isinstance(table, DerivedTable):
            _stage_derived(revision, expanded_plan, table)
        else:
            _stage_index(revision, tables_by_index[table])

    def get_dependencies(table: StoredTable) -> list[StoredTable]:
        return (
            [tables_by_index[table]]
            if table in tables_by_index
            else _get_input_tables(expanded_plan, table)
        )

    def stage_all_tables() -> None:
        run_concurrently(
            warehouse.spark,
            stage_table,
            [*plan.event_tables, *derived_tables, *tables_by_index],
            after=get_dependencies,
        )

    coverage = reading(revision, plan.event_tables, raw, stage_all_tables, anew=True)
    with warehouse.lock:
        coverage |= derive_coverage(
            warehouse.progress.coverage | coverage, expanded_plan, derived_tables
        )
        progress_updates = {}
        if should_restate:
            progress_updates = build_rebuild_record(
                warehouse.progress, replaced_tables
            ) | {"in_step": [table.name for table in expanded_plan.derived]}
        revision.publish(coverage, events_in=plan.events_in, **progress_updates)


def build_missing_tables(warehouse: Warehouse, plan: Plan) -> None:
    """Build the plan's missing or stale derived tables from the stored events. There must be no pending changes."""
    synced_names = warehouse.progress.in_step
    missing_tables = [table for table in plan.derived if table.name not in synced_names]
    if missing_tables:
        revision = Revision(warehouse)
        run_concurrently(
            warehouse.spark,
            lambda table: _stage_derived(revision, plan, table),
            missing_tables,
            lambda table: table.inputs,
        )
        coverage = derive_coverage(warehouse.progress.coverage, plan, missing_tables)
        revision.publish(coverage, in_step=[*synced_names, *coverage])


def rebuild_single_table(
    warehouse: Warehouse, table: EventTable | DerivedTable, raw: DataFrame
) -> None:
    """Rebuild one table from ``raw``.

    A derived table is built in a single query without materializing its inputs, unless the warehouse contains other
    tables. In that case its inputs are rebuilt too, to keep them consistent with it.
    """
    if isinstance(table, EventTable) or warehouse.progress.coverage.keys() - {
        table.name
    }:
        rebuild(warehouse, build_refresh_plan([table]), raw)
        return

    def build_source(source: EventSelection | DerivedTable) -> DataFrame:
        if isinstance(source, DerivedTable):
            return source.build(*map(build_source, source.inputs))
        events_df = get_latest_events(raw, source)
        return (
            warehouse.grouped_by_period(events_df, "event_timestamp")
            if table.comes_grouped
            else events_df
        )

    revision = Revision(warehouse)
    revision.publish(
        reading(
            revision,
            [table],
            raw,
            lambda: revision.replace(table, build_source(table)),
            anew=True,
        )
    )


def compute_control_total(
    table: StoredTable, df: DataFrame, label_expr: str
) -> DataFrame:
    """Return one row with the table name, the ``label_expr`` column, the row count and the control column's sum."""
    total_expr = f"{total(CONTROL_COLUMNS[table.name])} AS control_total"
    return df.selectExpr(
        f"'{table.name}' AS table_name", label_expr, "count(*) AS row_count", total_expr
    )


def control_totals(warehouse: Warehouse, plan: Plan) -> DataFrame:
    """Apply ``compute_control_total`` to the stored data of each published table in the plan."""
    return union_all(
        compute_control_total(
            table, warehouse.read(table), f"'{table.layer.title()}' AS layer"
        )
        for table in plan.tables
        if table.name in CONTROL_COLUMNS
    )


def read_stored_events(
    read_table: Callable[[EventTable], DataFrame], plan: Plan, selection: EventSelection
) -> DataFrame:
    """Read the selected events from the plan's event tables via ``read_table``, which may return a subset of rows."""
    return select_events(
        selection,
        (
            (table.events, read_table(table))
            for table in filter_tables_by_kind(plan.event_tables, selection)
        ),
    )


def build_derived_table(
    revision: Revision, plan: Plan, table: DerivedTable
) -> DataFrame:
    """Build a derived table from its inputs, including the changes staged in ``revision``."""
    input_dfs = [
        (
            read_stored_events(revision.revised, plan, source)
            if isinstance(source, EventSelection)
            else revision.revised(source)
        )
        for source in table.inputs
    ]
    return table.build(*input_dfs)


def _get_input_tables(
    plan: Plan, table: EventTable | DerivedTable
) -> list[StoredTable]:
    if isinstance(table, EventTable):
        return []
    derived_inputs = [
        source for source in table.inputs if isinstance(source, DerivedTable)
    ]
    return [*filter_tables_by_kind(plan.event_tables, table.events), *derived_inputs]


def _stage_index(revision: Revision, table: EventTable) -> None:
    """Stage an event table's index, reusing the task count of the event sort.

    That many tasks are enough because index entries are narrower than events and evenly distributed by hash.
    """
    index = replace(table.index, stretches=revision.sorting_tasks(table))
    revision.replace(index, table.index_entries(revision.revised(table)))


def _stage_derived(revision: Revision, plan: Plan, table: DerivedTable) -> None:
    """Stage a derived table.

    If its rows are already grouped by period, each large period is written separately, since Spark would otherwise
    sort them anyway.
    """

    def build_period(period: str) -> DataFrame:
        return table.build(
            read_stored_events(
                partial(revision.revised, periods=[period]), plan, *table.inputs
            )
        )

    if table.comes_grouped and (
        periods := revision.large_periods(
            *filter_tables_by_kind(plan.event_tables, table.events)
        )
    ):
        revision.replace_periods(table, periods, build_period)
    else:
        revision.replace(table, build_derived_table(revision, plan, table))

"""Reports on the changes made by refreshes: row counts per published table, changed events and revenue deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gemtally.functions.money import PRICE_CENTS, cents_to_dollars
from gemtally.functions.sql import (
    aliased_exprs,
    over,
    create_local_df,
    total,
    union_all,
)
from gemtally.functions.times import EVENT_DATE
from gemtally.model import EVENT_KINDS, EventKind, EventSelection
from gemtally.operators.deliveries import get_latest_events
from gemtally.operators.differences import count_added_and_removed
from gemtally.operators.joins import fits_broadcast
from gemtally.plans.catalog import PUBLISHED_TABLES, SILVER_EVENTS, Plan
from gemtally.plans.change_feed import get_completed_refreshes, read_change_feed
from gemtally.plans.incremental import apply_increment
from gemtally.plans.revision import Revision
from gemtally.sources.warehouse import StoredTable, Warehouse

_REPORT_SCHEMA = "table_name STRING, rows_before BIGINT, rows_after BIGINT, rows_added BIGINT, rows_removed BIGINT"


def merge_and_count_changes(
    warehouse: Warehouse, plan: Plan, raw_df: DataFrame
) -> DataFrame:
    """Merge raw deliveries and report each published table's row counts: before, after, added and removed.

    Full rows are compared, so an updated row counts as both added and removed. For tables keyed by event, only the rows
    the merge removed or added are compared, and large batches first use checksums to find the events that differ.
    The final row count is derived from the other three counts.
    """
    tables = [table for table in plan.tables if table.name in PUBLISHED_TABLES]
    stale_tables = [
        table
        for table in tables
        if table in plan.derived and table.name not in warehouse.progress.in_step
    ]
    counts_before = _row_counts(warehouse, tables)
    change_counts = dict.fromkeys(counts_before, (0, 0))
    is_small_batch = fits_broadcast(
        get_latest_events(raw_df, EventSelection(EVENT_KINDS, ("event_id",))).drop(
            "event_kind"
        )
    )

    def count_changes(revision: Revision, table: StoredTable) -> None:
        if table in tables:
            keys = table.keys if "event_id" in table.keys and not is_small_batch else ()
            change_counts[table.name] = count_added_and_removed(
                *revision.versions(table), keys
            ).first()

    apply_increment(warehouse, plan, raw_df, inspect=count_changes)
    counts_after = {
        name: counts_before[name] + added - removed
        for name, (added, removed) in change_counts.items()
    }
    # Stale tables were rebuilt without a diff, so count their rows directly.
    counts_after |= _row_counts(warehouse, stale_tables)
    report_rows = [
        (
            table.name,
            counts_before[table.name],
            counts_after[table.name],
            *change_counts[table.name],
        )
        for table in tables
    ]
    return create_local_df(warehouse.spark, report_rows, _REPORT_SCHEMA)


def _row_counts(warehouse: Warehouse, tables: Sequence[StoredTable]) -> dict[str, int]:
    count_dfs = [
        warehouse.read(table).selectExpr(f"'{table.name}' AS name", "count(*)")
        for table in tables
    ]
    return dict(union_all(count_dfs).collect()) if count_dfs else {}


def read_silver_changes(
    warehouse: Warehouse,
    selection: EventSelection,
    first: int = 1,
    last: int | None = None,
) -> DataFrame:
    """Read ``refresh_number``, ``event_kind``, the selected columns (null if a kind lacks one) and ``change_sign``."""

    def read_kind_changes(kind: EventKind) -> DataFrame:
        changes_df = read_change_feed(
            warehouse,
            SILVER_EVENTS[kind],
            get_completed_refreshes(warehouse, first, last),
        )
        columns = [
            name if name in changes_df.columns else f"NULL AS {name}"
            for name in selection.columns
        ]
        return changes_df.selectExpr(
            "refresh_number", f"'{kind.name}' AS event_kind", *columns, "change_sign"
        )

    return union_all(map(read_kind_changes, selection.kinds))


def revenue_movements(changes_df: DataFrame) -> DataFrame:
    """Compute transaction and revenue deltas per refresh and date from the purchases in ``read_silver_changes``.

    Revenue deltas are split into new purchases and corrections to existing ones. A date is omitted if the refresh
    added no new purchases and its corrections net to zero in both count and value.
    """
    is_new = f"count(*) {over(['refresh_number', 'event_id'])} = 1 AS is_new"
    amounts_df = changes_df.selectExpr(
        "*", is_new, f"change_sign * {PRICE_CENTS} AS cents"
    )
    daily_deltas_df = amounts_df.groupBy(
        "refresh_number", *aliased_exprs(revenue_date=EVENT_DATE)
    ).agg(
        *aliased_exprs(
            transactions_change="sum(change_sign)",
            revenue_change_usd=cents_to_dollars(total("cents")),
            new_purchases="count_if(is_new)",
            new_usd=cents_to_dollars(total("IF(is_new, cents, 0)")),
            corrected_usd=cents_to_dollars(total("IF(is_new, 0, cents)")),
        )
    )
    return daily_deltas_df.filter(
        "new_purchases > 0 OR transactions_change != 0 OR corrected_usd != 0"
    )

"""Time travel: reconstruct any silver or gold table as of an earlier refresh by reversing the change feed.

Old table versions need not be retained, because the change feed records every event that has changed since.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame

from gemtally.functions.sql import over
from gemtally.model import EventSelection
from gemtally.operators.joins import fits_broadcast, anti_join_keys
from gemtally.plans.catalog import FULL_PLAN, DerivedTable, EventTable
from gemtally.plans.change_feed import get_completed_refreshes, read_change_feed
from gemtally.plans.rebuild import read_stored_events
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import Warehouse


def events_as_of(warehouse: Warehouse, table: EventTable, refresh: int) -> DataFrame:
    """Return the rows of an event table as of a refresh, where refresh 0 is the initial build.

    An event's earliest subsequent change gives its prior state: a retraction holds the previous row, and an insert
    means the event did not exist yet. Going back past a rebuild raises an error, since rebuilds record no changes.
    """
    if not warehouse.has(table) or not 0 <= refresh <= warehouse.progress.refreshes:
        raise ValueError(
            f"{warehouse.root} has no {table.name} as of refresh {refresh}."
        )
    current_df = warehouse.read(table)
    changes_df = read_change_feed(
        warehouse, table, get_completed_refreshes(warehouse, refresh + 1)
    )
    row_number_expr = (
        f"row_number() {over(table.keys, ['refresh_number', 'change_sign'])} AS step"
    )
    first_changes_df = checkpointed(
        changes_df.selectExpr("*", row_number_expr).filter("step = 1")
    )
    changed_keys_df = first_changes_df.select(*table.keys)
    unchanged_df = anti_join_keys(
        current_df, changed_keys_df, broadcast=fits_broadcast(changed_keys_df)
    )
    return unchanged_df.unionByName(
        first_changes_df.filter("change_sign < 0").select(*current_df.columns)
    )


def read_table_as_of(
    warehouse: Warehouse, table: EventTable | DerivedTable, refresh: int
) -> DataFrame:
    """Return a table as of a refresh, recomputing derived tables from ``events_as_of``."""
    read_events = cache(partial(events_as_of, warehouse, refresh=refresh))

    def build_source(source: EventSelection | DerivedTable) -> DataFrame:
        if isinstance(source, EventSelection):
            return read_stored_events(read_events, FULL_PLAN, source)
        return source.build(*map(build_source, source.inputs))

    return read_events(table) if isinstance(table, EventTable) else build_source(table)

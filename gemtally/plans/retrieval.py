"""Look up stored events by event id or player id without a full scan of the event tables.

Events are sorted by date, which cannot be inferred from either id. Each retrieval therefore takes two lookups: a narrow
index table sorted by the lookup key gives the events' locations, and then only those locations are read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gemtally.model import EventSelection
from gemtally.operators.joins import fits_broadcast, having_keys
from gemtally.plans.catalog import FULL_PLAN, PLAYER_DAYS, EventTable
from gemtally.plans.change_feed import get_change_folders, read_change_folders
from gemtally.plans.rebuild import read_stored_events
from gemtally.sources.lookups import lookup_by_locator, look_up
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import Warehouse


def lookup_events_by_id(
    warehouse: Warehouse, table: EventTable, ids: DataFrame
) -> DataFrame:
    """Return the stored rows whose keys appear in ``ids``, without duplicates. A null id matches the null-id event.

    ``ids`` is read several times, so it should be materialized or cheap to compute.
    """
    ids = ids.select(*table.keys)
    filter_by_ids = partial(having_keys, keys=ids, broadcast=fits_broadcast(ids))
    locations = filter_by_ids(look_up(warehouse, table.index, ids)).selectExpr(
        "event_locator AS locator", "kafka_offset"
    )
    return filter_by_ids(lookup_by_locator(warehouse, table, checkpointed(locations)))


def supports_player_lookup(warehouse: Warehouse) -> bool:
    """Return whether the warehouse maintains the silver events and player days that ``lookup_events_by_player`` needs."""
    return (
        warehouse.progress.events_in == FULL_PLAN.events_in
        and PLAYER_DAYS.name in warehouse.progress.in_step
    )


def lookup_events_by_player(
    warehouse: Warehouse, selection: EventSelection, players: DataFrame
) -> DataFrame:
    """Return the stored events for each ``player_id`` in ``players``, without duplicates; null matches null.

    A merge that has not been restated yet may have added a date for a player, so pending changes are also checked.
    """
    if not supports_player_lookup(warehouse):
        raise ValueError(f"{warehouse.root} does not keep player profiles up to date.")
    players = players.select("player_id")
    filter_by_players = partial(
        having_keys, keys=players, broadcast=fits_broadcast(players)
    )

    def read_pending_changes(table: EventTable) -> DataFrame:
        return read_change_folders(
            warehouse,
            table,
            list(get_change_folders(warehouse, table, warehouse.progress.pending)),
        )

    pending_events = read_stored_events(
        read_pending_changes,
        FULL_PLAN,
        EventSelection(selection.kinds, ("player_id", "event_timestamp")),
    )
    stored_days = look_up(warehouse, PLAYER_DAYS, players).selectExpr(
        "player_id", "first_seen_at AS event_timestamp"
    )
    lookup_keys = checkpointed(
        filter_by_players(stored_days.unionByName(pending_events.drop("event_kind")))
    )
    candidates = read_stored_events(
        partial(look_up, warehouse, like=lookup_keys),
        FULL_PLAN,
        selection.including("player_id"),
    )
    return filter_by_players(candidates).select("event_kind", *selection.columns)

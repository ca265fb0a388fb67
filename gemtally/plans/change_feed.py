"""Change data feed of the events each refresh added to or removed from a table, stored under ``ROOT/changes``.

A change is a full row with a ``change_sign`` of 1 or -1, so applying subsequent changes to a snapshot reproduces the
later table. Derived tables are updated incrementally from the feed, and downstream consumers can read it too.

Refreshes are numbered from 1. The commit that publishes a refresh also records its change folders, so retrying one that
was interrupted or superseded by a concurrent writer neither loses nor duplicates changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from gemtally.functions.compact import compacted, decode_columns
from gemtally.functions.sql import create_local_df
from gemtally.plans.catalog import EventTable
from gemtally.sources.warehouse import WarehouseState, StoredTable, Warehouse


def write_changes(
    warehouse: Warehouse, table: EventTable, added_df: DataFrame, removed_df: DataFrame
) -> str:
    """Write a table's changes and return the name of their folder.

    Each file holds only one sign, so readers filtering on it can skip files using Parquet statistics. ``added_df``
    keeps its batch's partitioning. ``removed_df`` comes from across the table, so it is rebalanced into a few files.
    """
    rebalanced_df = decode_columns(
        compacted(removed_df).hint("rebalance"), table.schema
    )
    changes_df = added_df.selectExpr("*", "1 AS change_sign").unionByName(
        rebalanced_df.selectExpr("*", "-1 AS change_sign")
    )
    (folder,) = warehouse.write(_change_table(table), changes_df).folders
    return folder


def build_refresh_record(
    state: WarehouseState, folders: Mapping[str, str], min_number: int = 0
) -> dict[str, Any]:
    """Return the ``state`` fields to commit with a refresh, given its change ``folders`` by table name.

    A refresh with no changes does not consume a refresh number. Callers that number their own batches can pass
    ``min_number`` to keep the refresh numbers aligned with them.
    """
    number = max(state.refreshes + bool(folders), min_number)
    return (
        {"refreshes": number, "changed": dict(folders), "rebuilt": []}
        if number > state.refreshes
        else {}
    )


def build_rebuild_record(
    state: WarehouseState, rebuilt_tables: Sequence[EventTable]
) -> dict[str, Any]:
    """Return the ``state`` fields to commit with a rebuild, which leaves no changes pending.

    A rebuild's row-level changes are unknown, so the change feed cannot be read across it.
    """
    number = state.refreshes + bool(rebuilt_tables)
    rebuild_fields = (
        {"changed": {}, "rebuilt": [table.name for table in rebuilt_tables]}
        if rebuilt_tables
        else {}
    )
    return {"refreshes": number, "restated": number, **rebuild_fields}


def get_completed_refreshes(
    warehouse: Warehouse, first: int = 1, last: int | None = None
) -> range:
    """Return the refresh numbers from ``first`` through ``last``, which defaults to the latest refresh."""
    return range(first, (warehouse.progress.refreshes if last is None else last) + 1)


def get_change_folders(
    warehouse: Warehouse, table: EventTable, refresh_numbers: range
) -> dict[str, int]:
    """Map each of a table's change folders in the given completed refreshes to its refresh number."""
    if (
        refresh_numbers
        and not 1
        <= refresh_numbers[0]
        <= refresh_numbers[-1]
        <= warehouse.progress.refreshes
    ):
        raise ValueError(
            f"{warehouse.root} has finished only {warehouse.progress.refreshes} refreshes."
        )
    folders = {}
    for state in warehouse.after_refreshes(refresh_numbers):
        if table.name in state.rebuilt:
            raise ValueError(
                f"Refresh {state.refreshes} rebuilt {table.name}; only the changes after that are known."
            )
        if table.name in state.changed:
            folders[state.changed[table.name]] = state.refreshes
    return folders


def read_change_folders(
    warehouse: Warehouse, table: EventTable, folders: Sequence[str]
) -> DataFrame:
    """Read the table's columns and ``change_sign`` from the given change folders."""
    return warehouse.scan(_change_table(table), folders).drop("locator", "patch")


def read_change_feed(
    warehouse: Warehouse, table: EventTable, refresh_numbers: range
) -> DataFrame:
    """Read ``refresh_number``, the table's columns and ``change_sign`` for the given completed refreshes."""
    folders = get_change_folders(warehouse, table, refresh_numbers)
    changes_df = read_change_folders(warehouse, table, list(folders))
    refreshes_df = create_local_df(
        warehouse.spark, folders.items(), "folder STRING, refresh_number INT"
    )
    with_folder_df = changes_df.selectExpr(
        "*", "element_at(split(input_file_name(), '/'), -2) AS folder"
    )
    return with_folder_df.join(refreshes_df, "folder").select(
        "refresh_number", *changes_df.columns
    )


def _change_table(table: EventTable) -> StoredTable:
    return StoredTable(
        name=f"changes_of_{table.name}", schema=f"{table.schema}, change_sign INT"
    )

"""Incrementally update the derived tables with the events that refreshes have inserted and deleted.

Each table is restated with the same function that builds it. That function is applied to the old and the new input
rows, for only the events, players or dates that changed, and the delta is applied to the stored table. A player who
moves to another cohort or segment therefore only requires processing that player's rows, without recomputing any
date.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs, union_all
from gemtally.model import EventSelection
from gemtally.operators.joins import having_keys, signed_difference
from gemtally.plans.catalog import DerivedTable, EventTable, Plan, RecomputeScope
from gemtally.plans.change_feed import get_change_folders, read_change_folders
from gemtally.plans.rebuild import build_derived_table, read_stored_events
from gemtally.plans.revision import Revision
from gemtally.plans.tables import filter_tables_by_kind
from gemtally.sources import locators
from gemtally.sources.lookups import look_up, on_dates
from gemtally.sources.scratch import checkpointed


class TableChange(NamedTuple):
    """Rows before and after a change. For a derived table, these are all rows of the affected players or dates."""

    old: DataFrame
    new: DataFrame


class Restatement:
    """Stages each derived table according to its ``RecomputeScope``. A table's inputs must be staged first."""

    def __init__(self, revision: Revision, plan: Plan) -> None:
        self._revision = revision
        self._warehouse = revision.warehouse
        self._plan = plan
        self._changes: dict[DerivedTable, TableChange] = {}
        self._folders: dict[EventTable, list[str]] = {}

    def stage(self, table: DerivedTable) -> None:
        """Stage a table if any of its inputs has changed."""
        if not any(map(self._has_changed, table.inputs)):
            return
        match table.restate:
            case RecomputeScope.TOTALS:
                self._stage_totals(table)
            case RecomputeScope.GROUPS:
                change = self._changes[table] = self._built_from_changes(table)
                self._revision.patch(
                    table, change.new, change.old.select(*table.keys).distinct()
                )
            case RecomputeScope.DATES:
                self._stage_dates(table)
            case RecomputeScope.WHOLE:
                self._revision.replace(
                    table, build_derived_table(self._revision, self._plan, table)
                )

    def _stage_totals(self, table: DerivedTable) -> None:
        """Apply aggregate deltas: overwrite summaries by date or amount, patch tables that grow with players or cards."""
        old_df, new_df = self._built_from_changes(table)
        deltas = new_df.selectExpr("*", "1 AS sign").unionByName(
            old_df.selectExpr("*", "-1 AS sign")
        )
        if not table.located_by:
            totals = _apply_aggregate_deltas(table, self._warehouse.read(table), deltas)
            self._revision.replace(table, _select_side(totals, "new"))
            return

        deltas = checkpointed(deltas)
        totals = checkpointed(
            _apply_aggregate_deltas(
                table, look_up(self._warehouse, table, deltas), deltas
            )
        )
        changed_df = totals.filter("NOT old <=> new")
        changed_count, recompute_count = changed_df.selectExpr(
            "count(*)", "count_if(is_unsure)"
        ).first()
        if changed_count:
            recomputed = (
                [
                    self._recounted(
                        table, _select_side(totals.filter("is_unsure"), "old")
                    )
                ]
                if recompute_count
                else []
            )
            deleted_keys = _select_side(changed_df, "old").select(*table.keys)
            self._revision.patch(
                table,
                union_all([_select_side(changed_df, "new"), *recomputed]),
                deleted_keys,
            )
            self._changes[table] = TableChange(
                _select_side(totals, "old"),
                union_all([_select_side(totals, "new"), *recomputed]),
            )

    def _recounted(self, table: DerivedTable, player_days: DataFrame) -> DataFrame:
        """Recompute the given stored player-day rows from only their own events."""
        min_time_column = table.extremes[0][0]
        lookup_keys = player_days.selectExpr(
            "player_id", f"{min_time_column} AS event_timestamp"
        )
        events = read_stored_events(
            partial(look_up, self._warehouse, like=lookup_keys),
            self._plan,
            *table.inputs,
        )
        return checkpointed(
            having_keys(
                table.build(events), player_days.select(*table.keys), broadcast=False
            )
        )

    def _stage_dates(self, table: DerivedTable) -> None:
        """Recompute the affected dates of a table whose only key is the date locator."""
        changed_events = union_all(self._change_of(*table.inputs))
        dates = checkpointed(
            changed_events.selectExpr(
                f"{locators.by_date('event_timestamp')} AS locator"
            ).distinct()
        )
        if not dates.isEmpty():
            events = read_stored_events(
                partial(on_dates, self._warehouse, dates=dates),
                self._plan,
                *table.inputs,
            )
            self._revision.patch(table, table.build(events), dates.toDF(*table.keys))

    def _built_from_changes(self, table: DerivedTable) -> TableChange:
        old_inputs, new_inputs = zip(*map(self._change_of, table.inputs))
        return TableChange(table.build(*old_inputs), table.build(*new_inputs))

    def _change_of(self, source: EventSelection | DerivedTable) -> TableChange:
        """Return a source's change. Transient event versions and redeliveries that change no selected column cancel out."""
        if isinstance(source, DerivedTable):
            return self._changes[source]

        def read_changes(sign: int, table: EventTable) -> DataFrame:
            return read_change_folders(
                self._warehouse, table, self._pending(table)
            ).filter(f"change_sign = {sign}")

        sides = (
            read_stored_events(
                partial(read_changes, sign), self._plan, source.including("event_id")
            )
            for sign in (-1, 1)
        )
        net_changes = signed_difference(*sides)
        return TableChange(
            *(
                net_changes.filter(f"change = {sign}").select(
                    "event_kind", *source.columns
                )
                for sign in (-1, 1)
            )
        )

    def _has_changed(self, source: EventSelection | DerivedTable) -> bool:
        if isinstance(source, DerivedTable):
            return source in self._revision.changes
        return any(
            map(self._pending, filter_tables_by_kind(self._plan.event_tables, source))
        )

    def _pending(self, table: EventTable) -> list[str]:
        if table not in self._folders:
            self._folders[table] = list(
                get_change_folders(
                    self._warehouse, table, self._warehouse.progress.pending
                )
            )
        return self._folders[table]


def _apply_aggregate_deltas(
    table: DerivedTable, stored_df: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Return each key's ``old`` stored row and its ``new`` row after the signed deltas; either is null if absent.

    A sum can be retracted, but a min or max cannot. If one is retracted, the row is flagged ``is_unsure`` and ``new``
    is null. This includes retracting a row's last remaining event, or any event without a timestamp.
    """
    agg_exprs = {
        name: f"sum(IF(sign < 0, -{name}, {name}))"
        for name in stored_df.columns
        if name not in table.keys
    }
    recompute_conditions = []
    for min_column, max_column in table.extremes:
        for name, agg_func in ((min_column, "min"), (max_column, "max")):
            agg_exprs[name] = f"{agg_func}(IF(sign < 0, NULL, {name}))"
            recompute_conditions.append(
                f"{agg_func}(IF(sign < 0, {name}, NULL)) = {agg_exprs[name]}"
            )
    if table.extremes:
        recompute_conditions.append(
            f"bool_or(sign < 0 AND {table.extremes[0][0]} IS NULL)"
        )
    needs_recompute = f"(({' OR '.join(recompute_conditions) or 'false'}) IS TRUE)"
    has_new_row = (
        f"NOT {needs_recompute}"
        if table.extremes
        else " OR ".join(f"{expr} != 0" for expr in agg_exprs.values())
    )

    def build_struct(column_exprs: dict[str, str]) -> str:
        return f"struct({', '.join(f'{column_exprs.get(name, name)} AS {name}' for name in stored_df.columns)})"

    old_struct = build_struct(
        {name: f"max(IF(sign = 0, {name}, NULL))" for name in agg_exprs}
    )
    row_exprs = aliased_exprs(
        old=f"IF(bool_or(sign = 0), {old_struct}, NULL)",
        new=f"IF({has_new_row}, {build_struct(agg_exprs)}, NULL)",
    )
    grouped = (
        stored_df.selectExpr("*", "0 AS sign").unionByName(deltas).groupBy(*table.keys)
    )
    return grouped.agg(*row_exprs, *aliased_exprs(is_unsure=needs_recompute)).drop(
        *table.keys
    )


def _select_side(totals: DataFrame, side: str) -> DataFrame:
    return totals.filter(f"{side} IS NOT NULL").select(f"{side}.*")
